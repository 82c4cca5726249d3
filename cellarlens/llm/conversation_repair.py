"""Repair of conversations whose turns are missing, empty, repeated, cut off or out of turn.

A sound conversation may start with a system turn, and then user and assistant take turns, the
assistant last. The cheapest edits that lead there are found from the last turn to the first, as
a shortest path over four states: nothing said yet, and who spoke last.

Each way to go on is one whole number. Its high digits are the cost. Its low digits, octal and of
fixed width, are the letters of the edits still to come, left-aligned and zero after the last one;
an edit in front moves them one place down. The smallest number is then the cheapest way and,
among equals, the one whose letters come first in the alphabet.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarlens.llm.common import ROWS_AT_ONCE, ship_by_value

ship_by_value(sys.modules[__name__])

DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4  # octal digits in the order of their letters
LETTERS = str.maketrans("1234", "DIKR")
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # who speaks after whom
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Turns that are worked out together, so that the numbers of a long conversation stay short.
BLOCK = 256

BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt."
WHITE_SPACE = " \t\n\v\f\r"


def _put(ways: dict[int, int], state: int, way: int) -> None:
    ways[state] = min(way, ways.get(state, way))


def _ways(turns: str, ends: dict[int, int], width: int) -> dict[int, int]:
    """For each state ahead of `turns`, the smallest number that leads to one of the `ends`.

    `turns` has two characters for each turn: its role's first letter and its fault. Numbers
    have `width` low digits.
    """
    low = (1 << 3 * width) - 1

    def ahead(edit: int, way: int, extra: int = 0) -> int:
        letters = way & low
        return way - letters + (letters >> 3) + (COSTS[edit] + extra << 3 * width) + (edit << 3 * (width - 1))

    def with_inserts(ways: dict[int, int]) -> dict[int, int]:
        # one insert is enough: two in a row always cost more than deleting a turn
        more = dict(ways)
        for state, speaker in NEXT.items():
            if speaker in ways:
                _put(more, state, ahead(INSERT, ways[speaker]))
        return more

    ways = with_inserts(ends)
    for k in range(len(turns) - 2, -1, -2):
        role, fault = ROLES.get(turns[k]), turns[k + 1]
        found = {state: ahead(DELETE, way) for state, way in ways.items()}
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            for state, speaker in NEXT.items():
                if speaker in ways:
                    _put(found, state, ahead(KEEP if role == speaker else REROLE, ways[speaker], extra))
            if role == SYSTEM and SYSTEM in ways:
                _put(found, START, ahead(KEEP, ways[SYSTEM], extra))
        ways = with_inserts(found)
    return ways


def cheapest_edits(turns: str) -> tuple[int, str]:
    """(cost, letters) of the cheapest edits that make `turns` a sound conversation."""
    width = len(turns) + 2  # at most one insert beside each turn, and one at the end
    low = (1 << 3 * width) - 1
    *earlier, last = range(0, max(len(turns), 1), 2 * BLOCK)
    ways = _ways(turns[last:], {START: 0, ASSISTANT: 0}, width)
    for first in reversed(earlier):
        # an earlier block is solved for each state it may end in, then put ahead of the rest
        block = turns[first : first + 2 * BLOCK]
        own, found = len(block) + 2, {}
        for end, rest in ways.items():
            for state, way in _ways(block, {end: 0}, own).items():
                letters = way & (1 << 3 * own) - 1
                moved = (rest & low) >> 3 * len(f"{letters:o}".rstrip("0"))
                cost = (way >> 3 * own) + (rest >> 3 * width)
                _put(found, state, (cost << 3 * width) + (letters << 3 * (width - own)) + moved)
        ways = found
    return ways[START] >> 3 * width, f"{ways[START] & low:o}".rstrip("0").translate(LETTERS)


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[dict[str, str]]:
    """The conversation after the edits; an inserted turn has an empty text."""
    repaired, left, state = [], iter(turns), START
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        state = ROLES[role[0]] if edit == "K" else NEXT[state]
        repaired.append({"role": role if edit == "K" else NAMES[state], "text": text})
    return repaired


def examine(numbers: list[int | None], turns: list[tuple[str, str]], solve: Callable[[str], tuple[int, str]] = cheapest_edits) -> dict:
    """The faults of one conversation, given in order, and its repair as `solve` finds it."""
    known = [n for n in numbers if n is not None]
    seen: set[tuple[str, str]] = set()
    marks = []
    for turn in turns:
        role, text = turn
        end = text.rstrip(WHITE_SPACE)[-1:]
        fault = BLANK if not end else DUPLICATE if turn in seen else SOUND if end in ".!?" else TRUNCATED
        seen.add(turn)
        marks.append((role[:1] if role[:1] in ROLES else "-") + fault)
    faults, letters = [m[1] for m in marks], [m[0] for m in marks]
    cost, audit = solve("".join(marks))
    return {
        "gaps": max(known) - min(known) + 1 - len(set(known)) if known else 0,
        "blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE), "truncated": faults.count(TRUNCATED),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:])),
        "cost": cost, "audit": audit, "turns": apply_edits(turns, audit),
    }


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
FOUND = pa.struct([*[(c, pa.int64()) for c in COUNTS], ("audit", pa.string()),
                   ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def _examine_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of rows that are sorted by conversation and turn."""
    solve = lru_cache(1 << 12)(cheapest_edits)  # short conversations are often alike
    names, found = [], []
    current, numbers, turns, kind = None, [], [], None
    for batch in batches:
        kind = batch.schema.field("conv").type
        for key, present, number, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv", "present", "turn", "role", "text"))):
            if key != current:
                if current is not None:
                    names.append(current)
                    found.append(examine(numbers, turns, solve))
                current, numbers, turns = key, [], []
            if present:
                numbers.append(number)
                turns.append((role, text))
        if len(found) >= ROWS_AT_ONCE:
            yield pa.record_batch({"conv": pa.array(names, kind), "found": pa.array(found, FOUND)})
            names, found = [], []
    if current is not None:
        found.append(examine(numbers, turns, solve))
        yield pa.record_batch({"conv": pa.array([*names, current], kind), "found": pa.array(found, FOUND)})


def repair_conversations(rows: DataFrame, conv_id: Column, turn: Column, role: Column, text: Column, present: Column | None = None) -> DataFrame:
    """Find the faults of every conversation and its cheapest repair.

    Returns one row for each conversation: `conv_id`, `gaps` (turn numbers missing between the
    first and the last), the numbers of `blank`, `duplicate` and `truncated` turns, `illegal`
    (neighbours out of turn), the repair's `cost`, `audit` (its edits in order: K keep, R give the
    other role, D delete, I insert) and `turns` (role and text after the repair).

    Turns are taken by number, NULL first, then by role and text. NULL roles and texts count as
    empty. Rows without an id form one conversation. Rows that are not `present` only name their
    conversation, which may have no turn; its repair is empty. An empty table gives no rows.

    One shuffle sorts the turns. A conversation is one value of the result, so its turns come to one task.
    """
    turns = rows.select(
        F.struct(conv_id.alias("id")).alias("conv"), turn.cast("long").alias("turn"),
        (F.lit(True) if present is None else F.coalesce(present, F.lit(False))).alias("present"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    ordered = turns.repartition("conv").sortWithinPartitions("conv", F.col("turn").asc_nulls_first(), "role", "text")
    kind = turns.schema["conv"].dataType.simpleString()
    found = ", ".join(f"{c}: long" for c in COUNTS)
    examined = ordered.mapInArrow(_examine_sorted, f"conv {kind}, found struct<{found}, audit: string, turns: array<struct<role: string, text: string>>>")
    return examined.select(F.col("conv.id").alias("conv_id"), "found.*")
