"""What each of several filters removes, in every order in which they could run.

Documents are counted by failure mask: which of the filters each one fails. A part's masks then
form a decision diagram with one level for each filter and equal branches shared; every node
carries the counts of its documents. From the root, the branch of the documents that pass all
filters so far shows what each step keeps and removes. Swapping two neighbouring levels gives
the diagram of the next order, so a part's documents are counted once for all orders.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarlens.llm.common import ship_by_value, text_function

ship_by_value(sys.modules[__name__])

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
FOLLOWING = bytes(range(0x80, 0xC0))  # bytes of a UTF-8 character after its first
SYMBOLS = b"#$%&*|"
STEP_COLUMNS = ["kept", "removed", "redundant", "unique_fails"]


def adjacent_swaps(n: int) -> list[int]:
    """Places k whose swaps with k + 1, one after the other, lead through all orders of n things."""
    if n < 2:
        return []
    swaps, last_is_right = [], True
    for inner in [*adjacent_swaps(n - 1), None]:
        swaps += range(n - 2, -1, -1) if last_is_right else range(n - 1)
        last_is_right = not last_is_right
        if inner is not None:
            swaps.append(inner if last_is_right else inner + 1)
    return swaps


class Diagram:
    """Shared nodes of two branches, passing and failing; each node has the sum of its counts."""

    def __init__(self) -> None:
        self.branches: list[tuple[int, int] | None] = []
        self.counts: list[np.ndarray] = []
        self.known: dict[tuple, int] = {}

    def _add(self, key: tuple, branches: tuple[int, int] | None, counts: np.ndarray) -> int:
        if key not in self.known:
            self.known[key] = len(self.counts)
            self.branches.append(branches)
            self.counts.append(counts)
        return self.known[key]

    def leaf(self, counts: tuple[int, ...]) -> int:
        return self._add(("leaf", *counts), None, np.array(counts, np.int64))

    def node(self, passing: int, failing: int) -> int:
        return self._add((passing, failing), (passing, failing), self.counts[passing] + self.counts[failing])

    def build(self, masks: dict[int, tuple[int, ...]], levels: int, width: int) -> int:
        """The root of the diagram in which level k tests bit k of the masks."""
        below = [self.leaf(masks.get(mask, (0,) * width)) for mask in range(1 << levels)]
        while len(below) > 1:  # the highest bit is tested last, so its two halves are joined first
            half = len(below) // 2
            below = [self.node(below[k], below[k + half]) for k in range(half)]
        return below[0]

    def swap(self, root: int, level: int) -> int:
        """The root after levels `level` and `level + 1` have changed places."""
        passing, failing = self.branches[root]
        if level:
            return self.node(self.swap(passing, level - 1), self.swap(failing, level - 1))
        (both, second), (first, neither) = self.branches[passing], self.branches[failing]
        return self.node(self.node(both, first), self.node(second, neither))

    def steps(self, root: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(kept, removed) counts of each level among the documents that passed all levels before."""
        while self.branches[root]:
            root, failing = self.branches[root]
            yield self.counts[root], self.counts[failing]


def audit_masks(masks: dict[int, tuple[int, ...]], filters: str) -> list[tuple]:
    """(order, step, kept, removed, redundant, unique_fails, removed by other counts..., shapley) rows.

    `masks` has the counts of each failure mask: all documents first, then any others.
    """
    diagram, order = Diagram(), list(filters)
    root = diagram.build(masks, len(filters), len(next(iter(masks.values()))))
    found = [("".join(order), list(diagram.steps(root)))]
    for k in adjacent_swaps(len(filters)):
        root = diagram.swap(root, k)
        order[k], order[k + 1] = order[k + 1], order[k]
        found.append(("".join(order), list(diagram.steps(root))))

    fails, alone, shapley = {}, {}, dict.fromkeys(filters, 0)
    for name, steps in found:
        fails[name[0]], alone[name[-1]] = int(steps[0][1][0]), int(steps[-1][1][0])
        for letter, (_, removed) in zip(name, steps):
            shapley[letter] += int(removed[0])
    return [
        (name, k + 1, int(kept[0]), int(removed[0]), fails[letter] - int(removed[0]), alone[letter], *map(int, removed[1:]), shapley[letter])
        for name, steps in found
        for k, (letter, (kept, removed)) in enumerate(zip(name, steps))
    ]


def audit_filters(docs: DataFrame, part: Column, fails: dict[str, Column], lost: dict[str, Column]) -> DataFrame:
    """Compare all orders of the filters in `fails`, for each part of the documents.

    `fails` maps one letter for each filter to whether a document fails it; `lost` names further
    conditions whose removed documents are counted. NULL means false in both, and a NULL part
    counts as the empty text. Returns a row for each part, order and step: `part`, `filter_order`,
    `step`, `kept`, `removed`, `redundant` (fail the filter but were removed before),
    `unique_fails` (fail no other filter), a column for each of `lost`, and `shapley` (removed by
    the filter, summed over all orders). Repeated rows all count; an empty table gives no rows.

    Documents are counted by part and mask before anything is grouped, so a task gets at most one
    row for each mask. Orders grow with the factorial of the number of filters.
    """
    names = list(lost)
    bits = [F.when(failed, 1 << k).otherwise(0) for k, failed in enumerate(fails.values())]
    marked = docs.select(
        F.coalesce(part.cast("string"), F.lit("")).alias("part"), sum(bits[1:], bits[0]).alias("mask"),
        *[F.when(condition, 1).otherwise(0).alias(f"n{k}") for k, condition in enumerate(lost.values())])
    columns = [f"n{k}" for k in range(len(names))]
    counted = marked.groupBy("part", "mask").agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in columns])
    filters = "".join(fails)
    kinds = {"part": pa.string(), "filter_order": pa.string(), "step": pa.int32()}
    kinds |= dict.fromkeys([*STEP_COLUMNS, *names, "shapley"], pa.int64())

    def audit(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        audited = audit_masks({r["mask"]: (r["n"], *[r[c] for c in columns]) for r in rows}, filters)
        values = [[rows[0]["part"]] * len(audited), *zip(*audited)]
        return pa.table({name: pa.array(value, kind) for (name, kind), value in zip(kinds.items(), values)})

    longs = ", ".join(f"`{name}` long" for name in [*STEP_COLUMNS, *names, "shapley"])
    return counted.groupBy("part").applyInArrow(audit, f"part string, filter_order string, step int, {longs}")


def count_text(raw: bytes | None) -> dict[str, int]:
    """Words (between ASCII white space), different words, characters, capitals A-Z and symbols of a text."""
    raw = raw or b""
    words = raw.split()
    return {"words": len(words), "distinct": len(set(words)), "characters": len(raw.translate(None, FOLLOWING)),
            "capitals": len(raw) - len(raw.translate(None, CAPITALS)), "symbols": len(raw) - len(raw.translate(None, SYMBOLS))}


def text_counts(text: Column) -> Column:
    """The counts of `count_text` as a struct; a NULL text counts as empty."""
    return text_function(lambda: count_text, "words long, distinct long, characters long, capitals long, symbols long")(text)
