"""Conversation repair against a search through all edits. All turns here are made up for the tests."""

from __future__ import annotations

import heapq
import random

from pyspark.sql import functions as F

from cellarlens.llm import conversation_repair
from cellarlens.llm.conversation_repair import cheapest_edits, repair_conversations


def search(turns: str) -> tuple[int, str]:
    """(cost, letters) of the best edits, found by trying all of them in the order of their cost."""
    heap, best, found = [(0, "", 0, "", 0)], None, []
    while heap and (best is None or heap[0][0] <= best):
        cost, edits, at, last, inserts = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            best = cost
            found.append(edits)
        speaker = "a" if last == "u" else "u"
        if inserts < 2:
            heapq.heappush(heap, (cost + 3, edits + "I", at, speaker, inserts + 1))
        if at < len(turns):
            role, fault = turns[at : at + 2]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 2, last, 0))
            if fault in ".t":
                extra = 3 if fault == "t" else 0
                heapq.heappush(heap, (cost + 3 + extra, edits + "R", at + 2, speaker, 0))
                if role == speaker or role == "s" and not last:
                    heapq.heappush(heap, (cost + extra, edits + "K", at + 2, role, 0))
    return best, min(found)


def made_up(rng: random.Random, longest: int) -> str:
    return "".join(rng.choice("suau-a") + rng.choice("...tbd") for _ in range(rng.randint(0, longest)))


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    rng = random.Random(3)
    for turns in [made_up(rng, 6) for _ in range(500)]:
        assert cheapest_edits(turns) == search(turns), turns


def test_long_conversations_are_solved_in_blocks(monkeypatch):
    rng = random.Random(4)
    cases = [made_up(rng, 14) for _ in range(300)]
    whole = [cheapest_edits(turns) for turns in cases]
    monkeypatch.setattr(conversation_repair, "BLOCK", 2)
    assert [cheapest_edits(turns) for turns in cases] == whole


def repaired(spark, rows, **options):
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, there boolean, cost string")
    return repair_conversations(table, *map(F.col, ("conv_id", "turn", "role", "text")), **options)


def test_faults_and_repairs(spark):
    rows = [
        (1, 0, "system", "Be kind.", True, ""), (1, 1, "user", "Hello?", True, ""), (1, 4, "assistant", "Hi!", True, ""),
        (2, None, "user", "Well.", True, ""), (2, 3, "user", "Well.", True, ""), (2, 3, "user", "Cut o", True, ""), (2, 9, None, None, True, ""),
        (3, 0, "user", "Gone.", False, ""), (None, 7, "assistant", "Yes.\n", True, ""), (None, 7, "assistant", "Yes.\n", True, ""),
    ]
    found = {r.conv_id: r for r in repaired(spark, rows, present=F.col("there")).collect()}
    assert [(k, *r[1:8]) for k, r in sorted(found.items(), key=str)] == [
        (1, 2, 0, 0, 0, 0, 0, "KKK"), (2, 5, 1, 1, 1, 3, 14, "KRDD"), (3, 0, 0, 0, 0, 0, 0, ""), (None, 0, 0, 1, 0, 1, 7, "IKD")]
    assert [tuple(t) for t in found[None].turns] == [("user", ""), ("assistant", "Yes.\n")] and found[3].turns == []


def test_empty_table(spark):
    assert repaired(spark, []).isEmpty()
