"""The audit of filter orders against counting every order document by document."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import functions as F

from cellarlens.llm.filter_audit import audit_filters, count_text

# part, fails A, fails B, fails C, labelled
ROWS = [("x", True, True, False, True), ("x", True, False, False, None), ("x", False, False, False, True), ("x", False, True, True, False),
        ("x", False, True, True, True), ("y", False, False, True, True), (None, None, True, None, True), ("", False, False, False, None)]
SCHEMA = "part string, a boolean, b boolean, c boolean, good boolean"


def audit(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    return audit_filters(docs, F.col("part"), {k: F.col(k.lower()) for k in "ABC"}, {"good_lost": F.col("good")})


def by_hand(rows):
    found = []
    for part in {r[0] or "" for r in rows}:
        docs = [({k: bool(v) for k, v in zip("ABC", r[1:4])}, bool(r[4])) for r in rows if (r[0] or "") == part]
        steps, shapley = [], dict.fromkeys("ABC", 0)
        for order in permutations("ABC"):
            left = docs
            for k, letter in enumerate(order):
                removed = [d for d in left if d[0][letter]]
                left = [d for d in left if not d[0][letter]]
                failing = sum(d[0][letter] for d in docs)
                alone = sum(d[0][letter] and sum(d[0].values()) == 1 for d in docs)
                shapley[letter] += len(removed)
                steps.append((part, "".join(order), k + 1, len(left), len(removed), failing - len(removed), alone, sum(d[1] for d in removed)))
        found += [(*s, shapley[s[1][s[2] - 1]]) for s in steps]
    return sorted(found)


def test_every_order_is_counted_as_by_hand(spark):
    assert sorted(map(tuple, audit(spark, ROWS * 3).collect())) == by_hand(ROWS * 3)


def test_a_table_without_documents_has_no_rows(spark):
    assert audit(spark, []).isEmpty()


def test_text_counts():
    assert count_text(None) == {"words": 0, "distinct": 0, "characters": 0, "capitals": 0, "symbols": 0}
    assert count_text("Été\x0b ÉTÉ été A $5 $5".encode()) == {"words": 5, "distinct": 4, "characters": 20, "capitals": 2, "symbols": 2}
