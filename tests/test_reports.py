"""Reports on an empty purchase table, price index and products bought together on small tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cellarlens.operators import analytics


def test_price_index_by_hand(spark):
    rows = [("Port", "A", 2020, "10"), ("Port", "A", 2020, "10"), ("Port", "A", 2021, "20"), ("Port", "B", 2020, "5"),
            ("Port", "B", 2021, "2.5"), ("Port", "C", 2021, "99"), ("Port", "A", 2023, "7"), ("Port", "A", 2024, "14"),
            ("Port", None, 2025, "1"), ("Port", "A", 2026, "0"), ("Rum", "A", None, "5")]
    table = spark.createDataFrame(rows, "wine_type string, product_code string, purchase_year int, p string").withColumn(
        "purchase_price", F.col("p").cast("decimal(18,2)"))
    got = [tuple(r) for r in analytics.price_index(table).orderBy("purchase_year").collect()]
    assert [g[:3] for g in got] == [("Port", 2020, 0), ("Port", 2021, 2), ("Port", 2022, 0), ("Port", 2023, 0), ("Port", 2024, 1)]
    assert [g[3] if g[3] is None else round(g[3], 9) for g in got] == [None, 1.0, None, None, 2.0]
    assert all(math.isclose(g[4], want) for g, want in zip(got, [100, 100, 100, 100, 200]))


def test_products_bought_together_match_brute_force(spark):
    rows = [(member, f"P{code}") for member in range(50) for code in range(1, 30) if member % code == 0 or code == 7]
    rows += [(0, "P1"), (0, None)]
    table = spark.createDataFrame(rows, "member_id long, product_code string")
    baskets = {}
    for member, code in rows:
        if code:
            baskets.setdefault(code, set()).add(member)
    want = {}
    for a in baskets:
        for b in baskets:
            both = len(baskets[a] & baskets[b])
            if a < b and both * 10 >= 50:
                want[a, b] = (both, both / 50, both / len(baskets[a]), both / len(baskets[b]),
                              both * 50 / len(baskets[a]) / len(baskets[b]))
    got = {(r[0], r[1]): tuple(r[2:]) for r in analytics.products_bought_together(table, "0.1").collect()}
    assert got.keys() == want.keys() and ("P1", "P10") in got  # exactly a tenth of the members bought both
    assert all(math.isclose(x, y) for k in want for x, y in zip(got[k], want[k]))
