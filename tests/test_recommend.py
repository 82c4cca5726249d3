"""Recommendations: whole and free of own products, and better than what sells best."""

from __future__ import annotations

import pytest

from cellarlens.operators import recommend


def test_similar_members_decide_and_few_products_run_out(spark):
    # made-up members: buyers of "a" also buy "b", the others buy "c" and "d"
    baskets = [(m, p) for m in range(40) for p in ("ab" if m < 15 else "cd")] + [(99, "a")]
    found = recommend.recommend(spark.createDataFrame(baskets, "member_id long, product_code string"))
    rows = {m: [r.product_code for r in sorted(found.where(f"member_id = {m}").collect(), key=lambda r: r.place)] for m in (99, 0, 20)}
    assert rows == {99: ["b", "c", "d"], 0: ["c", "d"], 20: ["a", "b"]}
    assert recommend.recommend(spark.createDataFrame([], "member_id long, product_code string")).isEmpty()
