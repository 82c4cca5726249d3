"""Reach of the page crawl, price bins at the largest price, and streams over part files."""

from __future__ import annotations

from pyspark.sql import functions as F

from cellarlens.operators.analytics import price_histogram
from cellarlens.operators.pages import crawl, parse_pages
from cellarlens.plans import streams


def test_crawl_follows_a_chain_with_a_cycle_to_its_end(spark):
    links = {"a": "b", "b": "c", "c": "d", "d": "b", "lone": "a"}
    rows = [(k, f"https://shop.test/{u}", f'<a href="/{v}">x</a>') for k, (u, v) in enumerate(links.items())]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = crawl(pages, parse_pages(pages), F.col("url").endswith("/a")).collect()
    assert {(r.url[-1], r.depth) for r in found} == {("a", 0), ("b", 1), ("c", 2), ("d", 3)}


def test_histogram_takes_the_largest_price(spark):
    prices = spark.sql("SELECT cast(p AS decimal(18,2)) AS purchase_price FROM VALUES ('0.01'), ('5.00'), ('9999999999999999.99') AS t(p)")
    assert [(r.bin, r.purchases) for r in price_histogram(prices).orderBy("bin").collect()] == [(0, 2), (19, 1)]
