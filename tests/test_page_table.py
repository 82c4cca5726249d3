"""The stored table of parsed pages: what it holds after one or several loads, and that page jobs can read it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cellarlens.operators import pages as P
from cellarlens.plans import pages as jobs
from cellarlens.schemas import SITE_PAGES_SCHEMA
from cellarlens.session import load_table
from tests.oracle import data_dir
from tests.test_pages import HISTORY, HISTORY_URL, ORDER_URL, order_page

PAGE_JOBS = [jobs.links_matching, jobs.view_links, jobs.view_buttons, jobs.classify_pages, jobs.count_order_links, jobs.order_number,
             jobs.order_date, jobs.order_total, jobs.receipt_links, jobs.notes_links, jobs.order_records, jobs.order_document_status]


def test_extracts_of_hand_written_pages(spark, tmp_path):
    rows = [(1, HISTORY_URL, dt.datetime(2023, 12, 31, 23, 59), HISTORY), (2, ORDER_URL, dt.datetime(2024, 1, 1), order_page()),
            (3, ORDER_URL, dt.datetime(2024, 2, 1), None)]
    spark.createDataFrame(rows, SITE_PAGES_SCHEMA).write.parquet(str(tmp_path / "site_pages.parquet"))
    history, order, missing = jobs.stored_page_extracts(spark, str(tmp_path)).orderBy("page_id").collect()
    assert (history.load_year, history.signed_in, history.is_history, history.is_order, history.order_number) == (2023, True, True, False, None)
    assert history.order_buttons == [f"https://shop.example/my-account/order-details/{k}" for k in ("1", "3?a=1&b=2")]
    assert len(history.order_links) == 4 and history.receipts == history.product_links == []
    assert (order.load_year, order.order_number, order.order_date, order.order_total) == (2024, "TWSWEB-1001", "1 June 2024", "£100.00")
    assert order.receipts == ["https://shop.example:8443/DownloadInvoice?orderNumber=TWSWEB-1001"]
    assert order.product_links == ["https://shop.example/product/red-1", "https://shop.example:8443/product/white-2"]
    assert (missing.is_order, missing.order_number, missing.wine_notes, missing.order_links) == (False, None, [], [])


def test_pages_are_parsed_where_they_lie(spark):
    base = data_dir("sf0.001")
    plan = jobs.order_number(spark, base)._jdf.queryExecution().toString()
    assert "Exchange" not in plan
    dealt = P.parse_pages(load_table(spark, base, "site_pages"), partitions=5)
    assert dealt.select(F.spark_partition_id()).distinct().count() == 5
