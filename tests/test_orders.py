"""Crawled orders against purchases and files, on small hand-written tables, all rows exact."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cellarlens.operators import orders
from cellarlens.plans import pages as jobs

SITE = "https://shop.test"
HISTORY = SITE + "/my-account/order-history/?account=A5"
ORDERS = SITE + "/my-account/order-details/"


def view(number, text="View"):
    return f'<a class="btn" href="/my-account/order-details/{number}">{text}</a>'


def order(number, total="&pound;1,234.50", notes=True):
    """A made-up order page with a receipt button and, if wanted, a tasting-notes button."""
    title = '<h3 class="order-toolbar__text-column-title">'
    notes_button = f"<button onclick=\"location.href='/DownloadWineNotesPdf?orderNumber=TWSWEB-{number}'\">Notes</button>"
    return f'''<h1>Order No: TWSWEB-{number}</h1><div class="order-toolbar__row">
      <div class="order-toolbar__text-column">{title}Date placed</h3><p>5 March 2019</p></div>
      <div class="order-toolbar__text-column">{title}Order total</h3><p>{total}</p></div>
      <button class="btn" onclick="location.href='/DownloadInvoice?orderNumber=TWSWEB-{number}'">Download receipt</button>
      <div class="order-toolbar__group--pull-right order-toolbar__actions">{notes_button if notes else ""}</div></div>
      <a href="/product/sg7001/brut">Brut</a>'''


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("orders"))
    day = dt.datetime(2024, 1, 1)
    pages = [
        # order 1 is linked twice, 2 lost its order on the later fetch, 3 was never fetched
        (1, HISTORY, day, "<a href='/logout'>x</a>" + view(1) + view(1) + view(2) + view("3?from=list") + "<a>View</a><button>View</button>"
         "<a href='/my-account/order-details/1'>View</a>"),
        (2, ORDERS + "1", day, order("001")),
        (3, ORDERS + "2", day, order("002", notes=False)),
        (4, ORDERS + "2", day + dt.timedelta(1), "<p>Sign in</p>"),
        (5, ORDERS + "9", day, None),
        (6, SITE + "/product/SG7001?x=1", day, None),
    ]
    spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp_ntz, html string").coalesce(1).write.parquet(
        f"{folder}/site_pages.parquet")
    files = [("file:/landing/receipts/2024-01/TWSWEB-001.pdf", day, 1, b"a"), ("file:/landing/receipts/TWSWEB-0011.pdf", day, 1, b"b")]
    spark.createDataFrame(files, "path string, modification_time timestamp_ntz, length long, content binary").write.parquet(
        f"{folder}/landed_files.parquet")
    return folder


def rows(df, *order_by):
    return [tuple(r) for r in df.orderBy(*order_by).collect()]


def test_history_scan_keeps_buttons_without_a_page(spark, base):
    assert rows(jobs.static_order_scan(spark, base), "pos") == (
        [(1, k, "link", ORDERS + n, target, target is not None)
         for k, (n, target) in enumerate([("1", 2), ("1", 2), ("2", 4), ("3?from=list", None), ("1", 2)], start=1)]
        + [(1, 6, "button", None, None, False)])


def test_order_links_of_signed_in_pages(spark, base):
    found = rows(jobs.order_link_scan(spark, base), "pos")
    assert [(r[0], r[1], r[3]) for r in found] == [(1, k, ORDERS + n) for k, n in enumerate(["1", "1", "2", "3?from=list", "1"], start=1)]


def test_fetch_history_shows_a_lost_order(spark, base):
    day = dt.datetime(2024, 1, 1)
    assert rows(jobs.pages_fetch_history(spark, base), "url") == [(ORDERS + "2", 2, day, day + dt.timedelta(1), 2, False, True)]


def test_crawl_from_the_history_page(spark, base):
    assert rows(jobs.crawl_reachable_pages(spark, base), "url") == [(ORDERS + "1", 2, 1), (ORDERS + "2", 4, 1), (HISTORY, 1, 0)]


def test_scrape_gives_a_row_per_link_to_an_order(spark, base):
    got = rows(jobs.order_scrape(spark, base).select("history_page_id", "pos", "page_id", "order_number", "order_total"), "pos")
    assert got == [(1, 1, 2, "TWSWEB-001", "£1,234.50"), (1, 2, 2, "TWSWEB-001", "£1,234.50")]


def test_document_status_of_shown_orders(spark, base):
    assert rows(jobs.order_document_status(spark, base), "order_id") == [
        ("TWSWEB-001", "001", 1, 1, "file:/landing/receipts/2024-01/TWSWEB-001.pdf", None)]


def test_worklist(spark, base):
    receipt, notes = SITE + "/DownloadInvoice?orderNumber=TWSWEB-", SITE + "/DownloadWineNotesPdf?orderNumber=TWSWEB-"
    assert rows(jobs.scrape_worklist(spark, base), "kind", "url") == [
        ("notes", notes + "001", "no_file", 1, 0), ("order", ORDERS + "3", "never_fetched", 1, 0),
        ("receipt", receipt + "002", "no_file", 1, 0)]


def test_reconciliation(spark):
    scraped = spark.createDataFrame(
        [(HISTORY, 1, "5 March 2019", "£1,234.50"), (HISTORY, 1, "5 March 2019", "£1,234.50"), (HISTORY, 2, "31/02/2019", "£5"),
         (HISTORY, 3, "05/3/2019", "free"), ("https://shop.test/", 4, "5 March 2019", "£1")],
        "account_url string, page_id long, order_date string, order_total string")
    bought = spark.createDataFrame([(5, 2019, Decimal("10.00")), (5, 2019, None), (6, None, Decimal("2.50"))],
                                   "member_id long, purchase_year int, purchase_price decimal(18,2)")
    got = {(r[0], r[1]): tuple(str(v) for v in r[2:]) for r in orders.reconcile_orders(scraped, bought).collect()}
    assert got == {(5, 2019): ("2", "1234.50", "2", "10.00", "1224.50"), (5, None): ("1", "5.00", "0", "0.00", "5.00"),
                   (6, None): ("0", "0.00", "1", "2.50", "-2.50")}


def test_catalogue_joins_spellings(spark):
    bought = spark.createDataFrame([("sg1 ", "B"), ("SG1", "A"), (" SG1", "B"), ("SG1", "A"), (None, "C"), ("ZZ2", "D")],
                                   "product_code string, product_name string").withColumn("purchase_date", F.lit(dt.date(2024, 1, 1)))
    urls = spark.createDataFrame([("/product/Sg1/x",), ("/product/new?a",), ("/product/?a",), ("/help",)], "url string")
    types = spark.createDataFrame([("SG", "Sparkling")], "prefix string, label string")
    day = dt.date(2024, 1, 1)
    assert rows(orders.product_catalogue(bought, urls, urls, types), "product_code") == [
        ("NEW", None, "NE", 0, None, 1, 1), ("SG1", "A", "Sparkling", 4, day, 1, 1), ("ZZ2", "D", "ZZ", 1, day, 0, 0)]
