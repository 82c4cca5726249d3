"""Link and order extraction on hand-written pages, and a brute-force check on stored pages."""

from __future__ import annotations

import datetime as dt
from html.parser import HTMLParser

import pytest

from cellarlens.operators import pages as P
from cellarlens.plans import pages as jobs
from cellarlens.schemas import SITE_PAGES_SCHEMA
from tests.oracle import data_dir

HISTORY_URL = "https://shop.example/my-account/order-history/"
ORDER_URL = "https://shop.example:8443/my-account/order-details/1"

# Hand-written pages in the shop's markup; none of them is a real page.
HISTORY = """<a href="/logout">Sign out</a>
<a class="btn" href="/my-account/order-details/1">View</a>
<a href="/my-account/order-details/2">View</a>
<a href='/my-account/order-details/3?a=1&amp;b=2' class="btn small"> View </a>
<a class="btn" href="/help">View all</a>
<a class="btn" href="/my-account/order-details/4"><span>View</span></a>
<script>var s = "<a class='btn' href='/my-account/order-details/8'>View</a>";</script>
<button>View</button>
<!-- <a class="btn" href="/my-account/order-details/9">View</a> -->
"""

ORDER = """<h1>{label} TWSWEB-1001</h1>
<div class="order-toolbar__row">
  {columns_open}
  <div class="order-toolbar__text-column">
    <h3 class="order-toolbar__text-column-title">Date placed</h3><p> 1 June 2024 </p>
  </div>
  <div class="order-toolbar__text-column">
    <h3 class="order-toolbar__text-column-title">Order total</h3><p>&pound;100.00</p>
  </div>
  {columns_close}
  <div class="order-toolbar__group--pull-right order-toolbar__actions">
    <button class="btn" onclick="location.href='/DownloadInvoice?orderNumber=TWSWEB-1001'{tail}">Download Receipt</button>
    <button class="btn" onclick="location.href = '/DownloadWineNotesPdf?orderNumber=TWSWEB-1001'">Notes</button>
  </div>
</div>
<a href="//shop.example/product/red-1">Red</a><br>
<a href="/product/white-2">White &amp; dry</a>
"""


def order_page(label="Order No:", wrapped=False, tail=";"):
    return ORDER.format(label=label, tail=tail, columns_open='<div class="order-toolbar__text-columns">' if wrapped else "",
                        columns_close="</div>" if wrapped else "")


def _pages(spark, rows):
    when = dt.datetime(2024, 6, 1)
    return spark.createDataFrame([(i + 1, url, when, html) for i, (url, html) in enumerate(rows)], SITE_PAGES_SCHEMA)


def test_history_links(spark):
    parsed = P.parse_pages(_pages(spark, [(HISTORY_URL, HISTORY)]))
    links = [(r.pos, r.href, r.url) for r in P.links_matching(parsed).orderBy("pos").collect()]
    assert [h for _, h, _ in links] == ["/my-account/order-details/1", "/my-account/order-details/2",
                                         "/my-account/order-details/3?a=1&b=2", "/my-account/order-details/4"]
    assert links[0][2] == "https://shop.example/my-account/order-details/1"
    view = [(r.kind, r.href) for r in P.view_links(parsed).orderBy("pos").collect()]
    assert view == [("link", "/my-account/order-details/1"), ("link", "/my-account/order-details/2"),
                    ("link", "/my-account/order-details/4"), ("button", None)]
    buttons = [r.href for r in P.view_buttons(parsed).orderBy("pos").collect()]
    assert buttons == ["/my-account/order-details/1", "/my-account/order-details/3?a=1&b=2"]
    flags = P.classify_pages(parsed).first()
    assert (flags.signed_in, flags.is_history, flags.is_order) == (True, True, False)
    assert P.count_order_links(parsed).first().order_links == 2


@pytest.mark.parametrize("label", ["Order No:", "Order number:", "Order #:", "Order no:", "OrderNo:", "OrderNumber:"])
def test_order_labels(spark, label):
    parsed = P.parse_pages(_pages(spark, [(ORDER_URL, order_page(label))]))
    assert P.order_fields(parsed).first().order_number == "TWSWEB-1001"


def test_order_record(spark):
    rows = [(ORDER_URL, order_page()), (ORDER_URL + "1", order_page(wrapped=True, tail="; return false")),
            (ORDER_URL + "2", order_page(label="Order No")), (ORDER_URL + "3", "<h2>Order No:</h2>"),
            (ORDER_URL + "4", None), (ORDER_URL + "5", "<html><body><p>Sign in</p>"),
            (ORDER_URL + "6", "<h1>Order No: TWSWEB-7</h1><div class='order-toolbar__row'><button class='btn' "
                              "onclick=\"location.href='/DownloadInvoice?orderNumber=TWSWEB-7'")]
    parsed = P.parse_pages(_pages(spark, rows))
    records = {r.page_id: r for r in P.order_records(parsed).collect()}
    assert sorted(records) == [1, 2, 3, 4, 7]
    first = records[1]
    assert (first.order_number, first.order_date, first.order_total, first.pdf_path, first.download_dir) == (
        "TWSWEB-1001", "1 June 2024", "£100.00", "order_details/TWSWEB-1001.pdf", "Data")
    assert first.receipts == ["https://shop.example:8443/DownloadInvoice?orderNumber=TWSWEB-1001"]
    assert first.wine_notes == ["https://shop.example:8443/DownloadWineNotesPdf?orderNumber=TWSWEB-1001"]
    assert first.wine_links == ["https://shop.example/product/red-1", "https://shop.example:8443/product/white-2"]
    assert records[2].order_total == "£100.00" and records[2].receipts == first.receipts
    assert records[3].order_number == "Order No TWSWEB-1001"
    assert records[4].order_number == "" and records[4].pdf_path == "order_details/unknown_order.pdf"
    assert records[4].order_date is None and records[4].receipts == [] and records[4].wine_links == []
    assert records[7].order_number == "TWSWEB-7"


class _Anchors(HTMLParser):
    """Independent collector of anchor hrefs outside comments, scripts and styles."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs, self.skip = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.skip += 1
        elif tag == "a" and not self.skip:
            values = dict(reversed(attrs))
            if values.get("href") is not None:
                self.hrefs.append(values["href"])

    def handle_endtag(self, tag):
        if tag in ("script", "style") and self.skip:
            self.skip -= 1


def test_links_match_brute_force(spark):
    pages = spark.read.parquet(f"{data_dir('sf0.01')}/site_pages.parquet")
    got = {}
    for r in P.links_matching(P.parse_pages(pages), "/").collect():
        got.setdefault(r.page_id, []).append((r.pos, r.href))
    expected = {}
    for r in pages.collect():
        if r.html is None:
            continue
        collector = _Anchors()
        collector.feed(r.html)
        hrefs = [h for h in collector.hrefs if "/" in h]
        if hrefs:
            expected[r.page_id] = list(enumerate(hrefs, start=1))
    assert {k: sorted(v) for k, v in got.items()} == expected


def test_latest_fetch_and_follow(spark):
    target = "https://shop.example/my-account/order-details/1"
    rows = [(1, HISTORY_URL, dt.datetime(2024, 1, 1), HISTORY),
            (2, target, dt.datetime(2024, 1, 2), order_page()),
            (3, target, dt.datetime(2024, 1, 3), "<p>Sign in</p>")]
    pages = spark.createDataFrame(rows, SITE_PAGES_SCHEMA)
    latest = {r.url: (r.page_id, r.fetches) for r in P.latest_fetch(pages).collect()}
    assert latest == {HISTORY_URL: (1, 1), target: (3, 2)}
    links = P.view_buttons(P.parse_pages(pages)).select("page_id", "pos", "url")
    followed = sorted((r.pos, r.target_page_id, r.fetched) for r in P.follow_links(links, pages).collect())
    assert followed == [(1, 3, True), (2, None, False)]


def test_jobs_never_fail_on_stored_pages(spark):
    base = data_dir("odd")
    assert jobs.order_records(spark, base).count() >= 0
    assert jobs.classify_pages(spark, base).count() == spark.read.parquet(f"{base}/site_pages.parquet").count()
