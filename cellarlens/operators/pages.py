"""Jobs over a table of fetched pages: links, page kinds, order fields and order records.

One Python stage reads each page's HTML into its anchors, buttons and order-field texts
(`parse_pages`, Arrow batches through `mapInArrow`). Everything after it is built-in
Spark: array filters, `posexplode` for document order, regular expressions for labels
and `location.href` values, and the URL rule. Callers select and filter pages before the
parse, since Catalyst cannot push either through the Python stage.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarlens.functions import html as page_reader
from cellarlens.functions.urls import absolute_url, document_path, location_href, order_id_from_url
from cellarlens.session import checkpointed
from cellarlens.schemas import (
    DOWNLOAD_DIR,
    NOTES_ONCLICK_MARK,
    ORDER_DETAILS_PATH,
    ORDER_LABELS,
    PRODUCT_PATH,
    RECEIPT_BUTTON_TEXT,
)

# The parse runs in Python workers that need not have this package installed: its
# functions are shipped inside the task by value rather than imported by name.
cloudpickle.register_pickle_by_value(page_reader)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ANCHOR = T.StructType([T.StructField(n, T.StringType()) for n in ("href", "text", "first_text", "cls")])
BUTTON = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("text", "first_text", "cls", "onclick")]
    + [T.StructField("in_row", T.BooleanType()), T.StructField("in_actions", T.BooleanType())]
)
PARSED = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("signed_in", T.BooleanType()),
    T.StructField("anchors", T.ArrayType(ANCHOR)),
    T.StructField("buttons", T.ArrayType(BUTTON)),
    T.StructField("marker", T.StringType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("total_text", T.StringType()),
])


_TEXTS = ("marker", "date_text", "total_text")
_READ = {"signed_in": pa.bool_()} | {
    name: pa.list_(pa.struct([(f.name, pa.bool_() if f.dataType == T.BooleanType() else pa.string()) for f in kind]))
    for name, kind in (("anchors", ANCHOR), ("buttons", BUTTON))
} | dict.fromkeys(_TEXTS, pa.string())


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [page_reader.read_page(html) for html in batch.column("html").to_pylist()]
        kept = {name: batch.column(name) for name in batch.schema.names if name != "html"}
        yield pa.record_batch(kept | {name: pa.array([part[name] for part in parts], kind) for name, kind in _READ.items()})


def parse_pages(pages: DataFrame, partitions: int | None = None) -> DataFrame:
    """(page_id, url, signed_in, anchors, buttons, marker, date_text, total_text) per page, and
    `fetched_at` in front if the pages have it.

    Every input page gives one row, also when its HTML is NULL or cannot be read. Pages are read
    where they lie, without a shuffle. A table in one file is read by one task; `partitions`
    first deals its pages out to that many.
    """
    kept = ["fetched_at"] if "fetched_at" in pages.columns else []
    rows = pages.select(*kept, "page_id", "url", "html")
    if partitions:
        rows = rows.repartition(partitions, "page_id")
    return rows.mapInArrow(_parse_batches, T.StructType([rows.schema[c] for c in kept] + PARSED.fields))


def collapse(text: Column) -> Column:
    """White-space runs collapsed to one space, then trimmed."""
    return F.regexp_replace(F.regexp_replace(text, r"\s+", " "), r"^ | $", "")


def strip_text(text: Column) -> Column:
    """Leading and trailing white space removed (tabs and newlines too)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


_LABELS = "|".join(label.replace("#", "\\#") for label in ORDER_LABELS)


def strip_order_label(text: Column) -> Column:
    """Text after a leading order label and colon, trimmed; other text unchanged."""
    pattern = rf"^(?:{_LABELS}):"
    return F.when(text.rlike(pattern), strip_text(F.regexp_replace(text, pattern, ""))).otherwise(text)


def _numbered(parsed: DataFrame, items: Column, fields: list[str]) -> DataFrame:
    exploded = parsed.select("page_id", F.col("url").alias("_page_url"), F.posexplode(items).alias("_pos", "_item"))
    return exploded.select("page_id", (F.col("_pos") + 1).cast("int").alias("pos"), "_page_url",
                           *[F.col(f"_item.{f}").alias(f) for f in fields])


def links_matching(parsed: DataFrame, substring: str = ORDER_DETAILS_PATH) -> DataFrame:
    """Anchors whose href contains `substring`, numbered in document order, with absolute URLs."""
    hits = F.filter("anchors", lambda a: a["href"].contains(substring))
    rows = _numbered(parsed, hits, ["href"])
    return rows.select("page_id", "pos", "href", absolute_url(F.col("_page_url"), F.col("href")).alias("url"))


def _view_link_items() -> Column:
    links = F.transform(F.filter("anchors", lambda a: a["href"].isNotNull() & (a["text"] == "View")),
                        lambda a: F.struct(F.lit("link").alias("kind"), a["href"].alias("href")))
    buttons = F.transform(F.filter("buttons", lambda b: b["text"] == "View"),
                          lambda b: F.struct(F.lit("button").alias("kind"), F.lit(None).cast("string").alias("href")))
    return F.concat(links, buttons)


def view_links(parsed: DataFrame) -> DataFrame:
    """'View' anchors with an href, then 'View' buttons, numbered per page."""
    rows = _numbered(parsed, _view_link_items(), ["kind", "href"])
    url = F.when(F.col("kind") == "link", absolute_url(F.col("_page_url"), F.col("href")))
    return rows.select("page_id", "pos", "kind", "href", url.alias("url"))


def view_button_items() -> Column:
    return F.filter("anchors", lambda a: (collapse(a["first_text"]) == "View") & a["cls"].contains("btn")
                    & a["href"].isNotNull() & (a["href"] != ""))


def view_buttons(parsed: DataFrame) -> DataFrame:
    """Anchors styled as 'View' buttons (first text 'View', class with 'btn', non-empty href)."""
    rows = _numbered(parsed, view_button_items(), ["href"])
    return rows.select("page_id", "pos", "href", absolute_url(F.col("_page_url"), F.col("href")).alias("url"))


def count_order_links(parsed: DataFrame) -> DataFrame:
    """Number of view-button links per page, including pages with none or with no HTML."""
    return parsed.select("page_id", F.size(view_button_items()).cast("bigint").alias("order_links"))


def classify_pages(parsed: DataFrame) -> DataFrame:
    """signed_in (raw HTML mentions 'logout' in any case), is_history and is_order per page."""
    return parsed.select("page_id", "signed_in", (F.size(_view_link_items()) > 0).alias("is_history"),
                         F.col("marker").isNotNull().alias("is_order"))


def order_fields(parsed: DataFrame) -> DataFrame:
    """(page_id, url, order_number, order_date, order_total) for pages with an order marker."""
    marked = parsed.where(F.col("marker").isNotNull())
    return marked.select(
        "page_id", "url",
        strip_order_label(collapse(F.col("marker"))).alias("order_number"),
        strip_text(F.col("date_text")).alias("order_date"),
        strip_text(F.col("total_text")).alias("order_total"),
    )


def _receipt_items() -> Column:
    wanted = F.filter("buttons", lambda b: b["cls"].contains("btn") & b["in_row"]
                      & F.lower(b["first_text"]).contains(RECEIPT_BUTTON_TEXT))
    return F.filter(F.transform(wanted, lambda b: location_href(b["onclick"])), lambda u: u.isNotNull())


def _notes_items() -> Column:
    wanted = F.filter("buttons", lambda b: b["in_actions"] & b["onclick"].contains(NOTES_ONCLICK_MARK))
    return F.filter(F.transform(wanted, lambda b: location_href(b["onclick"])), lambda u: u.isNotNull())


def _absolute_all(items: Column) -> Column:
    return F.transform(items, lambda u: absolute_url(F.col("url"), u))


def receipt_links(parsed: DataFrame) -> DataFrame:
    """Receipt URLs from 'Download receipt' buttons in the order toolbar, per page in order."""
    return parsed.select("page_id", F.posexplode(_absolute_all(_receipt_items())).alias("_pos", "_u")).select(
        "page_id", (F.col("_pos") + 1).cast("int").alias("pos"), F.col("_u").alias("url"))


def notes_links(parsed: DataFrame) -> DataFrame:
    """Tasting-notes URLs from the buttons of the first toolbar actions group, per page in order."""
    return parsed.select("page_id", F.posexplode(_absolute_all(_notes_items())).alias("_pos", "_u")).select(
        "page_id", (F.col("_pos") + 1).cast("int").alias("pos"), F.col("_u").alias("url"))


def document_link_items() -> Column:
    """Receipt and then notes links of a parsed page, as an array of (kind, url)."""
    def of_kind(kind: str, urls: Column) -> Column:
        return F.transform(_absolute_all(urls), lambda u: F.struct(F.lit(kind).alias("kind"), u.alias("url")))

    return F.concat(of_kind("receipt", _receipt_items()), of_kind("notes", _notes_items()))


def document_links(parsed: DataFrame) -> DataFrame:
    """(page_id, kind, url, order_id) for every receipt and notes link, from one pass over the pages."""
    links = parsed.select("page_id", F.explode(document_link_items()).alias("_l")).select("page_id", "_l.*")
    return links.withColumn("order_id", order_id_from_url(F.col("url")))


def order_records(parsed: DataFrame) -> DataFrame:
    """The nine-field order record of every page with an order marker."""
    marked = parsed.where(F.col("marker").isNotNull())
    number = strip_order_label(collapse(F.col("marker")))
    pdf = document_path(F.lit("snapshot"), number)
    products = F.transform(F.filter("anchors", lambda a: a["href"].contains(PRODUCT_PATH)),
                           lambda a: absolute_url(F.col("url"), a["href"]))
    return marked.select(
        "page_id",
        number.alias("order_number"),
        strip_text(F.col("date_text")).alias("order_date"),
        strip_text(F.col("total_text")).alias("order_total"),
        "url",
        pdf.alias("pdf_path"),
        _absolute_all(_receipt_items()).alias("receipts"),
        _absolute_all(_notes_items()).alias("wine_notes"),
        products.alias("wine_links"),
        F.lit(DOWNLOAD_DIR).alias("download_dir"),
    )


def page_extracts(parsed: DataFrame) -> DataFrame:
    """One row per page with its kind, order fields and links; link arrays are empty, never NULL."""
    marked = F.col("marker").isNotNull()

    def urls(items: Column) -> Column:
        return F.coalesce(_absolute_all(items), F.array().cast("array<string>"))

    def hrefs(anchors: Column) -> Column:
        return urls(F.transform(anchors, lambda a: a["href"]))

    def pointing_to(path: str) -> Column:
        return hrefs(F.filter("anchors", lambda a: a["href"].contains(path)))

    return parsed.select(
        "page_id", "url", "fetched_at", F.year("fetched_at").alias("load_year"),
        "signed_in", (F.size(_view_link_items()) > 0).alias("is_history"), marked.alias("is_order"),
        F.when(marked, strip_order_label(collapse(F.col("marker")))).alias("order_number"),
        F.when(marked, strip_text(F.col("date_text"))).alias("order_date"),
        F.when(marked, strip_text(F.col("total_text"))).alias("order_total"),
        urls(_receipt_items()).alias("receipts"), urls(_notes_items()).alias("wine_notes"),
        hrefs(view_button_items()).alias("order_buttons"),
        pointing_to(ORDER_DETAILS_PATH).alias("order_links"), pointing_to(PRODUCT_PATH).alias("product_links"),
    )


def newest_fetches(pages: DataFrame) -> DataFrame:
    """(url, page_id, fetches) of each URL's latest fetch: greatest fetched_at, then page_id.

    A max over a struct per URL is a partial aggregation, so a URL fetched very many times is
    combined map-side.
    """
    best = pages.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("_b"), F.count(F.lit(1)).alias("fetches"))
    return best.select("url", F.col("_b.page_id").alias("page_id"), "fetches")


def latest_fetch(pages: DataFrame) -> DataFrame:
    """The latest fetch of each URL with its HTML and fetch count; only ids are grouped."""
    return pages.join(newest_fetches(pages), ["url", "page_id"], "inner").select("url", "page_id", "fetched_at", "html", "fetches")


LINK_SALTS = 16


def join_targets(links: DataFrame, url: str, targets: DataFrame, target_url: str, how: str) -> DataFrame:
    """Join links to the pages they point to, also where most links point to a few pages.

    Navigation links make some URLs very frequent, so links are dealt out over `LINK_SALTS`
    shares and each target page meets every share. Links without a URL match nothing and
    are spread freely.
    """
    number = F.xxhash64(*links.columns)
    salt = F.when(F.col(url).isNull(), number).otherwise(F.pmod(number, F.lit(LINK_SALTS)))
    left = links.withColumn("_salt", salt)
    right = targets.select("*", F.explode(F.sequence(F.lit(0), F.lit(LINK_SALTS - 1))).alias("_share"))
    matches = (left[url] == right[target_url]) & (left["_salt"] == right["_share"].cast("bigint"))
    return left.join(right, matches, how).drop("_salt", "_share")


def follow_links(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Pair each link row (page_id, pos, url) with the latest fetch of exactly its URL."""
    best = pages.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("_b"))
    targets = best.select(F.col("url").alias("_target_url"), F.col("_b.page_id").alias("target_page_id"))
    joined = join_targets(links, "url", targets, "_target_url", "left")
    fetched = F.col("target_page_id").isNotNull().alias("fetched")
    return joined.select(*links.columns, "target_page_id", fetched)


def crawl(pages_latest: DataFrame, parsed: DataFrame, seed: Column) -> DataFrame:
    """Breadth-first reach from seed pages over links to fetched URLs: (url, page_id, depth).

    The link graph (distinct source -> target URL edges among fetched pages) is built once
    and checkpointed; each round joins the current frontier to it and keeps URLs not yet
    reached. Only these are stored, so lineage stays short, and the loop ends when a round
    adds nothing.
    """
    nodes = pages_latest.select("url", "page_id")
    out_links = links_matching(parsed, "/").select(F.col("page_id").alias("_src_id"), F.col("url").alias("_dst"))
    src = nodes.select(F.col("url").alias("_src"), F.col("page_id").alias("_src_id"))
    targets = nodes.select(F.col("url").alias("_target"))
    links = out_links.join(src, "_src_id").select("_src", "_dst").distinct()
    edges = checkpointed(join_targets(links, "_dst", targets, "_target", "inner").select("_src", "_dst"))
    reached = checkpointed(nodes.where(seed).select("url", F.lit(0).alias("depth")))
    frontier = reached
    depth = 0
    while True:
        depth += 1
        step = frontier.join(edges, frontier["url"] == edges["_src"]).select(F.col("_dst").alias("url")).distinct()
        new = checkpointed(step.join(reached, "url", "left_anti").select("url", F.lit(depth).alias("depth")))
        if new.isEmpty():
            break
        reached = reached.unionByName(new)
        frontier = new
    return reached.join(nodes, "url").select("url", "page_id", F.col("depth").cast("int"))

