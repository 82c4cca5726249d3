"""Page and document jobs: each takes a session and the folder holding `site_pages` and
`landed_files` as Parquet, and returns a DataFrame.

Pages are parsed once per job. Jobs that use the parse twice checkpoint it to the
shared checkpoint folder first, so the Python stage runs once and later stages read
the stored result. Jobs that take a `page_table`, a folder, keep the parsed pages there and
only parse pages that are new to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarlens.operators import documents as D
from cellarlens.operators import orders as O
from cellarlens.operators import pages as P
from cellarlens.plans.purchases import merged_purchases
from cellarlens.schemas import ORDER_DETAILS_PATH, ORDER_HISTORY_PATH, ORDER_RECORD_SCHEMA
from cellarlens.session import checkpointed, load_table, new_output_dir
from cellarlens.sources import archive, page_tables
from cellarlens.sources.sinks import read_latest, read_table, write_run, write_table


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "site_pages")


def _parsed(spark: SparkSession, base_dir: str, page_table: str | None = None) -> DataFrame:
    """The parsed pages, from the stored table in `page_table` if one is given."""
    if page_table is None:
        return P.parse_pages(_pages(spark, base_dir))
    page_tables.load_pages(spark, page_table, _pages(spark, base_dir))
    return page_tables.read_parsed(spark, page_table)


def _files(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "landed_files")


def read_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest fetch of every URL with its fetch count."""
    return P.latest_fetch(_pages(spark, base_dir))


def stored_page_extracts(spark: SparkSession, base_dir: str, page_table: str | None = None) -> DataFrame:
    """Everything read from the fetched pages, loaded into a stored table one year of fetches at a time.

    Without `page_table` a new table is made.
    """
    page_table = page_table or new_output_dir(spark, "page_table")
    pages = _pages(spark, base_dir)
    year = F.year("fetched_at")
    for load_year in sorted(r[0] for r in pages.select(year).distinct().collect()):  # one row per calendar year
        page_tables.load_pages(spark, page_table, pages.where(year == load_year))
    return P.page_extracts(page_tables.read_parsed(spark, page_table))


def links_matching(spark: SparkSession, base_dir: str, substring: str = ORDER_DETAILS_PATH, page_table: str | None = None) -> DataFrame:
    """Anchors whose href contains `substring`, per page in document order, made absolute."""
    return P.links_matching(_parsed(spark, base_dir, page_table), substring)


def view_links(spark: SparkSession, base_dir: str, page_table: str | None = None) -> DataFrame:
    return P.view_links(_parsed(spark, base_dir, page_table))


def view_buttons(spark: SparkSession, base_dir: str, page_table: str | None = None) -> DataFrame:
    return P.view_buttons(_parsed(spark, base_dir, page_table))


def classify_pages(spark: SparkSession, base_dir: str, page_table: str | None = None) -> DataFrame:
    return P.classify_pages(_parsed(spark, base_dir, page_table))


def count_order_links(spark: SparkSession, base_dir: str, page_table: str | None = None) -> DataFrame:
    return P.count_order_links(_parsed(spark, base_dir, page_table))


def order_number(spark: SparkSession, base_dir: str, page_table: str | None = None) -> DataFrame:
    return P.order_fields(_parsed(spark, base_dir, page_table)).select("page_id", "order_number")


def order_date(spark: SparkSession, base_dir: str, page_table: str | None = None) -> DataFrame:
    return P.order_fields(_parsed(spark, base_dir, page_table)).select("page_id", "order_date")


def order_total(spark: SparkSession, base_dir: str, page_table: str | None = None) -> DataFrame:
    return P.order_fields(_parsed(spark, base_dir, page_table)).select("page_id", "order_total")


def receipt_links(spark: SparkSession, base_dir: str, page_table: str | None = None) -> DataFrame:
    return P.receipt_links(_parsed(spark, base_dir, page_table))


def notes_links(spark: SparkSession, base_dir: str, page_table: str | None = None) -> DataFrame:
    return P.notes_links(_parsed(spark, base_dir, page_table))


def order_records(spark: SparkSession, base_dir: str, page_table: str | None = None) -> DataFrame:
    return P.order_records(_parsed(spark, base_dir, page_table))


def write_order_records(spark: SparkSession, base_dir: str, page_table: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the order records as JSON lines with null fields kept, and read them back.

    Each run in `out_dir` replaces the one before for `sinks.read_latest`.
    """
    records = P.order_records(_parsed(spark, base_dir, page_table))
    out_dir = out_dir or new_output_dir(spark, "order_records")
    write_run(records, out_dir, fmt="json", ignoreNullFields="false")
    return read_latest(spark, out_dir, ORDER_RECORD_SCHEMA, fmt="json")


def follow_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each view-button link paired with the latest fetch of its URL, if any."""
    pages = _pages(spark, base_dir)
    links = P.view_buttons(P.parse_pages(pages)).select("page_id", "pos", "url")
    return P.follow_links(links, pages)


def static_order_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """'View' links and buttons paired with the latest fetch of each link's URL."""
    pages = _pages(spark, base_dir)
    links = P.view_links(P.parse_pages(pages)).select("page_id", "pos", "kind", "url")
    return P.follow_links(links, pages)


def order_link_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-detail links of signed-in pages; the sign-in test runs before the parse."""
    pages = _pages(spark, base_dir)
    signed = pages.where(F.lower(F.col("html")).contains("logout"))
    return P.links_matching(P.parse_pages(signed), ORDER_DETAILS_PATH)


def pages_fetch_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """For URLs fetched more than once: fetch count, time range, distinct contents and order loss.

    Only fetches of repeated URLs are parsed. Distinct contents are counted on a
    SHA-256 digest of the HTML, so the shuffle carries digests, not pages.
    """
    pages = _pages(spark, base_dir)
    repeated = pages.groupBy("url").agg(F.count(F.lit(1)).alias("fetches")).where(F.col("fetches") >= 2)
    fetches = pages.join(repeated.select("url"), "url", "inner")
    marks = P.parse_pages(fetches).select("page_id", F.col("marker").isNotNull().alias("_has_order"))
    enriched = fetches.select("url", "page_id", "fetched_at", F.sha2(F.col("html"), 256).alias("_digest")).join(
        marks, "page_id", "inner")
    summary = enriched.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
        (F.count_distinct("_digest") + F.max(F.col("_digest").isNull().cast("int"))).alias("distinct_html"),
        F.max(F.struct("fetched_at", "page_id", "_has_order"))["_has_order"].alias("latest_has_order"),
        F.max("_has_order").alias("any_has_order"),
    )
    return summary.select("url", F.col("fetches").cast("bigint"), "first_fetched", "last_fetched",
                          F.col("distinct_html").cast("bigint"), "latest_has_order", "any_has_order")


def crawl_reachable_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """URLs reachable by links from each account's first order-history page, with link distance."""
    latest = P.latest_fetch(_pages(spark, base_dir))
    parsed = checkpointed(P.parse_pages(latest))
    seed = F.col("url").contains(ORDER_HISTORY_PATH) & ~F.col("url").contains("page=")
    return P.crawl(latest, parsed, seed)


def list_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.list_documents(_files(spark, base_dir))


def _document_links(spark: SparkSession, base_dir: str, page_table: str | None = None) -> DataFrame:
    return P.document_links(_parsed(spark, base_dir, page_table))


def match_latest_document(spark: SparkSession, base_dir: str, page_table: str | None = None) -> DataFrame:
    return D.match_latest_document(_document_links(spark, base_dir, page_table), D.list_documents(_files(spark, base_dir)))


def archive_documents(spark: SparkSession, base_dir: str, page_table: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write every matched document's bytes under its archive name, partitioned by kind; read back.

    Each run in `out_dir` replaces the one before for `sinks.read_latest`.
    """
    files = _files(spark, base_dir)
    matches = checkpointed(D.match_latest_document(_document_links(spark, base_dir, page_table), D.list_documents(files)))
    rows = D.archive_rows(matches, files)
    out_dir = out_dir or new_output_dir(spark, "archive_documents")
    write_run(rows, out_dir, partition_by=["kind"])
    return read_latest(spark, out_dir, rows.schema)


def archive_sync(spark: SparkSession, base_dir: str, archive_dir: str | None = None) -> DataFrame:
    """Bring the document archive up to date with pages and files, one year of arrivals at a time.

    Returns the log of copied documents. Parsed pages and archive stay in `archive_dir`; without it
    new ones are made.
    """
    archive_dir = archive_dir or new_output_dir(spark, "archive_sync")
    pages, files = _pages(spark, base_dir), _files(spark, base_dir)
    fetched, landed = F.year("fetched_at"), F.year("modification_time")
    years = pages.select(fetched).union(files.select(landed)).distinct().collect()  # one row per calendar year
    for year in sorted(row[0] for row in years):
        page_tables.load_pages(spark, f"{archive_dir}/pages", pages.where(fetched == year))
        arrived = files.where(landed <= year)
        links = P.document_links(page_tables.read_parsed(spark, f"{archive_dir}/pages").where(fetched <= year))
        archive.sync_archive(spark, archive_dir, D.match_latest_document(links, D.list_documents(arrived)), arrived, year)
    return archive.read_log(spark, archive_dir).select(archive.LOG_COLUMNS)


def orphan_documents(spark: SparkSession, base_dir: str, page_table: str | None = None) -> DataFrame:
    return D.orphan_documents(_document_links(spark, base_dir, page_table), D.list_documents(_files(spark, base_dir)))


def superseded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.superseded_documents(D.list_documents(_files(spark, base_dir)))


def order_document_status(spark: SparkSession, base_dir: str, page_table: str | None = None) -> DataFrame:
    """Per order shown on a latest fetch: link counts and the matched receipt and notes files."""
    parsed = checkpointed(_parsed(spark, base_dir, page_table))
    latest_ids = P.newest_fetches(parsed).select("page_id")
    latest = parsed.join(latest_ids, "page_id", "left_semi")
    orders = P.order_fields(latest).select("order_number")
    latest_links = P.document_links(latest)
    matches = D.match_latest_document(P.document_links(parsed), D.list_documents(_files(spark, base_dir)))
    return D.order_document_status(orders, latest_links, matches)


def receipt_download(spark: SparkSession, base_dir: str, page_table: str | None = None) -> DataFrame:
    """Receipt URL and newest landed receipt for each order number shown on any fetch."""
    numbers = P.order_fields(_parsed(spark, base_dir, page_table)).select("order_number")
    return D.receipt_download(numbers, D.list_documents(_files(spark, base_dir)))


def _follow_history(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """(links of order-history pages with the record each leads to, parsed latest pages)."""
    latest = P.latest_fetch(_pages(spark, base_dir))
    parsed = checkpointed(P.parse_pages(latest))
    history = P.classify_pages(parsed).where("is_history").select("page_id")
    accounts = parsed.select(F.col("page_id").alias("history_page_id"), F.col("url").alias("account_url"))
    links = P.view_buttons(parsed.join(history, "page_id", "inner")).select(
        F.col("page_id").alias("history_page_id"), "pos", F.col("url").alias("_link")).join(accounts, "history_page_id")
    records = P.order_records(parsed)
    return links.join(records, links["_link"] == records["url"], "inner").drop("_link"), parsed


def order_scrape(spark: SparkSession, base_dir: str) -> DataFrame:
    """History pages -> view-button links -> fetched order pages -> order records.

    Writes the records (null fields kept) and archives the matched receipt and notes
    files of the followed orders, then returns one row per followed link with a record.
    """
    followed, parsed = _follow_history(spark, base_dir)
    scraped = followed.select("history_page_id", "pos", *ORDER_RECORD_SCHEMA.fieldNames())
    run = new_output_dir(spark, "order_scrape")
    write_table(scraped, f"{run}/records", fmt="json", ignoreNullFields="false")
    files = _files(spark, base_dir)
    orders = parsed.join(scraped.select("page_id").distinct(), "page_id", "inner")
    matches = D.match_latest_document(P.document_links(orders), D.list_documents(files))
    write_table(D.archive_rows(matches, files), f"{run}/archive", partition_by=["kind"])
    return read_table(spark, f"{run}/records", scraped.schema, fmt="json")


def order_export_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per member and year: what order pages say was spent against the member's purchase export."""
    followed, _ = _follow_history(spark, base_dir)
    return O.reconcile_orders(followed, merged_purchases(spark, base_dir))


def product_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """One product list from current purchases, links on order pages and fetched product pages."""
    pages = _pages(spark, base_dir)
    links = P.order_records(P.parse_pages(P.latest_fetch(pages))).select(F.explode("wine_links").alias("url"))
    return O.product_catalogue(merged_purchases(spark, base_dir), links, pages.select("url").distinct(),
                               load_table(spark, base_dir, "category_codes"))


def scrape_worklist(spark: SparkSession, base_dir: str, page_table: str | None = None) -> DataFrame:
    """Order pages never captured, and receipts and tasting notes without a landed file."""
    return O.scrape_worklist(_parsed(spark, base_dir, page_table), D.list_documents(_files(spark, base_dir)))
