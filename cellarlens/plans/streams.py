"""Streaming jobs: each ingests the tables in `base_dir` as file streams, runs until the
available input is processed, and returns the table the stream keeps current.

With a `table_dir`, a job keeps its tables and checkpoints there, and the next call goes on
where the last one ended. Without it, a job starts anew in a fresh folder under the shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellarlens.session import load_table, new_output_dir
from cellarlens.streaming import ingest


def _source(base_dir: str, name: str) -> ingest.Source:
    # the pattern matches the table alone, be it one file or a folder of part files
    return ingest.Source(f"{base_dir.rstrip('/')}/{name}.parque[t]")


def _ingest_exports(spark: SparkSession, base_dir: str, table_dir: str | None, job: str) -> str:
    table_dir = table_dir or new_output_dir(spark, job)
    ingest.ingest_exports(spark, _source(base_dir, "purchase_lines"), _source(base_dir, "exports"), table_dir)
    return table_dir


def export_ingest_stream(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Ingest landed lines and exports; return the per-member purchase table they give."""
    table_dir = _ingest_exports(spark, base_dir, table_dir, "export_ingest_stream")
    return ingest.purchase_table(spark, table_dir, load_table(spark, base_dir, "category_codes"))


def daily_spend_stream(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Ingest landed lines and exports; return daily spend over the current purchases."""
    table_dir = _ingest_exports(spark, base_dir, table_dir, "daily_spend_stream")
    return ingest.daily_spend_table(spark, table_dir, load_table(spark, base_dir, "category_codes"))


def order_records_upsert(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Ingest fetched pages; return one order record per URL from its latest fetch showing an order."""
    table_dir = table_dir or new_output_dir(spark, "order_records_upsert")
    ingest.ingest_order_records(spark, _source(base_dir, "site_pages"), table_dir)
    return ingest.latest_order_records(spark, table_dir)


def export_arrivals(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Ingest lines and exports as they land; return exports, late exports, members and lines per day."""
    return ingest.arrivals_table(spark, _ingest_exports(spark, base_dir, table_dir, "export_arrivals"))
