"""A stored table of parsed pages that grows by new pages only.

Parsing is the costly step of every page job, and a fetched page never changes. Its parse is
therefore kept, by year of the fetch, and all page operators read it in place of the HTML.
Pages are told apart by `page_id`. A load that was stopped may have stored some of its pages;
the next one adds the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarlens.operators.pages import PARSED, parse_pages
from cellarlens.operators.prefilter import likely_among
from cellarlens.schemas import SITE_PAGES_SCHEMA
from cellarlens.session import checkpointed

STORED = T.StructType([SITE_PAGES_SCHEMA["fetched_at"], *PARSED.fields, T.StructField("load_year", T.IntegerType())])


def _load_year() -> Column:
    return F.coalesce(F.year("fetched_at"), F.lit(0))


def read_parsed(spark: SparkSession, table_dir: str) -> DataFrame:
    """All stored pages as `parse_pages` returns them, with `fetched_at` and `load_year`."""
    return spark.read.schema(STORED).parquet(table_dir)


def load_pages(spark: SparkSession, table_dir: str, pages: DataFrame, partitions: int | None = None) -> None:
    """Parse those of `pages` that the table does not hold, and add them.

    Which pages are new is found from ids and years alone, so no stored page's HTML is read
    further than the scan. Spark sends the new ids to every task while they are few; with
    more, the new pages' HTML is shuffled to meet them. For `partitions` see `parse_pages`.
    """
    spark.createDataFrame([], STORED).write.mode("ignore").partitionBy("load_year").parquet(table_dir)
    keys = ["load_year", "page_id"]
    dated = pages.withColumn("load_year", _load_year())
    new = checkpointed(dated.select(keys).join(read_parsed(spark, table_dir).select(keys), keys, "left_anti"))
    wanted = likely_among(dated, F.col("page_id"), new.select("page_id")).join(new.select("page_id"), "page_id", "left_semi")
    parsed = parse_pages(wanted, partitions).withColumn("load_year", _load_year())
    parsed.write.mode("append").partitionBy("load_year").parquet(table_dir)
