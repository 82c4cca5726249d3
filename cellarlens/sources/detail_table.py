"""The dashboard's detail table, stored in order, so that any of its pages is found without sorting.

The rows are dealt out by ranges of the sort order into numbered parts, and the number of rows in
each part is stored beside them. These few numbers say in which part a page lies, so a page far
down costs as much as the first one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarlens.operators.dashboard import DETAIL_COLUMNS, detail_order, page_of
from cellarlens.sources.sinks import read_latest, write_run

ROWS = ("product_name string, product_code string, purchase_date date, purchase_price decimal(18,2), wine_type string, "
        "vintage int, region_code string, export_id bigint, line_no int")
PARTS = T.StructType([T.StructField("rows", T.StringType()), T.StructField("part", T.IntegerType()), T.StructField("n", T.LongType())])


def store_details(spark: SparkSession, table_dir: str, purchases: DataFrame) -> None:
    """Store the detail rows of `purchases` in order; the newest complete call counts for readers.

    Range partitioning reads its input twice, so pass stored purchases.
    """
    rows = f"{table_dir}/rows-{uuid.uuid4().hex}"
    ordered = purchases.select(*DETAIL_COLUMNS, "export_id", "line_no").repartitionByRange(*detail_order())
    ordered.withColumn("part", F.spark_partition_id()).write.partitionBy("part").parquet(rows)
    parts = spark.read.schema("part int").parquet(rows).groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    write_run(parts.select(F.lit(rows).alias("rows"), "part", "n").coalesce(1), table_dir)


def read_detail_page(spark: SparkSession, table_dir: str, page: int = 0, size: int = 10) -> DataFrame:
    """Rows `page*size+1 .. page*size+size` of the stored detail table, numbered; only their parts are read."""
    first, before, wanted = page * size, 0, {}
    for part in read_latest(spark, table_dir, PARTS).orderBy("part").collect():  # one row for each part
        if first < before + part.n and before < first + size:
            wanted[f"{part.rows}/part={part.part}"] = before
        before += part.n
    rows = spark.read.schema(ROWS).parquet(*wanted) if wanted else spark.createDataFrame([], ROWS)
    return page_of(rows, first, size, min(wanted.values(), default=0))
