"""The history of all exports in compact form: each purchase line once, with the exports it held for.

Every export repeats its member's whole history, so most lines stand in all of them. Here a line is
one row for each unbroken run of the member's exports in which it has the same number of copies.

A load reads the lines of new exports only and writes the rows of their members anew. `exports` says
which exports are in, and in which load their member's rows were last written; it is written last, so
a load that was stopped has changed nothing. Exports may come in any order: one that was downloaded
between two others cuts the runs that reach over it, and equal neighbours are joined again.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarlens.operators.merge import line_runs
from cellarlens.schemas import EXPORT_FIELDS
from cellarlens.session import checkpointed

EXPORTS_SCHEMA = "load_id string, member_id bigint, export_id bigint, downloaded_at timestamp_ntz"
ROWS_SCHEMA = (f"member_id bigint, {', '.join(f'{field} string' for field in EXPORT_FIELDS)}, "
               "first_export_id bigint, last_export_id bigint, copies bigint, is_current boolean")
LINE = ["member_id", *EXPORT_FIELDS]


def _loaded(spark: SparkSession, table_dir: str) -> DataFrame:
    spark.createDataFrame([], EXPORTS_SCHEMA).write.mode("ignore").parquet(f"{table_dir}/exports")
    return spark.read.schema(EXPORTS_SCHEMA).parquet(f"{table_dir}/exports")


def _ordered(exports: DataFrame) -> DataFrame:
    """(member_id, ids, fresh): each member's exports by download, and the places (from 1) of new ones."""
    entries = F.sort_array(F.collect_list(F.struct("downloaded_at", "export_id", "is_new")))  # one for each export of a member
    places = F.transform("entries", lambda e, k: F.when(e["is_new"], k + 1))
    return exports.groupBy("member_id").agg(entries.alias("entries")).select(
        "member_id", F.col("entries.export_id").alias("ids"), F.filter(places, lambda k: k.isNotNull()).alias("fresh"))


def _between(first: Column, last: Column, cuts: Column) -> Column:
    """The stretches (low, high) that are left of first..last without the places in `cuts`."""
    inside = F.filter(cuts, lambda k: (k > first) & (k < last))
    lows, highs = F.concat(F.array(first), F.transform(inside, lambda k: k + 1)), F.concat(F.transform(inside, lambda k: k - 1), F.array(last))
    return F.filter(F.zip_with(lows, highs, lambda a, b: F.struct(a.alias("low"), b.alias("high"))), lambda s: s["low"] <= s["high"])


def load_versions(spark: SparkSession, table_dir: str, lines: DataFrame, exports: DataFrame) -> None:
    """Add those `exports` that are not in yet, with their landed `lines`, which must be complete."""
    loaded = _loaded(spark, table_dir)
    new = checkpointed(exports.select("member_id", "export_id", "downloaded_at").join(loaded, "export_id", "left_anti"))
    low, high = new.agg(F.min("export_id"), F.max("export_id")).first()
    if low is None:
        return
    known = loaded.drop("load_id").join(new.select("member_id"), "member_id", "left_semi")
    members = checkpointed(_ordered(known.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))))

    first, last = (F.array_position("ids", F.col(end)).cast("int") for end in ("first_export_id", "last_export_id"))
    kept = read_versions(spark, table_dir).join(members, "member_id").select(
        *LINE, "copies", "ids", F.explode(_between(first, last, F.col("fresh"))).alias("s"))
    places = members.select("member_id", F.size("ids").alias("exports"), F.explode("fresh").alias("low"), F.col("ids")[F.col("low") - 1].alias("export_id"))
    # new exports tend to have ids of their own, so Spark skips most files and row groups of other lines
    brought = line_runs(lines.where(F.col("export_id").between(low, high)), places)
    ids = F.col("ids")
    stretches = kept.select(*LINE, "copies", "s.low", "s.high", ids[F.col("s.low") - 1].alias("low_id"), ids[F.col("s.high") - 1].alias("high_id"),
                            F.size(ids).alias("exports")).unionByName(
        brought.select(*LINE, "copies", "low", F.col("low").alias("high"), F.col("export_id").alias("low_id"), F.col("export_id").alias("high_id"), "exports"))

    # all steps below go by line, so the lines are shuffled once; a line has few stretches for each export of its member
    before = Window.partitionBy(*LINE).orderBy("low")
    summed = stretches.withColumns({"copies": F.sum("copies").over(before.rangeBetween(0, 0)), "earlier": F.lag("low").over(before)})
    counted = summed.where(F.col("earlier").isNull() | (F.col("earlier") < F.col("low")))
    goes_on = (F.lag("high").over(before) == F.col("low") - 1) & (F.lag("copies").over(before) == F.col("copies"))
    marked = counted.withColumn("starts", F.when(goes_on, 0).otherwise(1))
    runs = marked.withColumn("run", F.sum("starts").over(before)).groupBy(*LINE, "run").agg(
        F.min(F.struct("low", "low_id")).alias("first"), F.max(F.struct("high", "high_id", "exports")).alias("last"), F.min("copies").alias("copies"))
    versions = runs.select(
        *LINE, F.col("first.low_id").alias("first_export_id"), F.col("last.high_id").alias("last_export_id"), "copies",
        (F.col("last.high") == F.col("last.exports")).alias("is_current"))
    load_id = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    versions.write.parquet(f"{table_dir}/rows/load_id={load_id}")
    new.select(F.lit(load_id).alias("load_id"), "member_id", "export_id", "downloaded_at").write.mode("append").parquet(f"{table_dir}/exports")


def read_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per member, line and run of exports; see `ROWS_SCHEMA`."""
    schema = f"{ROWS_SCHEMA}, load_id string"
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy("load_id").parquet(f"{table_dir}/rows")
    newest = _loaded(spark, table_dir).groupBy("member_id").agg(F.max("load_id").alias("load_id"))
    live = [row.load_id for row in newest.select("load_id").distinct().collect()]  # one row for each load
    rows = spark.read.schema(schema).parquet(f"{table_dir}/rows").where(F.col("load_id").isin(live))
    return rows.join(newest, ["member_id", "load_id"]).select(
        *LINE, "first_export_id", "last_export_id", "copies", "is_current")


def restore_exports(spark: SparkSession, table_dir: str) -> DataFrame:
    """The lines of every export, as they landed but for their numbers; filter by `export_id` for some."""
    members = _ordered(_loaded(spark, table_dir).withColumn("is_new", F.lit(False)))
    ids = F.col("ids")
    first = F.array_position(ids, F.col("first_export_id"))
    run = F.slice(ids, first, F.array_position(ids, F.col("last_export_id")) - first + 1)
    held = read_versions(spark, table_dir).join(members, "member_id").select(*LINE, "copies", F.explode(run).alias("export_id"))
    copies = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")
    return held.select("export_id", *LINE, copies).drop("copy")
