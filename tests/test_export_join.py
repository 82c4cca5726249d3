"""The join of purchase lines with exports, when the exports are broadcast to every task."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from cellarlens import session
from cellarlens.operators import merge
from cellarlens.schemas import RAW_LINE_SCHEMA


def test_broadcast_exports_are_not_repeated(spark):
    # made-up lines of two exports, one of which is not asked for
    rows = [(export, n, "Port", "PW1", None, "5.00", None) for export in (1, 2) for n in range(40)]
    exports = spark.range(1, 2).select(F.col("id").alias("export_id"), F.lit(10).alias("member_id"))
    joined = merge.join_exports(spark.createDataFrame(rows, RAW_LINE_SCHEMA), exports)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [export_id" in plan and "Generate" not in plan
    assert sorted((r.member_id, r.line_no) for r in joined.collect()) == [(10, n) for n in range(40)]


def _as_if_large(monkeypatch, files, parts: int = 100) -> None:
    """Lower the limit for a task so far that the lines in `files` make about a hundred parts, or `parts`."""
    monkeypatch.setattr(session, "SORTED_BYTES", sum(f.stat().st_size for f in files) // parts)


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_a_task_sorts_few_of_many_lines(spark, tmp_path, monkeypatch, threshold):
    # made-up lines of two exports, each landed twice
    rows = [(export, n, f"Port {n}", "PW1", None, "5.00", None) for export in (1, 2) for n in range(500)] * 2
    spark.createDataFrame(rows, RAW_LINE_SCHEMA).write.parquet(f"{tmp_path}/lines")
    _as_if_large(monkeypatch, tmp_path.glob("lines/*.parquet"))
    exports = spark.sql("SELECT id AS export_id, id AS member_id, timestamp_ntz'2024-01-01 00:00:00' AS downloaded_at FROM range(1, 3)")
    categories = spark.sql("SELECT 'PW' AS prefix, 'Port' AS label")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        current = merge.current_purchases(spark.read.parquet(f"{tmp_path}/lines"), exports, categories)
        plan = current._jdf.queryExecution().executedPlan().toString()
        sizes = [r["count"] for r in current.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert ("SortMergeJoin [export_id" in plan) == (threshold == "-1")
    assert sum(sizes) == 1000 and max(sizes) < 250


@pytest.mark.parametrize(("parts", "least", "most"), [(150, 150, 200), (600, 200, 200), (2000, 2000, 2400)])
def test_reading_tasks_write_lines_unsorted(spark, tmp_path, monkeypatch, parts, least, most):
    # made-up lines of one export; Spark sorts rows ahead of a shuffle into more than 200 parts
    rows = [(1, n, f"Port {n}", "PW1", None, "5.00", None) for n in range(5000)]
    spark.createDataFrame(rows, RAW_LINE_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/lines")
    _as_if_large(monkeypatch, tmp_path.glob("lines/*.parquet"), parts)
    exports = spark.sql("SELECT 1L AS export_id, 1L AS member_id, timestamp_ntz'2024-01-01 00:00:00' AS downloaded_at")
    current = merge.current_purchases(spark.read.parquet(f"{tmp_path}/lines"), exports, spark.sql("SELECT 'PW' AS prefix, 'Port' AS label"))
    plan = current._jdf.queryExecution().executedPlan().toString()
    dealt = [int(n) for n in re.findall(r"hashpartitioning\(export_id.*?, (\d+)\), REPARTITION_BY_NUM", plan)]
    assert len(dealt) == 1 and least <= dealt[0] <= most
