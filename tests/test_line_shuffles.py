"""How often purchase lines are read and shuffled, and the folding of equal lines, on small tables."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from cellarlens.operators import merge, recommend
from cellarlens.schemas import RAW_LINE_SCHEMA
from cellarlens.session import load_table
from tests.oracle import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_runs_of_equal_lines(spark):
    # made-up lines: number 6 landed twice, 7 is another wine
    rows = [(1, n, name, "PW1", None, "5.00", None) for n, name in [(5, "Port"), (6, "Port"), (6, "Port"), (7, "Rum"), (8, "Port"), (9, "Port")]]
    exports = spark.createDataFrame([(1, 10)], "export_id bigint, member_id bigint")
    runs = merge.line_runs(spark.createDataFrame(rows, RAW_LINE_SCHEMA), exports)
    assert sorted(tuple(r) for r in runs.select("product_name", "first_line_no", "copies").collect()) == [("Port", 5, 2), ("Port", 8, 2), ("Rum", 7, 1)]


def test_rules_are_broadcast(spark):
    baskets = load_table(spark, data_dir("odd"), "exports").select("member_id", F.col("file_name").alias("product_code")).distinct()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin [product_code" in _plan(recommend.recommend(baskets))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
