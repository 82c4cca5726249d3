"""Reading of many small export files."""

from __future__ import annotations

from cellarlens.sources.exports import small_files


def test_a_task_reads_many_small_files(spark, tmp_path):
    for n in range(100):
        (tmp_path / f"Purchases_CSV_{n}.csv").write_text("Port,PW1,,,\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16m")
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    try:
        with small_files(spark):
            assert spark.read.csv(str(tmp_path)).rdd.getNumPartitions() <= max(2, spark.sparkContext.defaultParallelism + 1)
        assert spark.conf.get("spark.sql.files.openCostInBytes") == before
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
