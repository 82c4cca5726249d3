"""Session helpers: table loading and the shared folder that jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings the jobs are designed for. Adaptive execution re-plans joins and
# coalesces or splits shuffle partitions from runtime sizes, including skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Start or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName("cellarlens")
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table `name` stored as `<base_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark, by its own estimate of the size of `df`, would broadcast it in a join. No job runs."""
    estimate = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimate <= df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


# Bytes of a stored table whose rows one task sorts: some hundred thousand rows of short columns.
SORTED_BYTES = 4 << 20
# How many times as much a task may sort to spare the tasks that read the table a sort of their own.
MOST_TIMES = 8
# Spark estimates the size of rows that lie in no file as exabytes.
UNKNOWN_BYTES = 1 << 50


def sorting_parts(table: DataFrame) -> int | None:
    """Into how many parts to deal the rows of the stored `table`, so that each task sorts few of them. No job runs.

    Left to itself, adaptive execution joins parts up to a compressed size, and sorted rows take many times
    that in memory. It keeps a number that is asked for. None, for Spark's own number, if the table is small
    or its size is not known.

    Up to `spark.shuffle.sort.bypassMergeThreshold` parts, a task that reads the table writes each row straight
    to its part. With more parts it first holds and sorts all rows it has read, which takes more memory than
    sorting somewhat larger parts, so the number stays at that threshold until parts are `MOST_TIMES` as large.
    """
    size = int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    parts = -(-size // SORTED_BYTES)
    if size >= UNKNOWN_BYTES or parts <= table.sparkSession.sparkContext.defaultParallelism:
        return None
    unsorted = int(table.sparkSession.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return unsorted if unsorted < parts <= MOST_TIMES * unsorted else parts


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    Jobs write their tables and streaming checkpoints below it. When the setting is
    missing on a local session, a fresh folder is created and kept as the session's
    checkpoint folder; a cluster session without the setting is an error, since a
    machine-local folder is not shared.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    made = tempfile.mkdtemp(prefix="cellarlens-")
    spark.sparkContext.setCheckpointDir(made)
    return made


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` computed once and stored in the shared checkpoint folder, with its lineage cut.

    Later stages and retries read the stored partitions instead of recomputing them, so
    a lost executor costs only its own tasks.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A folder for one run of `job`, unique to that run, under the shared folder."""
    return f"{shared_dir(spark)}/cellarlens/{job}/run-{uuid.uuid4().hex}"
