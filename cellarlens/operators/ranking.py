"""Row numbering in a total order without pulling a group into one task.

A window `row_number()` over `partitionBy(k)` sorts each key's rows in one task, which
breaks down when one key holds a large share of the data. `number_rows` instead range
partitions the rows on the full sort key, so a hot key spreads over many tasks, and
numbers each task's run of a key from that task's position plus the counts of the
same key in earlier tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarlens.session import checkpointed

_POSITION_BITS = 33


def number_rows(df: DataFrame, partition_cols: Sequence[str], order: Sequence[Column], name: str = "row_number") -> DataFrame:
    """Add `name`: the 1-based place of each row within its partition key, by `order`.

    `order` must make rows unique within a key, so the numbering is deterministic. The
    sorted, tagged rows are checkpointed to the shared checkpoint folder so that both
    uses of them (block counts and the final numbering) read the same partitions.
    """
    keys = [F.col(c).asc_nulls_last() for c in partition_cols] + list(order)
    tagged = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_mid", _POSITION_BITS))
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)))
        .drop("_mid")
    )
    tagged = checkpointed(tagged)
    blocks = tagged.groupBy(*partition_cols, "_pid").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*partition_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    joined = tagged.join(blocks.drop("_n"), [*partition_cols, "_pid"], "inner")
    numbered = joined.withColumn(name, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint"))
    return numbered.drop("_pid", "_pos", "_first", "_offset")
