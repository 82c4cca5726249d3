"""Exact deduplication by sorting the corpus on content.

Sampled splitters range-partition the texts, an external sort puts equal texts next to
each other, and each row is compared in full with its neighbour. The splitters compare
the first characters and then a digest of the whole text, so Spark's driver holds short
keys however long the texts are.

A text with so many copies that it would fill more than its share of a partition is cut
into several runs. Such texts are found with a map-side combined count; there can be only
a few times as many as there are partitions, so their totals are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarlens.llm.common import packed, partitions_of, stored

HEAD_CHARS = 32
RUNS_PER_PARTITION = 4


def mark_copies(docs: DataFrame, text: Column, order: Column, keep_largest: bool = False) -> DataFrame:
    """Mark in every group of equal texts the one row that stays.

    Returns one row per input row: `row` (the input row), `keep_id`, `group_size`, `kept`
    and `text_sha256`. The row with the smallest `order` stays, or the largest on request.

    `text` is compared as given, so normalise it before; NULL counts as the empty text.
    Rows whose `order` is NULL stay only if their whole group has none. Of repeated rows
    with equal text and order exactly one stays. An empty table gives an empty result.
    """
    best, ranked = (F.max, F.desc_nulls_last) if keep_largest else (F.min, F.asc_nulls_last)
    content = F.coalesce(text, F.lit(""))
    rows = packed(docs, content=content, rank_by=order, digest=F.sha2(content, 256))

    share = docs.count() // (RUNS_PER_PARTITION * partitions_of(docs)) + 1
    copies = rows.groupBy("digest").agg(F.count(F.lit(1)).alias("all_copies"), best("rank_by").alias("all_best"))
    frequent = stored(copies.where(F.col("all_copies") > share).withColumn("runs", F.ceil(F.col("all_copies") / share)))

    ranged = (
        rows.join(F.broadcast(frequent), "digest", "left")
        .withColumn("head", F.substring("content", 1, HEAD_CHARS))
        .withColumn("run", F.pmod(F.xxhash64("rank_by"), F.coalesce("runs", F.lit(1))))
        .repartitionByRange("head", "digest", "run")
    )
    equal = Window.partitionBy("head", "digest", "run", "content").orderBy(ranked("rank_by"))
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = ranged.select(
        "row", "rank_by", "digest", "all_best", "all_copies",
        F.row_number().over(equal).alias("place"),
        F.first("rank_by").over(whole).alias("run_best"),
        F.count(F.lit(1)).over(whole).alias("run_copies"),
    )
    keep_id = F.when(F.col("all_copies").isNull(), F.col("run_best")).otherwise(F.col("all_best"))
    return marked.select(
        "row",
        keep_id.alias("keep_id"),
        F.coalesce("all_copies", "run_copies").alias("group_size"),
        ((F.col("place") == 1) & F.col("rank_by").eqNullSafe(keep_id)).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
