"""Mixing text sources to target weights.

Each source gets a budget of words from its weight. Whole epochs of the source come
first; the rest of the budget is a weighted sample without replacement: every document
draws an exponential key scaled by its quality weight (Efraimidis and Spirakis), and
documents are taken in key order until their running word count reaches the budget.

The running count is found from range-partitioned keys, block sums and one block per
source, so a source that holds much of the corpus is spread over many tasks. Texts are
not shuffled: each source's last key is joined back to the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarlens.llm.common import packed, stored, uniform
from cellarlens.operators.ranking import number_rows

SALTS = 64


def weights_in_turn(docs: DataFrame, source: Column, cycle: Sequence[float]) -> DataFrame:
    """(source, weight): the sources by name, NULL last, weigh the cycle's values in turn."""
    names = docs.select(source.alias("source")).distinct()
    numbered = number_rows(names, [], [F.col("source").asc_nulls_last()])
    turn = F.array(*[F.lit(float(w)) for w in cycle])
    return numbered.select("source", F.get(turn, ((F.col("row_number") - 1) % len(cycle)).cast("int")).alias("weight"))


def set_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add `target` to (source, source_size, weight).

    The targets add up to `share` times all sizes and follow the weights, but none is
    above `most` times its source's size; what a full source leaves is shared out again by
    weight. The level at which sources fill up is found from sums, one round for each
    time that further sources become full.
    """
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, cap = 0.0, F.col("source_size") * most
    while True:
        full = F.col("weight") * level >= cap
        fixed, open_weight = sources.agg(
            F.sum(F.when(full, cap).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        if not open_weight or (raised := (wanted - fixed) / open_weight) <= level * (1 + 1e-12):
            break
        level = raised
    return sources.withColumn("target", F.least(cap, F.col("weight") * level))


def mix_sources(
    docs: DataFrame, doc_id: Column, source: Column, size: Column, quality: Column, weights: DataFrame,
    share: float = 1.0, most: float = 2.0, seed: int = 0,
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: `row` (the input row), `size`, `source_size`, `target`,
    `copies` (times the document is taken) and `taken` (its words in the mix). `weights`
    has (source, weight) for every source. The last document of a sample is taken when
    at least half of it fits, so a source misses its target by half a document at most.

    NULL is a source of its own. A NULL or empty text has size 0 and is taken with the
    others. A quality that is NULL or not above 0 counts as very low. Rows that repeat an
    id are taken or left together. The same input and seed always give the same mix.
    """
    worth = F.when(quality > 0, quality).otherwise(1e-6)
    key = -F.log(uniform(seed, doc_id)) / worth
    rows = packed(docs, source=source, size=size.cast("long"), key=key)

    # stored first, as the range partitioning reads its input twice, once for samples
    keyed = stored(rows.select("source", "size", "key"))
    ranged = stored(keyed.repartitionByRange("source", "key").withColumn("block", F.spark_partition_id()))
    blocks = ranged.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    sizes = ranged.groupBy("source").agg(F.sum("size").alias("source_size"))
    same = sizes["source"].eqNullSafe(weights["source"])
    sources = stored(sizes.join(weights, same, "left").select(sizes["source"], "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")))
    targets = set_targets(sources, share, most).withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(F.lit(0))
    ).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))

    in_order = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = blocks.withColumn("before", F.sum("block_size").over(in_order) - F.col("block_size")).alias("b")
    joined = running.join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
    last_block = joined.where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("block_size") + 0.5)).groupBy(
        F.col("t.source").alias("source")
    ).agg(F.min(F.struct("block", "before", "rest")).alias("cut")).select("source", "cut.*").alias("c")
    by_key = Window.partitionBy("r.source").orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = (
        ranged.alias("r").join(last_block, F.col("r.source").eqNullSafe(F.col("c.source")) & (F.col("r.block") == F.col("c.block")))
        .withColumn("reached", F.col("before") + F.sum("size").over(by_key) - F.col("size") / 2)
        .groupBy(F.col("r.source").alias("source"), "c.block")
        .agg(F.max(F.when(F.col("reached") <= F.col("rest"), F.col("key"))).alias("in_block"), F.min("key").alias("block_start"))
        # with no document of its last block taken, the sample ends before that block
        .select("source", F.coalesce("in_block", F.col("block_start") * (1 - 1e-15)).alias("last_key"))
    ).alias("k")
    plan = stored(
        targets.alias("t").join(cuts, F.col("t.source").eqNullSafe(F.col("k.source")), "left")
        .select(F.col("t.source").alias("plan_source"), "source_size", "target", "epochs", F.coalesce("last_key", F.lit(-1.0)).alias("last_key"))
        .withColumn("plan_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    )
    salted = rows.withColumn("salt", F.pmod(F.hash("key"), F.lit(SALTS)))
    taken = salted.join(plan, F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("salt") == F.col("plan_salt")), "left")
    copies = (F.col("epochs") + (F.col("key") <= F.col("last_key")).cast("long")).cast("long")
    return taken.select("row", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))
