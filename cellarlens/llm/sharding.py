"""A uniform random shuffle into shards of exact size.

The rows lie in blocks. For every block and shard the number of rows that move between
them is drawn from the distribution that a uniform shuffle would give (a hypergeometric
communication matrix), so every shard gets exactly its size. Each block permutes its rows
and deals them out by its line of the matrix; after the exchange each shard permutes what
it received. A shard is permuted in many bins of a second random key, whose counts give
the first slot of each bin, so no task holds a whole shard.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarlens.llm.common import packed, partitions_of, stored, uniform


def draw_successes(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """One hypergeometric number: how many of `draws` rows taken from `good + bad` are good.

    It inverts the distribution over the values within 12 standard deviations of the
    mean, which holds for any table size.
    """
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    total = good + bad
    mean = draws * good / total
    spread = 12 * math.sqrt(max(mean * (bad / total) * (total - draws) / max(total - 1, 1), 1.0)) + 12
    low, high = max(low, int(mean - spread)), min(high, int(mean + spread) + 1)
    k = np.arange(low, high, dtype=float)
    steps = np.log(good - k) + np.log(draws - k) - np.log(k + 1) - np.log(bad - draws + k + 1)
    weight = np.concatenate([[0.0], np.cumsum(steps)])
    chance = np.cumsum(np.exp(weight - weight.max()))
    return low + int(np.searchsorted(chance, rng.random() * chance[-1], side="right"))


def communication_matrix(block_sizes: list[int], shard_sizes: list[int], seed: int) -> list[list[int]]:
    """Rows that go from each block to each shard; lines and columns add up to the sizes."""
    rng, open_slots, matrix = np.random.default_rng(seed), list(shard_sizes), []
    for size in block_sizes:
        line, left, others = [], size, sum(open_slots)
        for slots in open_slots:
            others -= slots
            line.append(draw_successes(rng, slots, others, left))
            left -= line[-1]
        matrix.append(line)
        open_slots = [slots - moved for slots, moved in zip(open_slots, line, strict=True)]
    return matrix


def shuffle_into_shards(docs: DataFrame, doc_id: Column, n_shards: int, seed: int = 0) -> DataFrame:
    """Give every row a shard from 0 to `n_shards - 1` and a slot in it.

    Returns one row per input row: `row` (the input row), `shard` and `slot`. Shards differ
    by one row at most; slots count from 0 without gaps. Every order of the rows is equally
    likely, and a seed always gives the same one. Only row counts per block reach Spark's driver.

    Texts and other columns may be NULL. Rows that repeat an id, or have none, are placed
    like others, but which of them gets which place is not fixed. An empty table gives an
    empty result.
    """
    n_blocks = partitions_of(docs)
    block = F.floor(uniform(seed, doc_id) * n_blocks).cast("int")
    keys = {"block": block, "order": uniform(seed + 1, doc_id), "second": uniform(seed + 2, doc_id)}

    counts = dict(docs.groupBy(block.alias("block")).count().collect())
    blocks = sorted(counts)
    total = sum(counts.values())
    shard_sizes = [total // n_shards + (k < total % n_shards) for k in range(n_shards)]
    matrix = communication_matrix([counts[b] for b in blocks], shard_sizes, seed)
    ends = [(b, np.cumsum(line).tolist()) for b, line in zip(blocks, matrix, strict=True)]
    schema = T.StructType([T.StructField("block", T.IntegerType()), T.StructField("ends", T.ArrayType(T.LongType()))])
    dealt = docs.sparkSession.createDataFrame(ends, schema)

    def deal(rows: DataFrame) -> DataFrame:
        """Permute each block and give each of its rows the shard that its place falls to."""
        place = F.row_number().over(Window.partitionBy("block").orderBy("order", "second"))
        return (
            rows.withColumn("place", place).join(F.broadcast(dealt), "block")
            .withColumn("shard", F.size(F.filter("ends", lambda end: end < F.col("place"))))
            .withColumn("bin", F.floor(F.col("second") * n_blocks).cast("int"))
        )

    bins = deal(docs.select(*[c.alias(n) for n, c in keys.items()])).groupBy("shard", "bin").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(bins.select("shard", "bin", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))

    in_bin = F.row_number().over(Window.partitionBy("shard", "bin").orderBy("second", "order"))
    return (
        deal(packed(docs, **keys)).withColumn("in_bin", in_bin).join(starts, ["shard", "bin"])
        .select("row", "shard", (F.col("start") + F.col("in_bin") - 1).alias("slot"))
    )
