"""Filters rows where they are read, so that a join after it shuffles few rows without a partner."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def likely_among(rows: DataFrame, key: Column, wanted: DataFrame, bits: int = 1 << 24) -> DataFrame:
    """`rows` without most of those whose key is not in `wanted`, a table of one column.

    The wanted keys set bits of a map of fixed size, which is broadcast: at most one line for
    every 64 bits. No row with a wanted key is lost; a few others stay, and more of them when
    there are more wanted keys than bits. `wanted` is computed here and again by the join
    that follows, so store it before if it is costly.
    """
    place = F.pmod(F.xxhash64(F.col(wanted.columns[0]).cast("string")), bits)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    lines = wanted.select(F.shiftright(place, 6).alias("_line"), bit.alias("_bit")).groupBy("_line").agg(F.bit_or("_bit").alias("_bits"))
    own = F.pmod(F.xxhash64(key.cast("string")), bits)
    found = rows.join(F.broadcast(lines), F.shiftright(own, 6) == F.col("_line"))
    return found.where(F.getbit("_bits", (own % 64).cast("int")) == 1).drop("_line", "_bits")
