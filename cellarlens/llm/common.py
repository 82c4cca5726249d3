"""What the corpus operators share: stored intermediate tables and seeded hashes."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterator
from types import ModuleType

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from cellarlens.session import shared_dir

# A word is a run of characters other than the space and the five ASCII controls TAB to CR.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Results go back to Spark after so many texts, which bounds what a task holds.
ROWS_AT_ONCE = 256


def ship_by_value(module: ModuleType) -> None:
    """Send the module's task functions inside each task, so executors need no install."""
    cloudpickle.register_pickle_by_value(module)


ship_by_value(sys.modules[__name__])


def stored(df: DataFrame) -> DataFrame:
    """`df` computed once, written below the shared folder and read back.

    Every later use reads the stored files, so a lost executor costs only its own tasks
    and values such as partition numbers stay as they were written. The files belong to
    the job that reads them and stay until the shared folder is cleared.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/cellarlens/corpus/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def partitions_of(df: DataFrame) -> int:
    """The number of partitions that the session's shuffles use."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def uniform(seed: int, *columns: Column) -> Column:
    """A number in (0, 1) that depends only on the seed and the columns' values."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return (bits.cast("double") + 0.5) / float(1 << 53)


def packed(docs: DataFrame, **columns: Column) -> DataFrame:
    """One struct column `row` with all of `docs`, next to the named columns.

    Operators add their results beside `row`, so input columns of any name are safe.
    """
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *[c.alias(n) for n, c in columns.items()])


def text_function(prepare: Callable[[], Callable[[bytes | None], object]], returns: str) -> Callable[[Column], Column]:
    """A column function that computes one value per text, in Arrow batches.

    `prepare` runs once per task and gives the function that takes a text's UTF-8 bytes.
    The result counts as not repeatable, so that Spark computes it once per row.
    """
    kind = to_arrow_type(T.DataType.fromDDL(returns))

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = prepare()
        for texts in batches:
            for start in range(0, len(texts), ROWS_AT_ONCE):
                yield pa.array([function(text.as_py()) for text in texts[start : start + ROWS_AT_ONCE]], kind)

    udf = F.arrow_udf(compute, returns).asNondeterministic()
    return lambda text: udf(text.cast("binary"))


def hashes_low(key: Column, share: Column) -> Column:
    """Whether the key's hash is among the lowest `share` (0 to 1) of all hashes."""
    return (F.xxhash64(key).cast("double") + 2.0**63) <= share * 2.0**64


def sample_rows(rows: DataFrame, key: Column, n: int) -> DataFrame:
    """At most `n` rows, those whose keys hash lowest: a sample that is the same in every run.

    Over twice as many as needed are let through by their hash first, so that few rows reach the last
    task. Where keys repeat a lot, the sample may have fewer rows than `n`.
    """
    likely = rows.where(hashes_low(key, F.lit((2 * n + 30) / max(rows.count(), 1))))
    return likely.orderBy(F.xxhash64(key), key).limit(n)
