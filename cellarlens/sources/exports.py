"""Purchase-export sources: landed export lines, or the CSV export files themselves."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarlens.functions.cleaning import null_token
from cellarlens.schemas import (
    BANNER_PREFIX,
    BYTE_ORDER_MARK,
    CSV_SCHEMA,
    EXPORT_FIELDS,
    EXPORT_HEADER,
)


def is_banner(df: DataFrame) -> Column:
    """The banner line: `#Download date:` (after one byte-order mark) and no other field.

    Null checks come first and the prefix test is a plain `startswith`, so the test is
    cheap on the data lines that make up nearly all rows.
    """
    others_null = None
    for field in EXPORT_FIELDS[1:]:
        cond = F.col(field).isNull()
        others_null = cond if others_null is None else others_null & cond
    name = F.col("product_name")
    prefixed = name.startswith(BANNER_PREFIX) | name.startswith(BYTE_ORDER_MARK + BANNER_PREFIX)
    return F.coalesce(others_null & prefixed, F.lit(False))


def is_header(df: DataFrame) -> Column:
    """The header line: exactly the five column titles."""
    cond = None
    for field, title in zip(EXPORT_FIELDS, EXPORT_HEADER):
        eq = F.col(field) == F.lit(title)
        cond = eq if cond is None else cond & eq
    return F.coalesce(cond, F.lit(False))


def data_lines(lines: DataFrame, *more: Column) -> DataFrame:
    """Landed lines minus banner and header lines, with missing-value tokens as NULL, and `more` columns.

    Lines are recognised by content, not position, so any split of a file works.
    The five text fields are otherwise unchanged.
    """
    kept = lines.where(~is_banner(lines) & ~is_header(lines))
    return kept.select("export_id", "line_no", *[null_token(F.col(f)).alias(f) for f in EXPORT_FIELDS], *more)


def read_purchase_exports(lines: DataFrame) -> DataFrame:
    """One row per distinct (export_id, line_no) data line.

    A re-delivered file lands its lines twice under the same (export_id, line_no); those
    copies count once. Repeated purchases on different line numbers all stay.
    """
    return dedupe_lines(data_lines(lines))


def dedupe_lines(lines: DataFrame, *apart: str) -> DataFrame:
    """Keep one copy of each (export_id, line_no).

    Landed rows sharing (export_id, line_no) are identical copies, so any of them may stay. A
    window finds them after the shuffle: nearly all lines are unique, so a `distinct` would
    first fill each scanning task's memory with its share of the table and combine nothing.
    Only the columns used later are shuffled. A partitioning by columns named in `apart`, in
    which copies are equal too, is kept.
    """
    copies = Window.partitionBy(*apart, "export_id", "line_no").orderBy("line_no")
    return lines.withColumn("_earlier", F.lag("line_no").over(copies)).where(F.col("_earlier").isNull()).drop("_earlier")


# The export's number in the name of its file, or of the folder that Spark wrote as that file.
EXPORT_NUMBER = r"_CSV_([0-9]+)"


# Characters read at once. The parser's default of a million is set aside anew for every file, however small.
CSV_BUFFER = 65536
# What opening a small file costs, in bytes read meanwhile. Spark's own default of 4 MB would start a task for every few exports.
OPEN_COST = "64k"


@contextmanager
def small_files(spark: SparkSession) -> Iterator[None]:
    """While this lasts, jobs read many small files in each task."""
    key = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, OPEN_COST)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def find_export_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """(export_id, file, repeated) of every export file; no content is read.

    A file delivered again, in another folder or as a browser's `(1)` copy, is `repeated`.
    Files without an export number never are, and have a NULL id. Spark lists no files of zero bytes.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    file = F.col("_metadata.file_path")
    listed = found.select(export_number(file).alias("export_id"), file.alias("file"))
    deliveries = Window.partitionBy("export_id", F.when(F.col("export_id").isNull(), F.col("file"))).orderBy("file")
    return listed.select("export_id", "file", (F.row_number().over(deliveries) > 1).alias("repeated"))


def export_number(file: Column) -> Column:
    """The export's number in the path of its file, else NULL."""
    return F.regexp_extract(file, EXPORT_NUMBER, 1).try_cast("bigint")


def read_purchase_csv(spark: SparkSession, paths: str | Sequence[str], repeated: DataFrame | None = None) -> DataFrame:
    """Data lines of export CSV files, read with a fixed all-text schema and no header handling.

    `line_no` is the line's place in its file, banner and header included, so equal lines
    of one file stay apart. A quoted field may hold line breaks, hence one task reads a
    file from start to end; files are read in parallel. Files in `repeated`, by default those that
    `find_export_files` calls so, are left out as a whole.
    """
    if repeated is None:
        repeated = find_export_files(spark, paths).where("repeated").select("file")
    raw = (
        spark.read.schema(CSV_SCHEMA)
        .option("header", "false")
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("multiLine", "true")
        .option("inputBufferSize", CSV_BUFFER)
        .option("recursiveFileLookup", "true")
        .csv(paths)
    )
    placed = raw.select(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("_place"), *EXPORT_FIELDS)
    number = export_number(F.col("file"))
    # one file is left of each export, so its number tells the file's lines apart from others
    wanted = placed.join(repeated, "file", "left_anti").select(
        number.alias("export_id"), F.when(number.isNull(), F.col("file")).alias("_unnumbered"), "_place", *EXPORT_FIELDS)
    line_no = F.row_number().over(Window.partitionBy("export_id", "_unnumbered").orderBy("_place")).alias("line_no")
    return data_lines(wanted.select("export_id", line_no, *EXPORT_FIELDS))
