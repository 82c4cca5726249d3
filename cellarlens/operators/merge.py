"""Merging exports into the per-member purchase table, and export bookkeeping.

Each export is a member's full history up to its download day, so the newest export of
a member replaces all lines of older ones. The newest export is found with a max over
(downloaded_at, export_id) per member, which is a partial aggregation, and the lines
are kept with an equi-join on export_id. Spark broadcasts the newest-export table when
its measured size is under the broadcast threshold and falls back to a sort-merge join,
split by adaptive execution where an export is skewed, when it is not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarlens.functions.cleaning import parse_purchase_date
from cellarlens.operators.cleaning import CLEAN_COLUMNS, clean_lines
from cellarlens.schemas import EXPORT_FIELDS
from cellarlens.session import fits_broadcast, sorting_parts
from cellarlens.sources.exports import data_lines, dedupe_lines


def newest_exports(exports: DataFrame) -> DataFrame:
    """(member_id, export_id) of each member's newest export: latest download, then id."""
    best = exports.groupBy("member_id").agg(F.max(F.struct("downloaded_at", "export_id")).alias("_n"))
    return best.select("member_id", F.col("_n.export_id").alias("export_id"))


LINE_SALTS = 16


def join_exports(lines: DataFrame, exports: DataFrame, salts: int = LINE_SALTS, salted_by: Sequence[str] = ("line_no",),
                 parts: int | None = None) -> DataFrame:
    """Lines of the listed exports with the export columns, also where one export is very large.

    Each line gets a salt from its columns `salted_by`. When the export side is too large to broadcast,
    each export row is repeated once per salt, so the sort-merge join is keyed on (export_id, salt)
    and one large export is spread over `salts` tasks. A broadcast join has no such need. Its export
    rows stay single, since every task holds all of them, and Spark's estimate would not count the repeats.

    With `parts`, the result is dealt into so many parts, lines of an export that are equal in `salted_by` together.
    """
    salted_lines = lines.withColumn("_salt", F.pmod(F.xxhash64(*salted_by), F.lit(salts)).cast("int"))
    if fits_broadcast(exports):
        joined = salted_lines.join(exports, "export_id")
        return joined.repartition(parts, "export_id", *salted_by) if parts else joined
    if parts:
        salted_lines = salted_lines.repartition(parts, "export_id", "_salt")
    salted_exports = exports.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_lines.join(salted_exports, ["export_id", "_salt"], "inner")


def line_runs(lines: DataFrame, exports: DataFrame) -> DataFrame:
    """Data lines of the listed exports, equal ones on consecutive line numbers folded into one row.

    Each row has the export columns, the five text fields, `first_line_no` and `copies`, the number
    of lines. Among equal lines in order, a run starts and ends where the next number is more than
    one away. Lines that landed twice share a number and so need no removal of their own. The text
    is shuffled once: for the join, or else for the window.
    """
    own = [c for c in exports.columns if c != "export_id"]
    equal = Window.partitionBy("export_id", "_salt", *EXPORT_FIELDS).orderBy("line_no")
    number, before, after = F.col("line_no"), F.lag("line_no").over(equal), F.lead("line_no").over(equal)
    placed = join_exports(data_lines(lines), exports, salted_by=EXPORT_FIELDS).select(
        "*", F.coalesce(before < number - 1, F.lit(True)).alias("_starts"), F.coalesce(after > number + 1, F.lit(True)).alias("_ends"))
    ends = placed.where(F.col("_starts") | F.col("_ends"))
    runs = ends.withColumn("_last", F.when(F.col("_ends"), number).otherwise(F.lead("line_no").over(equal))).where(F.col("_starts"))
    return runs.select("export_id", *own, *EXPORT_FIELDS, number.alias("first_line_no"), (F.col("_last") - number + 1).cast("bigint").alias("copies"))


def lines_of(lines: DataFrame, exports: DataFrame) -> DataFrame:
    """Data lines of the listed exports, joined to the export columns, copies removed.

    The deduplication is satisfied by the join's partitioning and adds no shuffle.
    """
    return dedupe_lines(join_exports(data_lines(lines), exports), "_salt").drop("_salt")


def merge_exports(lines: DataFrame, exports: DataFrame, categories: DataFrame) -> DataFrame:
    """Clean lines of each member's newest export, with the member id in front.

    Lines are cleaned where they are read, so that the join and the removal of re-delivered
    lines shuffle only the cleaned columns that a job uses. The number of parts grows with the
    landed lines, so the sort that finds copies takes no more memory in a task when they do.
    """
    cleaned = clean_lines(data_lines(lines), categories)
    current = dedupe_lines(join_exports(cleaned, newest_exports(exports), parts=sorting_parts(lines)), "_salt")
    return current.select("member_id", "export_id", "line_no", *CLEAN_COLUMNS)


def current_purchases(lines: DataFrame, exports: DataFrame, categories: DataFrame) -> DataFrame:
    """The per-member purchase table all analytics read."""
    return merge_exports(lines, exports, categories)


def purchases_as_of(lines: DataFrame, exports: DataFrame, categories: DataFrame, as_of: Column | str) -> DataFrame:
    """The purchase table as it stood at `as_of`, from the exports landed by then."""
    moment = F.lit(as_of).cast("timestamp_ntz") if isinstance(as_of, str) else as_of
    landed = exports.where(F.col("landed_at") <= moment)
    return merge_exports(lines, landed, categories)


def member_export_history(exports: DataFrame) -> DataFrame:
    """Each export with its place in the member's download and landing order.

    `current_after` is the member's newest export among those landed by this one's
    landing time. Windows are per member, whose export count is small by nature.
    """
    member = Window.partitionBy("member_id")
    by_download = member.orderBy("downloaded_at", "export_id")
    by_landing = member.orderBy("landed_at", "export_id")
    landed_so_far = member.orderBy("landed_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    best = F.max(F.struct("downloaded_at", "export_id")).over(landed_so_far)
    out = exports.select(
        "export_id", "member_id",
        F.row_number().over(by_download).cast("int").alias("seq"),
        F.row_number().over(by_landing).cast("int").alias("landed_seq"),
        best["export_id"].alias("current_after"),
    )
    return out.withColumn("superseded_on_arrival", F.col("current_after") != F.col("export_id"))


def export_changes(lines: DataFrame, exports: DataFrame) -> DataFrame:
    """Lines added and dropped between each member's newest export and the one before.

    Lines compare as multisets of their five text fields: the copies of each distinct
    line are counted per side with one aggregation (map-side combined, so a line
    repeated many times is not a hot key), then compared.
    """
    ranked = exports.select(
        "member_id", "export_id", "downloaded_at",
        F.row_number().over(Window.partitionBy("member_id").orderBy(F.desc("downloaded_at"), F.desc("export_id"))).alias("_rank"),
    ).where(F.col("_rank") <= 2)
    pairs = ranked.groupBy("member_id").agg(
        F.max(F.when(F.col("_rank") == 1, F.col("export_id"))).alias("new_export_id"),
        F.max(F.when(F.col("_rank") == 2, F.col("export_id"))).alias("old_export_id"),
        F.max(F.when(F.col("_rank") == 2, F.col("downloaded_at"))).alias("_old_downloaded"),
    ).where(F.col("old_export_id").isNotNull())
    sides = ranked.select("member_id", "export_id", (F.col("_rank") == 1).alias("_is_new"))
    copies = line_runs(lines, sides).groupBy("member_id", *EXPORT_FIELDS).agg(
        F.sum(F.when(F.col("_is_new"), F.col("copies")).otherwise(0)).alias("_n_new"),
        F.sum(F.when(F.col("_is_new"), 0).otherwise(F.col("copies"))).alias("_n_old"),
    )
    per_line = copies.join(pairs, "member_id", "inner").select(
        "member_id",
        F.greatest(F.col("_n_new") - F.col("_n_old"), F.lit(0)).alias("_added"),
        F.greatest(F.col("_n_old") - F.col("_n_new"), F.lit(0)).alias("_dropped"),
        (parse_purchase_date(F.col("purchase_date")) <= F.to_date("_old_downloaded")).alias("_early"),
    )
    totals = per_line.groupBy("member_id").agg(
        F.sum("_added").alias("added"),
        F.sum("_dropped").alias("dropped"),
        F.sum(F.when(F.col("_early"), F.col("_added")).otherwise(0)).alias("backdated"),
    )
    out = pairs.join(totals, "member_id", "left")
    return out.select(
        "member_id", "old_export_id", "new_export_id",
        F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
        F.coalesce("dropped", F.lit(0)).cast("bigint").alias("dropped"),
        F.coalesce("backdated", F.lit(0)).cast("bigint").alias("backdated"),
    )
