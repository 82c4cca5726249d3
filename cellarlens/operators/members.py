"""Per-member and per-product views of the purchase table.

A member's history can be heavy-tailed, so nothing here holds a member's rows in one
place: every view first aggregates to a small grain (member and day, member and code)
with map-side combining, and windows only ever see those aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarlens.operators.analytics import MONEY, PRICE, spent
from cellarlens.operators.cleaning import clean_lines
from cellarlens.operators.merge import line_runs, newest_exports
from cellarlens.schemas import BAND_LABELS


def member_spend_summary(purchases: DataFrame) -> DataFrame:
    """Rows, spend, mean price, date range and exact distinct products per member."""
    per_code = purchases.groupBy("member_id", "product_code").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(PRICE).alias("_s"), F.count(PRICE).alias("_c"),
        F.min("purchase_date").alias("_d0"), F.max("purchase_date").alias("_d1"))
    return per_code.groupBy("member_id").agg(
        F.sum("_n").cast("bigint").alias("purchases"),
        F.coalesce(F.sum("_s"), F.lit(0)).cast(MONEY).alias("total_spent"),
        (F.sum("_s").cast("double") / F.sum("_c")).alias("avg_price"),
        F.min("_d0").alias("first_purchase_date"),
        F.max("_d1").alias("last_purchase_date"),
        F.count("product_code").cast("bigint").alias("distinct_products"),
    )


def distinct_products_per_member(purchases: DataFrame) -> DataFrame:
    """Distinct product codes per member, counted by a two-stage aggregation.

    Grouping on (member_id, product_code) first collapses repeats map-side; the second
    stage counts one row per distinct pair. The result is exact, so it meets any error
    bound a sketch would, for the cost of one shuffle of distinct pairs.
    """
    pairs = purchases.where(F.col("product_code").isNotNull()).select("member_id", "product_code").distinct()
    return pairs.groupBy("member_id").agg(F.count(F.lit(1)).cast("double").alias("distinct_products_est"))


def member_monthly_spend(purchases: DataFrame) -> DataFrame:
    """Rows and spend per member and calendar month."""
    dated = purchases.where(F.col("purchase_date").isNotNull())
    return dated.groupBy("member_id", "purchase_year", "purchase_month").agg(
        F.count(F.lit(1)).alias("purchases"), spent().alias("spent"))


def member_top_regions(purchases: DataFrame, k: int = 3) -> DataFrame:
    """Each member's `k` most frequent region codes, ties by code."""
    counted = purchases.where(F.col("region_code").isNotNull()).groupBy("member_id", "region_code").agg(
        F.count(F.lit(1)).alias("purchases"))
    order = Window.partitionBy("member_id").orderBy(F.desc("purchases"), F.col("region_code").cast("binary"))
    ranked = counted.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select("member_id", "rank", "region_code", "purchases")


def band_mix_by_member(purchases: DataFrame) -> DataFrame:
    """Rows per member in each of the five bands, zero bands included.

    One aggregation per member counts all five bands at once, and a fixed five-way
    explode turns the counts into rows, so empty bands appear without a join.
    """
    counted = purchases.groupBy("member_id").agg(*[
        F.count(F.when(F.col("price_category") == label, 1)).alias(f"_b{i}")
        for i, label in enumerate(BAND_LABELS)
    ])
    stacked = counted.select("member_id", F.explode(F.array(*[
        F.struct(F.lit(label).alias("price_category"), F.lit(i + 1).alias("band_order"),
                 F.col(f"_b{i}").cast("bigint").alias("purchases"))
        for i, label in enumerate(BAND_LABELS)
    ])).alias("_r"))
    return stacked.select("member_id", "_r.price_category", "_r.band_order", "_r.purchases")


def cumulative_spend(purchases: DataFrame) -> DataFrame:
    """Running total of each member's spend by purchase day.

    The window runs over daily totals, at most one row per member and day.
    """
    daily = purchases.where(F.col("purchase_date").isNotNull()).groupBy("member_id", "purchase_date").agg(
        spent().alias("day_spent"))
    running = Window.partitionBy("member_id").orderBy("purchase_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_spent", F.sum("day_spent").over(running).cast(MONEY))


def repeat_products(purchases: DataFrame) -> DataFrame:
    """Products a member bought on at least two distinct days."""
    dated = purchases.where(F.col("product_code").isNotNull() & F.col("purchase_date").isNotNull())
    per_day = dated.groupBy("member_id", "product_code", "purchase_date").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(PRICE).alias("_s"))
    per_code = per_day.groupBy("member_id", "product_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("purchase_days"),
        F.sum("_n").cast("bigint").alias("lines"),
        F.min("purchase_date").alias("first_date"),
        F.max("purchase_date").alias("last_date"),
        F.coalesce(F.sum("_s"), F.lit(0)).cast(MONEY).alias("spent"),
    )
    return per_code.where(F.col("purchase_days") >= 2)


def drink_window_status(purchases: DataFrame, as_of_year: int = 2026) -> DataFrame:
    """Bottles per member whose drinking window is open, not yet open, or unknown."""
    start = F.col("drink_start_year")
    status = F.when(start.isNull(), "unknown").when(start <= as_of_year, "ready").otherwise("waiting")
    return purchases.groupBy("member_id", status.alias("status")).agg(
        F.count(F.lit(1)).alias("bottles"), spent().alias("spent"))


def product_price_history(purchases: DataFrame) -> DataFrame:
    """Rows, members, price range, distinct prices and date range per product code.

    The purchases are pre-aggregated once on (code, member, price), so a product bought
    by a third of all lines is combined map-side; the distinct member and price counts
    then run over that much smaller aggregate in one further aggregation.
    """
    coded = purchases.where(F.col("product_code").isNotNull())
    fine = coded.groupBy("product_code", "member_id", "purchase_price").agg(
        F.count(F.lit(1)).alias("_n"), F.min("purchase_date").alias("_d0"), F.max("purchase_date").alias("_d1"))
    return fine.groupBy("product_code").agg(
        F.sum("_n").cast("bigint").alias("lines"),
        F.count_distinct("member_id").cast("bigint").alias("members"),
        F.min("purchase_price").alias("min_price"),
        F.max("purchase_price").alias("max_price"),
        F.count_distinct("purchase_price").cast("bigint").alias("distinct_prices"),
        F.min("_d0").alias("first_date"),
        F.max("_d1").alias("last_date"),
    )


def price_quantiles_by_type(purchases: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of price per wine type.

    `percentile_approx` keeps a mergeable quantile summary per group, so partial
    summaries combine across tasks; its rank error is at most 1/accuracy of the rows.
    """
    priced = purchases.where(F.col(PRICE).isNotNull())
    qs = F.percentile_approx(PRICE, [0.25, 0.5, 0.75, 0.9], accuracy)
    out = priced.groupBy("wine_type").agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    return out.select("wine_type", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])])


def heavy_products(purchases: DataFrame, share: float = 0.01) -> DataFrame:
    """Product codes holding at least `share` of all coded lines, with their line counts.

    Counts come from a grouped count with map-side combining, so they are exact and
    no candidate cap is needed; the total is a scalar subquery.
    """
    coded = purchases.where(F.col("product_code").isNotNull())
    total = coded.select(F.count(F.lit(1))).scalar()
    counted = coded.groupBy("product_code").agg(F.count(F.lit(1)).alias("_n"))
    return counted.where(F.col("_n") >= total * share).select(
        "product_code", F.col("_n").cast("double").alias("est_lines"))



def spend_by_region_year(purchases: DataFrame) -> DataFrame:
    """Spend and rows per region code and purchase year, for a regional trend chart."""
    dated = purchases.where(F.col("purchase_year").isNotNull() & F.col("region_code").isNotNull())
    return dated.groupBy("region_code", "purchase_year").agg(
        F.count(F.lit(1)).alias("purchases"), spent().alias("spent"))


def member_type_loyalty(purchases: DataFrame) -> DataFrame:
    """Per member: the most bought wine type (ties by type) and its share of the member's rows.

    Rows are first counted per (member, type); the ranking window then sees one row per
    type a member bought, never the member's purchases themselves.
    """
    per_type = purchases.groupBy("member_id", "wine_type").agg(F.count(F.lit(1)).alias("_n"))
    member = Window.partitionBy("member_id")
    ranked = per_type.select(
        "member_id", "wine_type", "_n", F.sum("_n").over(member).alias("_total"),
        F.row_number().over(member.orderBy(F.desc("_n"), F.col("wine_type").cast("binary"))).alias("_rank"))
    top = ranked.where(F.col("_rank") == 1)
    return top.select("member_id", F.col("wine_type").alias("top_type"), F.col("_n").cast("bigint").alias("top_purchases"),
                      F.col("_total").cast("bigint").alias("purchases"), (F.col("_n") / F.col("_total")).alias("share"))


def purchase_quantities(lines: DataFrame, exports: DataFrame, categories: DataFrame) -> DataFrame:
    """Current purchases with the bottles of each, and what the member spent on that day.

    An export repeats a line for every bottle, so equal lines on consecutive line numbers are one
    purchase. They are folded before the cleaning, which then sees one row for each purchase.
    """
    runs = line_runs(lines, newest_exports(exports)).withColumnRenamed("copies", "bottles")
    priced = clean_lines(runs, categories).withColumn("line_total", (F.col("bottles") * F.col("purchase_price")).cast("decimal(28,2)"))
    day = F.coalesce(F.sum("line_total").over(Window.partitionBy("member_id", "purchase_date")), F.lit(0)).cast("decimal(28,2)")
    return priced.withColumn("day_total", F.when(F.col("purchase_date").isNotNull(), day)).select(
        "export_id", "first_line_no", "member_id", "product_name", "product_code", "purchase_date", "purchase_price",
        "bottles", "line_total", "day_total")


def member_retention(purchases: DataFrame, exports: DataFrame) -> DataFrame:
    """How many members still buy in the years after their first purchase, per starting year.

    A year counts for a member only if the newest export was downloaded after its end, since an
    export tells nothing about later purchases.
    """
    yearly = purchases.where(F.col("purchase_year").isNotNull()).groupBy("member_id", "purchase_year").agg(F.sum("purchase_price").alias("_spent"))
    covered = exports.groupBy("member_id").agg((F.year(F.max("downloaded_at")) - 1).alias("_last"))
    starts = yearly.groupBy("member_id").agg(F.min("purchase_year").alias("cohort_year")).join(covered, "member_id")
    observed = starts.where(F.col("cohort_year") <= F.col("_last")).select(
        "member_id", "cohort_year", F.explode(F.sequence("cohort_year", "_last")).alias("purchase_year"))
    active = yearly.withColumn("_active", F.lit(1))
    counted = observed.join(active, ["member_id", "purchase_year"], "left").groupBy(
        "cohort_year", (F.col("purchase_year") - F.col("cohort_year")).alias("years_since")).agg(
        F.count(F.lit(1)).alias("observed"), F.count("_active").alias("active"),
        F.coalesce(F.sum("_spent"), F.lit(0)).cast("decimal(28,2)").alias("spent"))
    return counted.select("cohort_year", "years_since", "observed", "active", (F.col("active") / F.col("observed")).alias("retention"), "spent")
