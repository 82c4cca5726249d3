"""Summaries and chart series over the purchase table.

Every operator is a grouped aggregation with map-side partial aggregation, so the
shuffle carries one partial row per group and task whatever the skew of the key.
Sums are exact decimals; means are the exact sum divided by the count of prices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarlens.functions.cleaning import cents
from cellarlens.schemas import BAND_LABELS
from cellarlens.session import checkpointed

PRICE = "purchase_price"
MONEY = T.DecimalType(28, 2)


def spent(price: str = PRICE) -> Column:
    """Sum of the non-null prices, 0.00 when there is none."""
    return F.coalesce(F.sum(price), F.lit(0).cast(MONEY)).cast(MONEY)


def mean_price(price: str = PRICE) -> Column:
    """Exact sum of the prices over their count, as a double; NULL without prices."""
    return F.sum(price).cast("double") / F.count(price)


def purchase_summary(purchases: DataFrame) -> DataFrame:
    """One row: rows, total, mean, cheapest and dearest price, date and vintage ranges."""
    return purchases.agg(
        F.count(F.lit(1)).alias("total_purchases"),
        spent().alias("total_spent"),
        mean_price().alias("avg_price"),
        F.min(PRICE).alias("min_price"),
        F.max(PRICE).alias("max_price"),
        F.min("purchase_date").alias("first_purchase_date"),
        F.max("purchase_date").alias("last_purchase_date"),
        F.min("vintage").alias("min_vintage"),
        F.max("vintage").alias("max_vintage"),
    )


def count_by_type(purchases: DataFrame) -> DataFrame:
    """Rows per wine type, ranked by count then type.

    The ranking window sees one row per type after the aggregation, a set bounded by
    the two-character code space, so it is safe in a single partition.
    """
    counted = purchases.groupBy("wine_type").agg(F.count(F.lit(1)).alias("purchases"))
    order = Window.orderBy(F.desc("purchases"), F.asc("wine_type"))
    return counted.withColumn("rank", F.row_number().over(order).cast("int"))


def band_table(spark: SparkSession) -> DataFrame:
    """The five price bands with their order, cheapest first."""
    rows = [(label, i + 1) for i, label in enumerate(BAND_LABELS)]
    return spark.createDataFrame(rows, "price_category string, band_order int")


def count_by_price_band(purchases: DataFrame) -> DataFrame:
    """Rows in each of the five bands, zero for an empty band."""
    counted = purchases.where(F.col("price_category").isNotNull()).groupBy("price_category").agg(
        F.count(F.lit(1)).alias("purchases"))
    # The counts have at most one row per band, so broadcasting them is bounded.
    out = band_table(purchases.sparkSession).join(F.broadcast(counted), "price_category", "left")
    return out.select("price_category", "band_order",
                      F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"))


def daily_spend(purchases: DataFrame) -> DataFrame:
    """Spend per purchase day; undated rows are left out."""
    return purchases.where(F.col("purchase_date").isNotNull()).groupBy("purchase_date").agg(
        spent().alias("spent"))


def spend_by_month(purchases: DataFrame) -> DataFrame:
    """Spend per month of the year with all years pooled."""
    return purchases.where(F.col("purchase_month").isNotNull()).groupBy("purchase_month").agg(
        spent().alias("spent"))


def avg_price_by_vintage(purchases: DataFrame) -> DataFrame:
    """Mean price and rows per vintage year."""
    return purchases.where(F.col("vintage").isNotNull()).groupBy("vintage").agg(
        mean_price().alias("avg_price"), F.count(F.lit(1)).alias("purchases"))


def price_histogram(purchases: DataFrame, bins: int = 20) -> DataFrame:
    """Rows in `bins` equal-width price bins from the lowest to the highest price.

    Prices are first counted per distinct value in pence (a partial aggregation). The
    bounds are a scalar subquery over those counts, evaluated once and inlined as
    literals; adaptive execution reuses the counts' shuffle for it, so the purchases are
    read once and binning runs over the small per-price table with no join.
    """
    per_price = purchases.where(F.col(PRICE).isNotNull()).groupBy(cents(F.col(PRICE)).alias("_p")).agg(
        F.count(F.lit(1)).alias("_n"))
    # The subquery reads every column of the per-price counts, so it has the same plan as
    # the main query's input and adaptive execution reuses that shuffle for both.
    bounds = per_price.select(
        F.struct(F.min("_p").alias("lo"), F.max("_p").alias("hi"), F.sum("_n").alias("rows"))).scalar()
    return histogram_from(per_price, bounds["lo"], bounds["hi"], bins, F.col("_n"))


def price_bin(pence: Column, lo: Column, span: Column, bins: int) -> Column:
    """The bin of a price, before the top edge is put into the last bin; exact for any price."""
    return F.call_function("div", (pence - lo).cast("decimal(28,0)") * bins, span.cast("decimal(28,0)"))


def histogram_from(priced: DataFrame, lo: Column, hi: Column, bins: int, count: Column | None = None) -> DataFrame:
    """Bin pence prices `_p` given the bounds; `count` weights rows (default 1 each)."""
    span = hi - lo
    bin_no = F.when(span == 0, F.lit(0)).otherwise(
        F.least(F.lit(bins - 1), price_bin(F.col("_p"), lo, span, bins))).cast("int")
    weight = count if count is not None else F.lit(1)
    binned = priced.select(bin_no.alias("bin"), lo.alias("_lo"), span.alias("_span"), weight.alias("_w"))
    grouped = binned.groupBy("bin").agg(
        F.first("_lo").alias("_lo"), F.first("_span").alias("_span"), F.sum("_w").cast("bigint").alias("purchases"))
    return grouped.select(
        "bin",
        ((F.col("_lo") + F.col("bin") * F.col("_span").cast("double") / bins) / 100).cast("double").alias("bin_low"),
        ((F.col("_lo") + (F.col("bin") + 1) * F.col("_span").cast("double") / bins) / 100).cast("double").alias("bin_high"),
        "purchases",
    )


def filter_options(purchases: DataFrame) -> DataFrame:
    """Sorted distinct wine types and sorted distinct non-null bands.

    Each value list is the distinct set of a low-cardinality column, so numbering it
    in a single ordered window is bounded.
    """
    values = purchases.select(
        F.explode(F.array(
            F.struct(F.lit("wine_type").alias("kind"), F.col("wine_type").alias("value")),
            F.struct(F.lit("price_band").alias("kind"), F.col("price_category").alias("value")),
        )).alias("_o")
    ).select("_o.kind", "_o.value").where(F.col("value").isNotNull()).distinct()
    order = Window.partitionBy("kind").orderBy(F.col("value").cast("binary"))
    return values.withColumn("position", F.row_number().over(order).cast("int"))


def year_bounds(purchases: DataFrame, step: int = 2) -> DataFrame:
    """Slider marks every `step` years from the first purchase year to the last."""
    bounds = purchases.agg(F.min("purchase_year").alias("first_year"), F.max("purchase_year").alias("last_year"))
    marks = bounds.where(F.col("first_year").isNotNull()).select(
        F.explode(F.sequence("first_year", "last_year", F.lit(step))).alias("mark_year"), "first_year", "last_year")
    return marks.select(F.col("mark_year").cast("int"), F.col("first_year").cast("int"), F.col("last_year").cast("int"))


def top_regions(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The `k` most frequent region codes, ties by code."""
    counted = purchases.where(F.col("region_code").isNotNull()).groupBy("region_code").agg(
        F.count(F.lit(1)).alias("purchases"))
    order = Window.orderBy(F.desc("purchases"), F.col("region_code").cast("binary"))
    return counted.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)


def region_labels(purchases: DataFrame, categories: DataFrame) -> DataFrame:
    """Every distinct region code with its wine type, whether the dictionary knows it, and rows."""
    counted = purchases.groupBy("region_code").agg(
        F.first("wine_type").alias("wine_type"), F.count(F.lit(1)).alias("purchases"))
    known = categories.select(F.col("prefix").alias("_prefix"))
    joined = counted.join(known, counted["region_code"] == known["_prefix"], "left")
    return joined.select("region_code", "wine_type", F.col("_prefix").isNotNull().alias("known"), "purchases")


def spend_by_type(purchases: DataFrame) -> DataFrame:
    """Rows, spend, mean price and distinct members per wine type.

    Distinct members are counted by first grouping on (wine_type, member_id), which
    keeps the shuffle small and avoids holding a member set per type.
    """
    per_member = purchases.groupBy("wine_type", "member_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(PRICE).alias("_s"), F.count(PRICE).alias("_c"))
    return per_member.groupBy("wine_type").agg(
        F.sum("_n").cast("bigint").alias("purchases"),
        F.coalesce(F.sum("_s"), F.lit(0)).cast(MONEY).alias("spent"),
        (F.sum("_s").cast("double") / F.sum("_c")).alias("avg_price"),
        F.count(F.lit(1)).cast("bigint").alias("members"),
    )


def type_share_by_year(purchases: DataFrame) -> DataFrame:
    """Rows per (year, type) and their share of the year's rows."""
    counted = purchases.where(F.col("purchase_year").isNotNull()).groupBy("purchase_year", "wine_type").agg(
        F.count(F.lit(1)).alias("purchases"))
    year_total = F.sum("purchases").over(Window.partitionBy("purchase_year"))
    return counted.withColumn("share", F.col("purchases") / year_total)


def spend_rollup(purchases: DataFrame) -> DataFrame:
    """Spend and rows by year, quarter and month with year and quarter subtotals and a total."""
    dated = purchases.where(F.col("purchase_date").isNotNull())
    rolled = dated.rollup("purchase_year", "purchase_quarter", "purchase_month").agg(
        F.count(F.lit(1)).alias("purchases"), spent().alias("spent"), F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, "month").when(F.col("_g") == 1, "quarter")
             .when(F.col("_g") == 3, "year").otherwise("total"))
    return rolled.select(level.alias("level"), "purchase_year", "purchase_quarter", "purchase_month",
                         "purchases", "spent")


def vintage_age_profile(purchases: DataFrame) -> DataFrame:
    """Rows and mean price per wine type and age at purchase."""
    aged = purchases.where(F.col("wine_age_at_purchase").isNotNull())
    return aged.groupBy("wine_type", F.col("wine_age_at_purchase").alias("age")).agg(
        F.count(F.lit(1)).alias("purchases"), mean_price().alias("avg_price"))


def price_age_trend(purchases: DataFrame, min_rows: int = 30) -> DataFrame:
    """Least-squares line of price on age at purchase, per wine type with enough rows.

    Uses Spark's regression aggregates, which merge partial moments across tasks.
    """
    used = purchases.where(F.col(PRICE).isNotNull() & F.col("wine_age_at_purchase").isNotNull()).select(
        "wine_type", F.col(PRICE).cast("double").alias("_y"), F.col("wine_age_at_purchase").cast("double").alias("_x"))
    fit = used.groupBy("wine_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("_y").alias("_mean_y"),
        F.var_pop("_x").alias("_var_x"),
        F.regr_intercept("_y", "_x").alias("_intercept"),
        F.regr_slope("_y", "_x").alias("slope"),
        F.regr_r2("_y", "_x").alias("_r2"),
    ).where(F.col("n") >= min_rows)
    flat = F.col("_var_x") == 0
    return fit.select(
        "wine_type", "n",
        F.when(flat, F.col("_mean_y")).otherwise(F.col("_intercept")).alias("intercept"),
        F.when(flat, F.lit(None).cast("double")).otherwise(F.col("slope")).alias("slope"),
        F.when(flat, F.lit(None).cast("double")).otherwise(F.col("_r2")).alias("r2"),
    )


def purchase_report(purchases: DataFrame, groups: DataFrame | None = None, top: int = 10) -> DataFrame:
    """The analysis report as (section, item, value, rank) text rows.

    One grouping-sets aggregation over the purchases gives the summary and all three
    counts. Its result, one row per wine type, band and region code, is then folded into
    one row and read out as the report, so an empty table still has its summary and bands.
    With `groups`, a table of distinct keys, every one of them gets a report of its own.
    """
    keys = groups.columns if groups is not None else []
    sections = ["wine_type", "price_category", "region_code"]
    counted = purchases.groupingSets([keys, *[[*keys, s] for s in sections]], *keys, *sections).agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("n"), F.sum(PRICE).alias("spent"), F.count(PRICE).alias("priced"),
        F.min(PRICE).alias("low"), F.max(PRICE).alias("high"),
        F.min("purchase_date").alias("first_day"), F.max("purchase_date").alias("last_day"),
        F.min("vintage").alias("oldest"), F.max("vintage").alias("youngest"))

    def counts(grouping: int, name: str) -> Column:
        """(-n, item) of one section, most frequent first, ties by item."""
        known = (F.col("_g") == grouping) & F.col(name).isNotNull()
        return F.sort_array(F.collect_list(F.when(known, F.struct((-F.col("n")).alias("less"), F.col(name).alias("item")))))

    # grouping_id has one bit per column left out: wine_type 4, price_category 2, region_code 1.
    totals = ["n", "spent", "priced", "low", "high", "first_day", "last_day", "oldest", "youngest"]
    folded = counted.groupBy(*keys).agg(
        F.max(F.when(F.col("_g") == 7, F.struct(*totals))).alias("t"),
        counts(3, "wine_type").alias("types"), counts(5, "price_category").alias("bands"),
        counts(6, "region_code").alias("regions"))
    if groups is not None:
        folded = groups.join(folded, keys, "left")

    def line(section: str, item: Column, value: Column, rank: Column) -> Column:
        return F.struct(F.lit(section).alias("section"), item.alias("item"), value.cast("string").alias("value"),
                        rank.cast("int").alias("rank"))

    def ranked(section: str, rows: Column) -> Column:
        rows = F.coalesce(rows, F.array().cast("array<struct<less:bigint,item:string>>"))
        return F.transform(rows, lambda r, i: line(section, r["item"], -r["less"], i + 1))

    t = F.col("t")
    summary = {
        "total_purchases": F.coalesce(t["n"], F.lit(0)),
        "total_spent": F.coalesce(t["spent"], F.lit(0)).cast(MONEY),
        "avg_price": F.round(t["spent"] / F.nullif(t["priced"], F.lit(0)).cast("decimal(20,0)"), 6),
        "min_price": t["low"], "max_price": t["high"],
        "first_purchase_date": t["first_day"], "last_purchase_date": t["last_day"],
        "min_vintage": t["oldest"], "max_vintage": t["youngest"],
    }

    def band_count(label: str) -> Column:
        return F.coalesce(-F.get(F.filter("bands", lambda b: b["item"] == label), F.lit(0))["less"], F.lit(0))

    band_rows = [line("price_band", F.lit(label), band_count(label), F.lit(place))
                 for place, label in enumerate(BAND_LABELS, start=1)]
    report = F.concat(
        F.array(*[line("summary", F.lit(item), value, F.lit(1)) for item, value in summary.items()]),
        ranked("wine_type", F.col("types")), F.array(*band_rows), ranked("region", F.slice("regions", 1, top)))
    return folded.select(*keys, F.explode(report).alias("_r")).select(*keys, "_r.*")


def price_index(purchases: DataFrame) -> DataFrame:
    """Like-for-like price index per wine type and year, 100 in the type's first year.

    Only products priced in two successive years count towards a year's change, each with
    the same weight, so a change in what people buy does not move the index.
    """
    priced = purchases.where((F.col(PRICE) > 0) & F.col("product_code").isNotNull() & F.col("purchase_year").isNotNull())
    yearly = priced.groupBy("wine_type", "product_code", "purchase_year").agg(mean_price().alias("_mean"))
    # a product has one row per year here, so this window is small for every product
    before = Window.partitionBy("wine_type", "product_code").orderBy("purchase_year")
    matched = F.lag("purchase_year").over(before) == F.col("purchase_year") - 1
    growth = yearly.withColumn("_log", F.when(matched, F.ln(F.col("_mean") / F.lag("_mean").over(before))))
    changes = growth.groupBy("wine_type", "purchase_year").agg(
        F.count("_log").alias("matched_products"), F.avg("_log").alias("_log"))
    by_type = Window.partitionBy("wine_type").orderBy("purchase_year")
    until = F.coalesce(F.lead("purchase_year").over(by_type) - 1, F.col("purchase_year"))
    # a year without purchases repeats the year before it, with nothing matched
    filled = changes.withColumn("_until", until).select(
        "wine_type", F.col("purchase_year").alias("_from"), "matched_products", "_log",
        F.explode(F.sequence("purchase_year", "_until")).alias("purchase_year"))
    own = F.col("purchase_year") == F.col("_from")
    filled = filled.select("wine_type", "purchase_year", F.when(own, F.col("matched_products")).otherwise(0).alias("matched_products"),
                           F.when(own, F.col("_log")).alias("_log"))
    total = F.coalesce(F.sum("_log").over(by_type), F.lit(0.0))
    return filled.select("wine_type", "purchase_year", F.col("matched_products").cast("bigint"),
                         F.exp("_log").alias("price_change"), (100 * F.exp(total)).alias("price_index"))


def products_bought_together(purchases: DataFrame, min_support: str = "0.02") -> DataFrame:
    """Pairs of products that at least `min_support` of all buying members have both bought.

    Products below that share are dropped first, since no pair can be more frequent than
    its products. What is left of a basket is then bounded by the number of frequent
    products, however much its member bought.
    """
    bought = purchases.where(F.col("product_code").isNotNull()).select("member_id", "product_code")
    baskets = checkpointed(bought.distinct())
    members = baskets.select("member_id").distinct().agg(F.count(F.lit(1)).alias("_members"))
    share = F.lit(min_support).cast("decimal(10,9)")
    enough = F.broadcast(members)  # one row
    frequent = baskets.groupBy("product_code").agg(F.count(F.lit(1)).alias("_baskets")).join(
        enough, F.col("_baskets") >= share * F.col("_members"))
    # few products are frequent; pairs are counted by their numbers, which are in the order of the codes
    frequent = checkpointed(frequent.withColumn("_id", F.row_number().over(Window.orderBy("product_code"))))
    kept = baskets.join(F.broadcast(frequent), "product_code").select("member_id", "_id")
    first, second = kept.withColumnRenamed("_id", "_a"), kept.withColumnRenamed("_id", "_b")
    counted = first.join(second, "member_id").where(F.col("_a") < F.col("_b")).groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("members_both"))
    sides = [frequent.select(F.col("_id").alias(f"_{x}"), F.col("product_code").alias(f"product_{x}"), F.col("_baskets").alias(f"_with_{x}"), *more)
             for x, more in (("a", ["_members"]), ("b", []))]
    both = F.col("members_both")
    return counted.join(F.broadcast(sides[0]), "_a").where(both >= share * F.col("_members")).join(F.broadcast(sides[1]), "_b").select(
        "product_a", "product_b", "members_both", (both / F.col("_members")).alias("support"),
        (both / F.col("_with_a")).alias("confidence_ab"), (both / F.col("_with_b")).alias("confidence_ba"),
        (both / F.col("_with_a") / (F.col("_with_b") / F.col("_members"))).alias("lift"))
