"""Validation of landed export files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlens.functions.cleaning import null_token, parse_price, parse_purchase_date, region_code
from cellarlens.schemas import BANNER_PREFIX, BYTE_ORDER_MARK, EXPORT_FIELDS
from cellarlens.sources.exports import is_banner, is_header


def export_quality(lines: DataFrame, exports: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per listed export with line counts, parse failures and file-level checks.

    Rows sharing (export_id, line_no) are identical copies, so one hash aggregation
    over all columns both counts copies (finding re-delivered lines) and deduplicates;
    a second aggregation per export combines map-side.
    """
    keyed = lines.groupBy("export_id", "line_no", *EXPORT_FIELDS).agg(
        F.count(F.lit(1)).alias("_copies"))
    banner = is_banner(keyed)
    data = ~banner & ~is_header(keyed)
    name, code = null_token(F.col("product_name")), null_token(F.col("product_code"))
    date_text, price_text = null_token(F.col("purchase_date")), null_token(F.col("purchase_price"))
    named = data & name.isNotNull() & (name != "")
    price = parse_price(price_text)
    prefix = region_code(code)
    known = categories.select(F.col("prefix").alias("_prefix"))
    flagged = keyed.join(known, prefix == known["_prefix"], "left")
    per_export = flagged.groupBy("export_id").agg(
        F.count(F.when(data, 1)).alias("data_lines"),
        F.count(F.when(data & ~named, 1)).alias("unnamed"),
        F.count(F.when(named & date_text.isNotNull() & parse_purchase_date(date_text).isNull(), 1)).alias("bad_dates"),
        F.count(F.when(named & price_text.isNotNull() & price.isNull(), 1)).alias("bad_prices"),
        F.count(F.when(named & (price <= 0), 1)).alias("non_positive"),
        F.count(F.when(named & prefix.isNotNull() & F.col("_prefix").isNull(), 1)).alias("unknown_prefix"),
        F.max(banner).alias("has_banner"),
        F.max(F.col("_copies") > 1).alias("redelivered"),
    )
    banner_line = F.regexp_replace(F.col("product_name"), "^" + BYTE_ORDER_MARK, "")
    banner_text = F.trim(banner_line.substr(F.lit(len(BANNER_PREFIX) + 1), F.length(banner_line)))
    banners = keyed.where(banner).select("export_id", F.try_to_date(banner_text, "MM/dd/yyyy").alias("_banner_date"))
    matches = banners.join(exports.select("export_id", F.to_date("downloaded_at").alias("_banner_date")),
                           ["export_id", "_banner_date"], "inner").select("export_id").distinct()
    matches = matches.withColumn("banner_matches", F.lit(True))
    out = exports.select("export_id", "member_id").join(per_export, "export_id", "left").join(matches, "export_id", "left")
    counts = ["data_lines", "unnamed", "bad_dates", "bad_prices", "non_positive", "unknown_prefix"]
    flags = ["has_banner", "banner_matches", "redelivered"]
    return out.select(
        "export_id", "member_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in flags],
    )
