"""Cleaning of purchase lines and the quarantine of lines that do not clean fully."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarlens.functions.cleaning import (
    drink_start_year,
    extract_vintage,
    parse_price,
    parse_purchase_date,
    price_band,
    region_code,
)

CLEAN_COLUMNS = [
    "product_name", "product_code", "purchase_date", "purchase_price", "drink_date",
    "vintage", "region_code", "wine_type", "price_category", "purchase_year",
    "purchase_month", "purchase_quarter", "drink_start_year", "wine_age_at_purchase",
]


def drop_unnamed(df: DataFrame) -> DataFrame:
    """Drop rows whose name is NULL or empty; a name of blanks stays."""
    return df.where(F.col("product_name").isNotNull() & (F.col("product_name") != ""))


def label_category(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add `wine_type`: the dictionary label of `region_code`, else the code, else 'Other'.

    The dictionary maps two-character prefixes, so it is bounded and is broadcast; the
    lookup is a map-side hash join with no shuffle of the purchases.
    """
    labels = categories.select(F.col("prefix").alias("_prefix"), F.col("label").alias("_label"))
    joined = df.join(labels, df["region_code"] == labels["_prefix"], "left")
    return joined.withColumn(
        "wine_type", F.coalesce(F.col("_label"), F.col("region_code"), F.lit("Other"))
    ).drop("_prefix", "_label")


def clean_lines(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Derive the typed and derived columns of each named data line.

    Input rows are data lines (one per key); the text fields pass unchanged and all
    other input columns are kept in front. Runs in the scan stage: no shuffle except
    the broadcast dictionary lookup.
    """
    named = drop_unnamed(lines)
    keep = [c for c in named.columns if c not in CLEAN_COLUMNS]
    derived = named.select(
        *keep,
        "product_name",
        "product_code",
        parse_purchase_date(F.col("purchase_date")).alias("purchase_date"),
        parse_price(F.col("purchase_price")).alias("purchase_price"),
        "drink_date",
        extract_vintage(F.col("product_name")).alias("vintage"),
        region_code(F.col("product_code")).alias("region_code"),
    )
    derived = label_category(derived, categories)
    return derived.select(
        *keep,
        "product_name", "product_code", "purchase_date", "purchase_price", "drink_date",
        "vintage", "region_code", "wine_type",
        price_band(F.col("purchase_price")).alias("price_category"),
        F.year("purchase_date").alias("purchase_year"),
        F.month("purchase_date").alias("purchase_month"),
        F.quarter("purchase_date").alias("purchase_quarter"),
        drink_start_year(F.col("drink_date")).alias("drink_start_year"),
        (F.year("purchase_date") - F.col("vintage")).alias("wine_age_at_purchase"),
    )


QUARANTINE_REASONS = ["no_name", "bad_date", "bad_price", "no_date", "no_price", "no_code"]


def quarantine_reasons(data: DataFrame) -> DataFrame:
    """One row per (export_id, line_no, reason) for data lines that do not clean fully.

    `data` holds read data lines; each reason is a predicate on the raw text and its
    parsed value, so this is a narrow map with an explode and no shuffle.
    """
    name = F.col("product_name")
    date_text, price_text = F.col("purchase_date"), F.col("purchase_price")
    reasons = F.array(
        F.when(name.isNull() | (name == ""), F.lit("no_name")),
        F.when(date_text.isNotNull() & parse_purchase_date(date_text).isNull(), F.lit("bad_date")),
        F.when(price_text.isNotNull() & parse_price(price_text).isNull(), F.lit("bad_price")),
        F.when(date_text.isNull(), F.lit("no_date")),
        F.when(price_text.isNull(), F.lit("no_price")),
        F.when(F.col("product_code").isNull(), F.lit("no_code")),
    )
    return data.select(
        "export_id", "line_no",
        F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"),
        date_text.alias("raw_date"), price_text.alias("raw_price"),
    )
