"""Wines told apart by the words of their names, whatever their vintage, code and spelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarlens.operators.analytics import PRICE


def wine_name(name: Column) -> Column:
    """The different words of a product name in lower case and code-point order, years left out.

    A word is a run of letters, combining marks and decimal digits of any script. Without a word
    the result is empty.
    """
    words = F.transform(F.regexp_extract_all(name, F.lit(r"([\p{L}\p{M}\p{Nd}]+)"), 1), F.lower)
    return F.array_join(F.array_sort(F.array_distinct(F.filter(words, lambda w: ~w.rlike("^[0-9]{4}$")))), " ")


def wine_verticals(purchases: DataFrame) -> DataFrame:
    """The vintages of each wine that has several, with the price change from one to the next.

    Purchases are added up by their full name first, so each spelling is taken apart once.
    """
    priced = purchases.where(F.col("vintage").isNotNull() & (F.col(PRICE) > 0))
    spelt = priced.groupBy("product_name", "vintage", "product_code", "member_id").agg(F.count(F.lit(1)).alias("_n"), F.sum(PRICE).alias("_paid"))
    # a filter on the name would be moved ahead of it and work it out twice
    wine = F.filter(F.array(wine_name(F.col("product_name"))), lambda name: name != "")
    named = spelt.select("*", F.explode(wine).alias("wine"))
    vintages = named.groupBy("wine", "vintage").agg(
        F.countDistinct("product_code").alias("product_codes"), F.sum("_n").alias("purchases"),
        F.countDistinct("member_id").alias("members"), (F.sum("_paid").cast("double") / F.sum("_n")).alias("avg_price"))
    by_age = Window.partitionBy("wine").orderBy("vintage")  # a wine has one row for each vintage here
    lined_up = vintages.withColumn("previous_vintage", F.lag("vintage").over(by_age)).withColumn(
        "price_change", F.col("avg_price") / F.lag("avg_price").over(by_age) - 1).withColumn("_next", F.lead("vintage").over(by_age))
    return lined_up.where("previous_vintage IS NOT NULL OR _next IS NOT NULL").drop("_next")
