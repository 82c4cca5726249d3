"""Products that members are likely to buy next, learned from members with similar purchases.

A product's score for a member is the chance that a member buys it at all, or, if higher, the
chance that buyers of something the member has also bought it. The second is an estimate from few
buyers, so its lower bound counts: chance pairs do not push a product up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarlens.operators.analytics import products_bought_together
from cellarlens.session import checkpointed


def product_rules(baskets: DataFrame, min_support: str, per_product: int) -> DataFrame:
    """(product_code, suggested, score) of the `per_product` products that most go with each one."""
    pairs = checkpointed(products_bought_together(baskets, min_support))
    ways = [pairs.select(F.col(f"product_{a}").alias("product_code"), F.col(f"product_{b}").alias("suggested"), "members_both",
                         F.col(f"confidence_{a}{b}").alias("chance"), "lift") for a, b in ("ab", "ba")]
    chance = F.col("chance")
    doubt = F.sqrt(chance * (1 - chance) * chance / F.col("members_both"))  # members_both / chance bought the first product
    scored = ways[0].unionByName(ways[1]).withColumn("score", chance - 2 * doubt).where(F.col("score") > chance / F.col("lift"))
    strongest = Window.partitionBy("product_code").orderBy(F.desc("score"), "suggested")
    return scored.withColumn("_place", F.row_number().over(strongest)).where(F.col("_place") <= per_product).select("product_code", "suggested", "score")


def popular_products(baskets: DataFrame, places: int) -> DataFrame:
    """For each member the `places` products with most buyers that the member lacks, with their share of buyers.

    A member with k products finds them among the first k + `places`. So only as many products are
    ranked as the fullest basket asks for, and each member gets the first gaps between own places.
    """
    sizes = baskets.groupBy("member_id").agg(F.count(F.lit(1)).alias("n")).agg(F.count(F.lit(1)).alias("members"), F.max("n").alias("most")).first()
    if not sizes.members:
        return baskets.select("member_id", "product_code", F.lit(0.0).alias("score"))
    sold = baskets.groupBy("product_code").agg(F.count(F.lit(1)).alias("buyers")).orderBy(F.desc("buyers"), "product_code").limit(sizes.most + places)
    ranked = checkpointed(sold.select("product_code", (F.col("buyers") / sizes.members).alias("score"),
                                      F.row_number().over(Window.orderBy(F.desc("buyers"), "product_code")).alias("rank")))
    own = baskets.join(ranked, "product_code").select("member_id", "rank")
    own = own.unionByName(baskets.select("member_id", F.lit(0).alias("rank")).distinct())
    by_rank = Window.partitionBy("member_id").orderBy("rank")
    rank, following = F.col("rank"), F.coalesce(F.lead("rank").over(by_rank), F.lit(sizes.most + places + 1))
    lacking = rank - F.row_number().over(by_rank) + 1  # products before this one that the member lacks
    gaps = own.select("member_id", rank, F.least(following - 1, rank + places - lacking).alias("until")).where("until > rank")
    wanted = gaps.select("member_id", F.explode(F.sequence(rank + 1, "until")).alias("rank"))
    return wanted.join(ranked, "rank").select("member_id", "product_code", "score")


def recommend(baskets: DataFrame, places: int = 10, min_support: str = "0.02", per_product: int = 20) -> DataFrame:
    """(member_id, place, product_code, score): the likeliest next products of each member, own ones left out.

    `baskets` has each (member_id, product_code) once. Rules come from products that at least
    `min_support` of the members bought, `per_product` for each. Ties are settled by code.
    """
    # few products reach the support, so their rules are broadcast and baskets stay with their members
    rules = F.broadcast(product_rules(baskets, min_support, per_product))
    similar = baskets.join(rules, "product_code").select("member_id", F.col("suggested").alias("product_code"), "score")
    similar = similar.groupBy("member_id", "product_code").agg(F.max("score").alias("score")).join(baskets, ["member_id", "product_code"], "left_anti")
    found = similar.unionByName(popular_products(baskets, places)).groupBy("member_id", "product_code").agg(F.max("score").alias("score"))
    best = Window.partitionBy("member_id").orderBy(F.desc("score"), "product_code")
    return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= places).select("member_id", "place", "product_code", "score")


def recommend_products(purchases: DataFrame, places: int = 10) -> DataFrame:
    """Recommendations from all purchases (stage 'final'), and a trial of the method (stage 'test').

    The trial leaves out each member's last shopping day, in baskets, popularity and rules alike;
    `hit` then says whether the member bought the product on that day.
    """
    dated = purchases.where(F.col("product_code").isNotNull() & F.col("purchase_date").isNotNull())
    bought = dated.groupBy("member_id", "product_code").agg(F.min("purchase_date").alias("first"), F.max("purchase_date").alias("last"))
    end = F.max("last").over(Window.partitionBy("member_id"))  # over one row for each product of a member
    baskets = checkpointed(bought.select("member_id", "product_code", (F.col("first") == end).alias("left_out")))
    own = ["member_id", "product_code"]
    left_out = baskets.where("left_out").select(*own, F.lit(True).alias("_hit"))
    final = recommend(baskets.select(own), places).select(F.lit("final").alias("stage"), "*", F.lit(None).cast("boolean").alias("hit"))
    trial = recommend(baskets.where("NOT left_out").select(own), places).join(left_out, own, "left")
    trial = trial.select(F.lit("test").alias("stage"), "member_id", "place", "product_code", "score", F.coalesce("_hit", F.lit(False)).alias("hit"))
    return final.unionByName(trial).select("stage", "member_id", "place", "product_code", "score", "hit")


def hit_share(recommended: DataFrame) -> DataFrame:
    """One row: the members of the trial, those with at least one hit, and their share."""
    members = recommended.where("stage = 'test'").groupBy("member_id").agg(F.max("hit").alias("hit"))
    return members.agg(F.count(F.lit(1)).alias("members"), F.count_if("hit").alias("with_hit"), F.avg(F.col("hit").cast("int")).alias("share"))
