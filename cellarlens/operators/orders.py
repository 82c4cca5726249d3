"""Order pages set against purchases and landed files: reconciliation, catalogue and fetch list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarlens.functions.cleaning import region_code
from cellarlens.functions.urls import absolute_url, order_id_from_url
from cellarlens.operators import pages as P
from cellarlens.operators.analytics import MONEY, PRICE
from cellarlens.operators.cleaning import label_category
from cellarlens.schemas import ORDER_DETAILS_PATH, PRODUCT_PATH


def order_day(text: Column) -> Column:
    """The day an order page shows, as `5 March 2019` or, day first, `05/03/2019`; else NULL."""
    return (F.when(text.rlike(r"^[0-9]{1,2} [A-Za-z]+ [0-9]{4}$"), F.try_to_date(text, "d MMMM yyyy"))
            .when(text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(text, "d/M/yyyy")))


def order_amount(text: Column) -> Column:
    """The pounds an order page shows, such as `£1,234.50`; else NULL."""
    shape = r"^£([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]{1,2})?$"
    return F.when(text.rlike(shape), F.translate(text, "£,", "").try_cast(MONEY))


def reconcile_orders(scraped: DataFrame, purchases: DataFrame) -> DataFrame:
    """Orders and purchases, counted and summed, per member and year.

    `scraped` has (account_url, page_id, order_date, order_total), one row per link from a
    member's order history. An order linked several times by one member counts once.
    """
    member = F.regexp_extract("account_url", r"account=A([0-9]+)", 1).try_cast("bigint")
    orders = scraped.select(member.alias("member_id"), "page_id", "order_date", "order_total").where(
        F.col("member_id").isNotNull()).distinct()
    nothing = F.lit(0).cast(MONEY)
    ordered = orders.select(
        "member_id", F.year(order_day(F.col("order_date"))).alias("year"), F.lit(1).alias("_o"),
        order_amount(F.col("order_total")).alias("_os"), F.lit(0).alias("_p"), nothing.alias("_ps"))
    bought = purchases.select("member_id", F.col("purchase_year").alias("year"), F.lit(0).alias("_o"), nothing.alias("_os"),
                              F.lit(1).alias("_p"), F.col(PRICE).cast(MONEY).alias("_ps"))

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast(MONEY)

    sums = ordered.unionByName(bought).groupBy("member_id", "year").agg(
        F.sum("_o").cast("bigint").alias("orders"), total("_os").alias("order_spent"),
        F.sum("_p").cast("bigint").alias("purchases"), total("_ps").alias("purchase_spent"))
    return sums.withColumn("difference", (F.col("order_spent") - F.col("purchase_spent")).cast(MONEY))


LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def catalogue_code(code: Column) -> Column:
    """A product code without blanks around it and in upper case, so spellings meet."""
    return F.translate(F.trim(code), LOWER, UPPER)


def product_catalogue(purchases: DataFrame, product_links: DataFrame, fetched: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per product known from purchases, from order-page links or from fetched pages.

    `product_links` and `fetched` have a `url` each. Everything is counted per code and name
    first, so a product with very many purchases is a few rows by the time its most
    frequent name is chosen.
    """
    def from_urls(table: DataFrame, count: str) -> DataFrame:
        code = F.regexp_extract("url", PRODUCT_PATH + "([^/?#]*)", 1)
        return table.where(F.col("url").contains(PRODUCT_PATH)).select(
            catalogue_code(code).alias("product_code"), F.lit(1).alias(count))

    bought = purchases.select(catalogue_code(F.col("product_code")).alias("product_code"), "product_name", "purchase_date",
                              F.lit(1).alias("purchases"))
    known = bought.unionByName(from_urls(product_links, "order_links"), allowMissingColumns=True).unionByName(
        from_urls(fetched, "product_pages"), allowMissingColumns=True).where(F.col("product_code") != "")
    counts = ["purchases", "order_links", "product_pages"]
    named = known.groupBy("product_code", "product_name").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts], F.max("purchase_date").alias("last_purchase_date"))
    best = F.min(F.when(F.col("product_name").isNotNull(), F.struct(-F.col("purchases"), "product_name")))
    products = named.groupBy("product_code").agg(
        best["product_name"].alias("product_name"), *[F.sum(c).alias(c) for c in counts],
        F.max("last_purchase_date").alias("last_purchase_date"))
    labelled = label_category(products.withColumn("region_code", region_code(F.col("product_code"))), categories)
    return labelled.select("product_code", "product_name", "wine_type", "purchases", "last_purchase_date", "order_links",
                           "product_pages")


def scrape_worklist(parsed: DataFrame, documents: DataFrame) -> DataFrame:
    """What to fetch next: order pages without a captured order, documents without a file.

    Every parsed page gives its own fetch and all its links as rows, which are then counted
    per target, so pages are read once and a target linked from everywhere stays cheap.
    """
    def bare(url: Column) -> Column:
        return F.regexp_replace(url, r"(?s)[?#].*$", "")

    def entry(kind: Column, url: Column, page: Column, fetches: int, captured: Column) -> Column:
        return F.struct(kind.alias("kind"), url.alias("url"), page.alias("page"), F.lit(fetches).alias("fetches"),
                        captured.alias("captured"))

    page, no = F.col("url"), F.lit(False)
    order_urls = F.filter(F.transform(P.view_button_items(), lambda a: absolute_url(page, a["href"])),
                          lambda u: u.contains(ORDER_DETAILS_PATH))
    entries = F.concat(
        F.array(entry(F.lit("order"), bare(page), F.lit(None).cast("string"), 1, F.col("marker").isNotNull())),
        F.transform(order_urls, lambda u: entry(F.lit("order"), bare(u), page, 0, no)),
        F.transform(P.document_link_items(), lambda d: entry(d["kind"], d["url"], page, 0, no)))
    per_page = parsed.select(F.explode(entries).alias("_e")).select("_e.*").groupBy("kind", "url", "page").agg(
        F.sum("fetches").alias("attempts"), F.max("captured").alias("captured"))
    targets = per_page.groupBy("kind", "url").agg(
        F.count("page").alias("linked_from"), F.sum("attempts").alias("attempts"), F.max("captured").alias("captured"))
    files = documents.where(F.col("order_id") != "").select("kind", "order_id").distinct()
    due = targets.where((F.col("linked_from") > 0) & ~F.col("captured")).withColumn("order_id", order_id_from_url(F.col("url")))
    reason = (F.when(F.col("kind") != "order", "no_file").when(F.col("attempts") == 0, "never_fetched").otherwise("no_order"))
    return due.join(files, ["kind", "order_id"], "left_anti").select("kind", "url", reason.alias("reason"), "linked_from", "attempts")
