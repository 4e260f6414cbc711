"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.cleanse import conform_key
from strata.operators.relational import lookup_join


def basket_pairs(sales: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of different products found together in at least ``min_orders`` orders.

    Products on fewer orders can't be part of such a pair, so they go before any
    pair is formed.  Repeated lines of an order count once; product numbers
    compare ignoring case and trailing spaces; lines without an order or product
    are left out.
    """
    lines = (sales.select(F.col("sls_ord_num").alias("order"), conform_key("sls_prd_key").alias("product"))
             .dropna().distinct())
    frequent = (lines.groupBy("product").agg(F.count(F.lit(1)).alias("orders")).filter(F.col("orders") >= min_orders)
                .select(F.col("product").alias("frequent")))
    baskets = (lookup_join(lines, frequent, "product", "frequent").filter(F.col("frequent").isNotNull())
               .groupBy("order").agg(F.sort_array(F.collect_list("product")).alias("products"))
               .filter(F.size("products") > 1))
    # each product with all later ones, row by row
    pairs = (baskets.select("products", F.posexplode("products").alias("at", "product_a"))
             .select("product_a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("product_b")))
    return (pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
            .filter(F.col("orders") >= min_orders))
