"""Scores and classes that place each customer or product among all others."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.relational import lookup_join
from strata.operators.totals import totals_before
from strata.plans.gold import Star
from strata.session import run_concurrently

CLASS_BOUNDS = {"A": 0.8, "B": 0.95}


def _total_sales() -> Column:
    return F.coalesce(F.sum(F.col("sales").cast("bigint")), F.lit(0)).alias("total_sales")


def score_by_rank(df: DataFrame, measure: str, rows: int, more_is_worse: bool = False, scores: int = 5) -> Column:
    """A column with each row's score, 1 (worst) to ``scores``, by the share of rows that are strictly worse.

    Scores only rise with the measure, so the values where they begin -- one
    small row per score -- say it all, and ``df`` needs no join.
    """
    worse = totals_before(df, measure, {"worse": F.count(F.lit(1))}, descending=more_is_worse)
    score = (F.lit(1) + F.call_function("div", F.lit(scores) * F.col("worse"), F.lit(max(rows, 1)))).cast("int")
    begins = F.max(measure) if more_is_worse else F.min(measure)
    bounds = worse.groupBy(score.alias("score")).agg(begins.alias("begins")).orderBy(F.desc("score")).collect()
    column = F.lit(None).cast("int")
    for bound in reversed(bounds):
        reached = F.col(measure) <= bound["begins"] if more_is_worse else F.col(measure) >= bound["begins"]
        column = F.when(reached, F.lit(bound["score"])).otherwise(column)
    return column


def score_customers(star: Star, as_of: _dt.date) -> DataFrame:
    """Score every buying customer by recency, frequency and spend, from 1 (worst) to 5.

    A score says how many fifths of all buying customers are strictly worse, so
    equal customers share a score.  Facts after ``as_of``, without a date or
    without a customer don't count.
    """
    customers = (star.fact_sales.filter(F.col("customer_key").isNotNull() & (F.col("order_date") <= F.lit(as_of)))
                 .groupBy("customer_key")
                 .agg(F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
                      F.count_distinct("order_number").alias("orders"), _total_sales())
                 .checkpoint(eager=True))
    rows = customers.count()
    scores = run_concurrently({
        "recency_score": lambda: score_by_rank(customers, "recency_days", rows, more_is_worse=True),
        "frequency_score": lambda: score_by_rank(customers, "orders", rows),
        "spend_score": lambda: score_by_rank(customers, "total_sales", rows),
    })
    names = star.dim_customers.select("customer_key", "customer_number")
    return (customers.join(names, "customer_key", "left")
            .select("customer_key", "customer_number", "recency_days", "orders", "total_sales",
                    *[score.alias(name) for name, score in scores.items()]))


def classify_products_abc(star: Star) -> DataFrame:
    """Class every current product as A, B or C by the share of all sales that better sellers make.

    A product is in class A while the products that sell strictly more make less
    than 80% of all sales, then in B up to 95%.  Products with equal sales share
    a class; unsold ones are in C.
    """
    sold = (star.fact_sales.filter(F.col("product_key").isNotNull()).groupBy("product_key").agg(_total_sales()))
    products = (star.dim_products.select("product_key", "product_number").join(sold, "product_key", "left")
                .withColumn("total_sales", F.coalesce("total_sales", F.lit(0))).checkpoint(eager=True))
    everything = products.agg(F.sum("total_sales")).first()[0] or None
    above = totals_before(products, "total_sales", {"above": F.sum("total_sales")}, descending=True)
    share = F.col("above").cast("double") / F.lit(everything).cast("double")
    category = F.when(F.col("share_above") < CLASS_BOUNDS["A"], "A").when(F.col("share_above") < CLASS_BOUNDS["B"], "B")
    return (lookup_join(products, above.withColumnRenamed("total_sales", "amount"), "total_sales", "amount")
            .select("product_key", "product_number", "total_sales", share.alias("share_above"))
            .withColumn("abc_class", category.otherwise("C")))
