"""Reports that reconcile sales between two places: source and star, extract and loaded lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.cleanse import conform_key
from strata.operators.relational import DEFAULT_BROADCAST_ROWS, lookup_join
from strata.plans.gold import Star
from strata.plans.quality import SALES_COLUMNS


def _total(value: Column | str) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value.cast("bigint")), F.lit(0))


def _steps(df: DataFrame, totals: dict[str, Column], steps: dict[str, tuple[str | None, str | None]]) -> DataFrame:
    """Aggregate ``df`` once and lay the totals out as (step, line_count, sales) rows."""
    zero = F.lit(0).cast("bigint")
    rows = [F.struct(F.lit(step).alias("step"), (F.col(lines) if lines else zero).alias("line_count"),
                     (F.col(sales) if sales else zero).alias("sales")) for step, (lines, sales) in steps.items()]
    return (df.agg(*[total.alias(name) for name, total in totals.items()])
            .select(F.inline(F.array(*rows))))


def explain_sales_total(raw_sales: DataFrame, silver_sales: DataFrame, star: Star,
                        max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Explain how the raw sales total becomes the gold total, step by step.

    'raw' is the source's total, 'repaired' what the repair of amounts changes,
    'product_matches' and 'customer_matches' what lines gain that match several
    dimension rows, and 'gold' the fact's total, which the first four add up to.
    Matches are counted per key, so the multiplied lines are never built.
    """
    matches = [("sls_prd_key", star.dim_products.groupBy(conform_key("product_number").alias("product"))
                .agg(F.count(F.lit(1)).alias("products")), "product", True),
               ("sls_cust_id", star.dim_customers.groupBy(F.col("customer_id").alias("customer"))
                .agg(F.count(F.lit(1)).alias("customers")), "customer", False)]
    lines = silver_sales.select("sls_prd_key", "sls_cust_id", F.coalesce(F.col("sls_sales").cast("bigint"), F.lit(0)).alias("sales"))
    for key, counts, match, text in matches:
        lines = lookup_join(lines, counts, key, match, text_key=text, max_broadcast_rows=max_broadcast_rows)
    p, c = F.coalesce("products", F.lit(1)), F.coalesce("customers", F.lit(1))
    parts = [
        _steps(raw_sales, {"n": F.count(F.lit(1)), "raw": _total("sls_sales"), "less": -_total("sls_sales")},
               {"raw": ("n", "raw"), "repaired": (None, "less")}),
        _steps(lines, {"silver": _total("sales"), "p_lines": _total(p - 1), "p_sales": _total((p - 1) * F.col("sales")),
                       "c_lines": _total(p * (c - 1)), "c_sales": _total(p * (c - 1) * F.col("sales"))},
               {"repaired": (None, "silver"), "product_matches": ("p_lines", "p_sales"),
                "customer_matches": ("c_lines", "c_sales")}),
        _steps(star.fact_sales, {"n": F.count(F.lit(1)), "gold": _total("sales")}, {"gold": ("n", "gold")}),
    ]
    return (parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("step")
            .agg(F.sum("line_count").alias("line_count"), F.sum("sales").alias("sales")))


def reconcile_sales_extract(parsed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Compare an extract's lines with the sales already loaded, order by order.

    A line is known when all its nine values were loaded before; NULLs are equal
    and empty text counts as NULL.  An order is 'new' if no line of it was loaded,
    'resent' if all its lines are known, else 'changed'.  Lines without an order
    number are left out.  Both sides are grouped by whole lines, which compares
    NULLs as equal and collapses repeats before they move.
    """
    def lines(df: DataFrame, sent: int) -> DataFrame:
        values = [F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
                  for f in df.select(*SALES_COLUMNS).schema.fields]
        return df.select(*values, F.lit(sent).cast("bigint").alias("sent")).filter(F.col("sls_ord_num").isNotNull())

    extract = lines(parsed, 1)
    # loaded lines of other orders can't matter
    same_orders = lines(loaded, 0).join(extract.select("sls_ord_num").distinct(), "sls_ord_num", "left_semi")
    compared = (extract.unionByName(same_orders).groupBy(*SALES_COLUMNS)
                .agg(F.sum("sent").alias("sent"), F.bool_or(F.col("sent") == 0).alias("known")))
    known = F.when(F.col("known"), F.col("sent"))
    orders = compared.groupBy("sls_ord_num").agg(
        F.sum("sent").alias("extract_lines"), _total(known).alias("known_lines"),
        _total(known * F.col("sls_sales")).alias("known_sales"), F.bool_or("known").alias("loaded"))
    status = (F.when(~F.col("loaded"), "new").when(F.col("known_lines") == F.col("extract_lines"), "resent")
              .otherwise("changed"))
    return orders.select("sls_ord_num", status.alias("status"), "extract_lines", "known_lines", "known_sales")
