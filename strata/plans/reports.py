"""Sales reports over the gold star schema.

Every report starts from the facts, with the dimensions' attributes that it
names (:meth:`strata.plans.gold.Star.fact_with_dimensions`), and is one or two
aggregations.  Aggregations are partial (map-side) first, so a hot customer,
product or order is reduced inside each input partition before it is
shuffled.  Windows only run on already-aggregated rows (one row per month,
year or category), never on raw fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.relational import lookup_join
from strata.plans.gold import Star


def month_of(c) -> Column:
    """First day of the month of a date (NULL stays NULL)."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def _sum_bigint(c: str) -> Column:
    return F.sum(F.col(c).cast("bigint"))


def sales_by_month(star: Star) -> DataFrame:
    """Per order month: sales, quantity, distinct customers and distinct orders."""
    return (star.fact_sales.groupBy(month_of("order_date").alias("month"))
            .agg(_sum_bigint("sales").alias("total_sales"),
                 _sum_bigint("quantity").alias("total_quantity"),
                 F.count_distinct("customer_key").alias("customers"),
                 F.count_distinct("order_number").alias("orders")))


def category_sales_by_year(star: Star) -> DataFrame:
    """Yearly sales per category with the previous year's total and the growth rate.

    The previous year is looked up by value (year - 1), not by position, so a
    missing year gives NULL rather than an older total.
    """
    yearly = (star.fact_with_dimensions(["category"]).filter(F.col("order_date").isNotNull())
              .groupBy("category", F.year("order_date").alias("year"))
              .agg(_sum_bigint("sales").alias("total_sales")))
    # One row per year and category; the range holds the year before, if there is one.
    year_before = Window.partitionBy("category").orderBy("year").rangeBetween(-1, -1)
    compared = yearly.withColumn("previous_sales", F.max("total_sales").over(year_before))
    growth = F.when(F.col("previous_sales").isNotNull() & (F.col("previous_sales") != 0)
                    & F.col("total_sales").isNotNull(),
                    (F.col("total_sales") - F.col("previous_sales")).cast("double")
                    / F.col("previous_sales").cast("double"))
    return compared.select("category", F.col("year").cast("int"), "total_sales", "previous_sales",
                         growth.alias("growth"))


def explain_sales_change(star: Star) -> DataFrame:
    """How much of each category's change in sales from the year before came from prices, volumes and range.

    A product sold in both years changes sales by its price (at this year's units)
    and its volume (at last year's price); one with units in only one of them, or
    in neither, counts as a change of range.  Facts without a product or a date
    are left out.  Only years whose year before has facts too are listed.
    """
    yearly = (star.fact_sales.filter(F.col("product_key").isNotNull() & F.col("order_date").isNotNull())
              .groupBy("product_key", F.year("order_date").alias("sold"))
              .agg(F.coalesce(_sum_bigint("sales"), F.lit(0)).alias("sales"), F.coalesce(_sum_bigint("quantity"), F.lit(0)).alias("units")))
    # each year's figures count as this year's and, one year on, as those of the year before
    now = F.col("year") == F.col("sold")

    def of(year: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(year, F.col(name))), F.lit(0))

    compared = (yearly.withColumn("year", F.explode(F.array("sold", F.col("sold") + 1))).groupBy("product_key", "year")
                .agg(of(now, "sales").alias("sales"), of(now, "units").alias("units"), of(~now, "sales").alias("old_sales"),
                     of(~now, "units").alias("old_units"), F.max(now).alias("has_now"), F.max(~now).alias("has_old")))
    products = star.dim_products.select(F.col("product_key").alias("__pk"), "category")
    priced = (F.col("units") > 0) & (F.col("old_units") > 0)
    change = F.col("sales") - F.col("old_sales")
    old_price = F.when(priced, F.col("old_sales") / F.col("old_units"))
    price = F.when(priced, F.col("sales") / F.col("units")) - old_price
    return (lookup_join(compared, products, "product_key", "__pk", lookup_rows=star.product_rows).groupBy("category", "year")
            .agg(F.sum(change).alias("sales_change"),
                 F.coalesce(F.sum(price * F.col("units")), F.lit(0.0)).alias("price_effect"),
                 F.coalesce(F.sum((F.col("units") - F.col("old_units")) * old_price), F.lit(0.0)).alias("volume_effect"),
                 F.coalesce(F.sum(F.when(~priced, change.cast("double"))), F.lit(0.0)).alias("range_effect"),
                 (F.max("has_now") & F.max("has_old")).alias("comparable"))
            .filter("comparable").drop("comparable"))


def running_sales_by_month(star: Star) -> DataFrame:
    """Monthly sales with the running total over all months so far."""
    monthly = (star.fact_sales.filter(F.col("order_date").isNotNull())
               .groupBy(month_of("order_date").alias("month"))
               .agg(F.coalesce(_sum_bigint("sales"), F.lit(0).cast("bigint")).alias("total_sales")))
    # One row per calendar month: the window below sees a bounded number of rows.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select("month", "total_sales",
                          F.sum("total_sales").over(so_far).cast("bigint").alias("running_total"))


def _lifespan_months(first: Column, last: Column) -> Column:
    return ((F.year(last) - F.year(first)) * 12 + (F.month(last) - F.month(first))).cast("int")


def customer_sales_summary(star: Star) -> DataFrame:
    """Per customer: orders, sales, quantity, first and last order date, lifespan in months."""
    per_key = (star.fact_sales.filter(F.col("customer_key").isNotNull())
               .groupBy("customer_key")
               .agg(F.count_distinct("order_number").alias("orders"),
                    _sum_bigint("sales").alias("total_sales"),
                    _sum_bigint("quantity").alias("total_quantity"),
                    F.min("order_date").alias("first_order"),
                    F.max("order_date").alias("last_order")))
    names = star.dim_customers.select("customer_key", "customer_number")
    return (per_key.join(names, "customer_key", "left")
            .select("customer_key", "customer_number", "orders", "total_sales", "total_quantity",
                    "first_order", "last_order",
                    _lifespan_months(F.col("first_order"), F.col("last_order")).alias("lifespan_months")))


def top_products_by_category(star: Star, top_n: int = 5) -> DataFrame:
    """The ``top_n`` best-selling products by sales in each category, with competition ranks.

    Products tied on sales share a rank (1, 2, 2, 4), so a category can list
    more than ``top_n`` products when the last places tie.  Facts without a
    product are left out; products without a category rank under NULL.
    """
    per_product = (star.fact_with_dimensions(["category", "product_name"]).filter(F.col("product_key").isNotNull())
                   .groupBy("category", "product_key", "product_name")
                   .agg(F.coalesce(_sum_bigint("sales"), F.lit(0).cast("bigint")).alias("total_sales")))
    w = Window.partitionBy("category").orderBy(F.col("total_sales").desc())
    return (per_product.withColumn("sales_rank", F.rank().over(w))
            .filter(F.col("sales_rank") <= top_n))


def category_revenue_share(star: Star) -> DataFrame:
    """Each category's share of all sales (shares add up to 1)."""
    per_cat = (star.fact_with_dimensions(["category"]).groupBy("category")
               .agg(F.coalesce(_sum_bigint("sales"), F.lit(0).cast("bigint")).alias("total_sales")))
    # One row per category: a global window over it is bounded by the category count.
    everything = F.sum("total_sales").over(Window.partitionBy())
    return per_cat.select("category", "total_sales",
                          F.when(everything != 0, F.col("total_sales") / everything).alias("share"))


def gross_margin_by_category(star: Star) -> DataFrame:
    """Revenue, cost of goods (quantity x current product cost) and margin per category."""
    cost = F.col("quantity").cast("bigint") * F.col("cost").cast("bigint")
    per_cat = (star.fact_with_dimensions(["category", "cost"]).groupBy("category")
               .agg(F.coalesce(_sum_bigint("sales"), F.lit(0).cast("bigint")).alias("revenue"),
                    F.coalesce(F.sum(cost), F.lit(0).cast("bigint")).alias("cost")))
    return per_cat.select("category", "revenue", "cost",
                          (F.col("revenue") - F.col("cost")).alias("margin"))


def order_summary(star: Star) -> DataFrame:
    """One row per order number: lines, amount, quantity, order date, customers."""
    return (star.fact_sales.groupBy("order_number")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 _sum_bigint("sales").alias("total_sales"),
                 _sum_bigint("quantity").alias("total_quantity"),
                 F.min("order_date").alias("order_date"),
                 F.count_distinct("customer_key").alias("customers")))


def fulfillment_times(star: Star) -> DataFrame:
    """Average and longest days from order to shipment, and average days to due date, per month."""
    ship_days = F.datediff("shipping_date", "order_date")
    due_days = F.datediff("due_date", "order_date")
    return (star.fact_sales.filter(F.col("order_date").isNotNull())
            .groupBy(month_of("order_date").alias("month"))
            .agg(F.avg(ship_days).alias("avg_ship_days"),
                 F.max(ship_days).cast("int").alias("max_ship_days"),
                 F.avg(due_days).alias("avg_due_days")))


def late_shipments(star: Star) -> DataFrame:
    """Sales lines shipped after their due date, with the days late."""
    return (star.fact_sales
            .filter(F.col("shipping_date").isNotNull() & F.col("due_date").isNotNull()
                    & (F.col("shipping_date") > F.col("due_date")))
            .select("order_number", "product_key", "customer_key", "order_date", "shipping_date",
                    "due_date", F.datediff("shipping_date", "due_date").cast("int").alias("days_late")))


def sales_by_customer_profile(star: Star) -> DataFrame:
    """Sales and buying customers per customer gender and marital status."""
    return (star.fact_with_dimensions(["gender", "marital_status"]).filter(F.col("customer_key").isNotNull())
            .groupBy("gender", "marital_status")
            .agg(F.count_distinct("customer_key").alias("customers"),
                 _sum_bigint("sales").alias("total_sales")))


def _customer_months(star: Star) -> DataFrame:
    """Distinct (customer, order month) pairs: the fact reduced before any customer-level work.

    The partial aggregation collapses a hot customer to one row per month in
    each input partition, so nothing downstream carries a skewed customer.
    """
    return (star.fact_sales
            .filter(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
            .groupBy("customer_key", month_of("order_date").alias("order_month"))
            .agg(F.min("order_date").alias("first_date")))


def new_customers_by_month(star: Star) -> DataFrame:
    """Customers counted by the month of their first order."""
    firsts = _customer_months(star).groupBy("customer_key").agg(F.min("order_month").alias("month"))
    return firsts.groupBy("month").agg(F.count(F.lit(1)).alias("new_customers"))


def cohort_retention(star: Star) -> DataFrame:
    """Active customers per first-order cohort and whole months since the cohort month."""
    # At most one row per customer and month, so each customer's window is short.
    months = _customer_months(star).withColumn(
        "cohort", F.min("order_month").over(Window.partitionBy("customer_key")))
    since = ((F.year("order_month") - F.year("cohort")) * 12
             + (F.month("order_month") - F.month("cohort"))).cast("int")
    active = months.groupBy("cohort", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_customers"))
    # Every customer is active in the cohort month itself.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return active.select("cohort", "months_since", "active_customers", size.alias("cohort_size"))


def approx_customers_by_country(star: Star, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per customer country (HyperLogLog++)."""
    return (star.fact_with_dimensions(["country"]).filter(F.col("customer_key").isNotNull())
            .groupBy("country")
            .agg(F.approx_count_distinct("customer_key", rsd).alias("approx_customers")))


def approx_sales_quantiles(star: Star, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 90th percentile of line sales per category.

    ``percentile_approx`` keeps a mergeable summary per group, so the rank
    error is at most n / ``accuracy`` without sorting the group.
    """
    q = F.percentile_approx("sales", [0.5, 0.9], accuracy)
    return (star.fact_with_dimensions(["category"]).filter(F.col("sales").isNotNull())
            .groupBy("category").agg(q.alias("q"))
            .select("category", F.col("q")[0].cast("int").alias("median_sales"),
                    F.col("q")[1].cast("int").alias("p90_sales")))


def age_in_years(birth, as_of) -> Column:
    """Whole years from ``birth`` to ``as_of`` (one less before the birthday); NULL birth gives NULL."""
    b = F.col(birth) if isinstance(birth, str) else birth
    ref = F.lit(as_of)
    before_birthday = ((F.month(ref) < F.month(b))
                       | ((F.month(ref) == F.month(b)) & (F.dayofmonth(ref) < F.dayofmonth(b))))
    return (F.year(ref) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def sales_by_age_band(star: Star, as_of, band_years: int = 10) -> DataFrame:
    """Sales, lines and buying customers per customer age band ('30-39') at ``as_of``.

    Facts without a customer are left out; customers without a birth date form
    a NULL band.
    """
    age = age_in_years("birth_date", as_of)
    low = (F.floor(age / band_years) * band_years).cast("int")
    band = F.when(age.isNotNull(), F.concat(low.cast("string"), F.lit("-"),
                                            (low + band_years - 1).cast("string")))
    return (star.fact_with_dimensions(["birth_date"]).filter(F.col("customer_key").isNotNull())
            .groupBy(band.alias("age_band"))
            .agg(F.count_distinct("customer_key").alias("customers"),
                 _sum_bigint("sales").alias("total_sales"),
                 F.count(F.lit(1)).alias("line_count")))
