"""Gold layer: customer and product dimensions and the sales fact.

Dimensions get gap-free surrogate keys from the distributed numbering in
:func:`strata.operators.dimensional.surrogate_key`, which checkpoints the
numbered rows.  That materialisation matters: the facts look up the keys and
reports list the dimensions beside them, and both must see the same numbering.

Join strategy: every lookup is a left join keeping all fact rows.  A
dimension is broadcast only when its counted row total is under the limit;
otherwise both sides are shuffled on the key and the keys that carry a large
share of the sales lines (one product can carry a tenth or more) are salted,
found for both lookups in one pass over the sales lines.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.cleanse import conform_key, prefer_master
from strata.operators.dimensional import number_rows
from strata.operators.relational import DEFAULT_BROADCAST_ROWS, hot_keys, hot_keys_of, lookup_join
from strata.plans.silver import build_silver
from strata.sources.tables import read_raw_tables
from strata.session import now, run_concurrently, today


def dim_customers_unkeyed(customers: DataFrame, demographics: DataFrame, locations: DataFrame,
                          max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Customers enriched with ERP birth date, gender fallback and country (no key yet).

    Keys compare ignoring case and trailing spaces; repeated matches multiply
    rows.  Without a location row the country is NULL.
    """
    d = demographics.select(F.col("cid").alias("d_cid"), "bdate", F.col("gen").alias("d_gen"))
    loc = locations.select(F.col("cid").alias("l_cid"), "cntry")

    @cache
    def hot() -> list:
        return hot_keys_of(customers, {"key": conform_key("cst_key")})["key"]

    joined = lookup_join(customers, d, "cst_key", "d_cid", text_key=True, max_broadcast_rows=max_broadcast_rows, hot=hot)
    # Keys that fill the second join are hot among the customers or were repeated by the first.
    joined = lookup_join(joined, loc, "cst_key", "l_cid", text_key=True, max_broadcast_rows=max_broadcast_rows,
                         hot=lambda: hot() + hot_keys(d, conform_key("d_cid")))
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_master("cst_gndr", "d_gen").alias("gender"),
        F.col("bdate").alias("birth_date"),
        F.col("cst_create_date").alias("create_date"),
    )


CUSTOMER_ORDER = ["customer_id", "customer_number", "first_name", "last_name", "country",
                  "marital_status", "gender", "birth_date", "create_date"]


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension with ``customer_key`` 1..N by ascending ``customer_id``.

    Rows sharing a customer id (several ERP matches) take consecutive keys,
    ordered by their remaining columns.
    """
    return dim_customers_counted(customers, demographics, locations)[0]


def dim_customers_counted(customers: DataFrame, demographics: DataFrame, locations: DataFrame,
                          max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, int]:
    """The customer dimension and its row count."""
    base = dim_customers_unkeyed(customers, demographics, locations, max_broadcast_rows)
    order = [F.col(c).asc_nulls_first() for c in CUSTOMER_ORDER]
    return number_rows(base, order, "customer_key")


def dim_products_unkeyed(products: DataFrame, categories: DataFrame,
                         max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Current product versions with category attributes (no key yet)."""
    p = products.filter(F.col("prd_end_dt").isNull())
    cat = categories.select(F.col("id").alias("k_id"), "cat", "subcat", "maintenance")
    joined = lookup_join(p, cat, "cat_id", "k_id", text_key=True, max_broadcast_rows=max_broadcast_rows)
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


PRODUCT_ORDER = ["start_date", "product_number", "product_id", "product_name", "category_id",
                 "category", "subcategory", "maintenance", "cost", "product_line"]


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension with ``product_key`` 1..N by start date, then product number."""
    return dim_products_counted(products, categories)[0]


def dim_products_counted(products: DataFrame, categories: DataFrame,
                         max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, int]:
    """The product dimension and its row count."""
    base = dim_products_unkeyed(products, categories, max_broadcast_rows)
    order = [F.col(c).asc_nulls_first() for c in PRODUCT_ORDER]
    return number_rows(base, order, "product_key")


def hot_sales_keys(sales: DataFrame) -> dict[str, list]:
    """Product numbers and customer ids that carry a large share of the sales lines, found in one pass."""
    return hot_keys_of(sales, {"product": conform_key("sls_prd_key"), "customer": F.col("sls_cust_id")})


def _with_dimensions(sales: DataFrame, products: DataFrame, customers: DataFrame, *,
                     product_rows: int | None, customer_rows: int | None, max_broadcast_rows: int,
                     hot: dict[str, list] | None) -> DataFrame:
    """Fact rows with whatever else ``products`` and ``customers`` hold; each dimension is looked up once."""
    big_lookups = [rows is None or rows > max_broadcast_rows for rows in (product_rows, customer_rows)]
    if hot is None and any(big_lookups):
        hot = hot_sales_keys(sales)
    hot = hot or {"product": None, "customer": None}
    joined = lookup_join(sales, products, "sls_prd_key", "product_number", text_key=True,
                         max_broadcast_rows=max_broadcast_rows, lookup_rows=product_rows,
                         hot=hot["product"], salt_by=["sls_order_dt", "sls_cust_id"])
    joined = lookup_join(joined, customers, "sls_cust_id", "customer_id",
                         max_broadcast_rows=max_broadcast_rows, lookup_rows=customer_rows,
                         hot=hot["customer"], salt_by=["sls_order_dt", "product_key"])
    keys = ["product_key", "customer_key"]
    return joined.select(
        F.col("sls_ord_num").alias("order_number"), *keys,
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *[c for c in customers.columns + products.columns if c not in keys],
    )


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame, *,
               product_rows: int | None = None, customer_rows: int | None = None,
               max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, hot: dict[str, list] | None = None) -> DataFrame:
    """Sales lines with natural keys swapped for the dimensions' surrogate keys.

    Product numbers compare ignoring case and trailing spaces, customer ids
    exactly; NULL never matches, every match adds a row, no match leaves the
    key NULL.  A sale links to the current product version.  Each lookup is
    broadcast when its counted size allows, else salted on hot keys.  ``hot``
    names those keys (``product`` numbers, ``customer`` ids) for sales that
    can't be counted up front, such as a stream.
    """
    return _with_dimensions(
        sales, products.select("product_key", "product_number"), customers.select("customer_key", "customer_id"),
        product_rows=product_rows, customer_rows=customer_rows, max_broadcast_rows=max_broadcast_rows,
        hot=hot).drop("product_number", "customer_id")


@dataclass
class Star:
    """The gold star schema: materialised dimensions and a lazy fact."""

    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame
    customer_rows: int
    product_rows: int
    # the sales lines behind the facts and their hot product numbers and customer ids, where they are known
    hot: dict[str, list] | None = None
    sales: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_customers": self.dim_customers, "dim_products": self.dim_products,
                "fact_sales": self.fact_sales}

    def hot_natural_keys(self) -> dict[str, list]:
        """Product numbers and customer ids that carry a large share of the facts."""
        if self.hot is not None:
            return self.hot
        hot = hot_keys_of(self.fact_sales, {"product": F.col("product_key"), "customer": F.col("customer_key")})
        products = self.dim_products.filter(F.col("product_key").isin(hot["product"])).select(conform_key("product_number"))
        customers = self.dim_customers.filter(F.col("customer_key").isin(hot["customer"])).select("customer_id")
        return {"product": [r[0] for r in products.distinct().collect()],
                "customer": [r[0] for r in customers.distinct().collect()]}

    def facts_without(self, key: str) -> DataFrame:
        """Fact rows whose ``key`` (``product_key`` or ``customer_key``) is NULL.

        Where the sales lines are known, their distinct natural keys meet the
        dimension first, and facts are built only for lines whose key is not
        there.  So the other lines are never shuffled whole.
        """
        if self.sales is None:
            return self.fact_sales.filter(F.col(key).isNull())
        name, dim, number, line = {
            "product_key": ("product", self.dim_products, conform_key("product_number"), conform_key("sls_prd_key")),
            "customer_key": ("customer", self.dim_customers, F.col("customer_id"), F.col("sls_cust_id")),
        }[key]
        # stored, because its size is counted before it is joined
        lost = (self.sales.select(line.alias("__lost")).dropna().distinct()
                .join(dim.select(number.alias("__known")), F.col("__lost") == F.col("__known"), "left_anti")
                .checkpoint(eager=True))
        lines = (lookup_join(self.sales, lost, line, "__lost", hot=self.hot and self.hot[name])
                 .filter(line.isNull() | F.col("__lost").isNotNull()).drop("__lost"))
        return fact_sales(lines, self.dim_products, self.dim_customers, product_rows=self.product_rows,
                          customer_rows=self.customer_rows, hot=self.hot).filter(F.col(key).isNull())

    def fact_with_dimensions(self, attributes: Sequence[str] | None = None,
                             max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
        """Fact rows with the named customer and product ``attributes`` (default: all).

        Where the sales lines are known, the lookups that find their surrogate keys
        bring the attributes along, so that large facts are shuffled only once per
        dimension.  Other facts are joined on the surrogate keys.
        """
        def wanted(dim: DataFrame, *keys: str) -> DataFrame:
            return dim.select(*[c for c in dim.columns if c in keys or attributes is None or c in attributes])

        sizes = {"product_rows": self.product_rows, "customer_rows": self.customer_rows}
        if self.sales is not None:
            wide = _with_dimensions(self.sales, wanted(self.dim_products, "product_key", "product_number"),
                                    wanted(self.dim_customers, "customer_key", "customer_id"),
                                    max_broadcast_rows=max_broadcast_rows, hot=self.hot, **sizes).drop("customer_id")
            return wide if attributes is None or "product_number" in attributes else wide.drop("product_number")
        cust = wanted(self.dim_customers, "customer_key").withColumnRenamed("customer_key", "__ck").drop("customer_id")
        prod = wanted(self.dim_products, "product_key").withColumnRenamed("product_key", "__pk")
        hot = {"customer": None, "product": None}
        if max(self.customer_rows, self.product_rows) > max_broadcast_rows:
            # one pass over the fact finds the hot values of both surrogate keys
            hot = hot_keys_of(self.fact_sales, {"customer": F.col("customer_key"), "product": F.col("product_key")})
        joined = lookup_join(self.fact_sales, cust, "customer_key", "__ck", hot=hot["customer"], salt_by=["order_date", "product_key"],
                             max_broadcast_rows=max_broadcast_rows, lookup_rows=self.customer_rows)
        joined = lookup_join(joined, prod, "product_key", "__pk", hot=hot["product"], salt_by=["order_date", "customer_key"],
                             max_broadcast_rows=max_broadcast_rows, lookup_rows=self.product_rows)
        return joined.drop("__ck", "__pk")


def build_star(silver: dict[str, DataFrame],
               max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> Star:
    """Dimensions first (materialised with their keys, the two side by side), then the fact on top."""
    built = run_concurrently({
        "customers": lambda: dim_customers_counted(
            silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"], max_broadcast_rows),
        "products": lambda: dim_products_counted(
            silver["crm_prd_info"], silver["erp_px_cat_g1v2"], max_broadcast_rows),
    })
    (customers, customer_rows), (products, product_rows) = built["customers"], built["products"]
    large = max(customer_rows, product_rows) > max_broadcast_rows
    hot = hot_sales_keys(silver["crm_sales_details"]) if large else None
    fact = fact_sales(silver["crm_sales_details"], products, customers,
                      product_rows=product_rows, customer_rows=customer_rows,
                      max_broadcast_rows=max_broadcast_rows, hot=hot)
    return Star(customers, products, fact, customer_rows, product_rows, hot, silver["crm_sales_details"])


def star_from_raw(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None,
                  load_ts: _dt.datetime | None = None) -> Star:
    """Build silver and gold from the raw tables in ``source_dir``."""
    raw = read_raw_tables(spark, source_dir)
    silver = build_silver(raw, as_of or today(), load_ts or now())
    return build_star(silver)


def star_query(star: Star, group_by: list[str], measures: dict) -> DataFrame:
    """Join the fact to its dimensions and aggregate: ``measures`` maps name -> Column."""
    return (star.fact_with_dimensions(group_by).groupBy(*group_by)
            .agg(*[expr.alias(name) for name, expr in measures.items()]))


def sales_by_country_category_from(star: Star) -> DataFrame:
    """Total sales, quantity and lines per customer country and product category."""
    return star_query(star, ["country", "category"], {
        "total_sales": F.sum("sales").cast("bigint"),
        "total_quantity": F.sum("quantity").cast("bigint"),
        "line_count": F.count(F.lit(1)),
    })

