"""Profiles, previews and history views used to understand the raw data and the cleansing rules.

Profiles count first and decode afterwards: a rule is applied to each
distinct raw value once, after a partial aggregation has reduced the table
to one row per value.  Column profiles compute every column of a table in
one scan (one aggregation with a struct per column, then exploded).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.operators.relational import DEFAULT_BROADCAST_ROWS, lookup_join
from strata.plans.quality import inconsistent_measures
from strata.plans.silver import product_versions

# Coded columns of the raw tables, profiled by profile_code_domains.
CODED_COLUMNS = {
    "crm_cust_info": ["cst_material_status", "cst_gndr"],
    "crm_prd_info": ["prd_line"],
    "erp_cust_az12": ["gen"],
    "erp_loc_a101": ["cntry"],
    "erp_px_cat_g1v2": ["cat", "subcat", "maintenance"],
}


def profile_domains(tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """Distinct values (NULL included, byte for byte) of the given columns, with row counts."""
    parts = []
    for table, cols in columns.items():
        items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                          for c in cols])
        parts.append(tables[table].select(F.lit(table).alias("table_name"), F.explode(items).alias("x"))
                     .select("table_name", "x.column_name", "x.value"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))


def profile_code_domains(tables: Mapping[str, DataFrame]) -> DataFrame:
    return profile_domains(tables, CODED_COLUMNS)


def profile_mapping(df: DataFrame, source: str, rule, raw_name: str, out_name: str) -> DataFrame:
    """Each distinct raw value beside the value a cleansing rule gives it, with row counts."""
    return (df.groupBy(F.col(source).alias(raw_name)).agg(F.count(F.lit(1)).alias("row_count"))
            .select(raw_name, rule(F.col(raw_name)).alias(out_name), "row_count"))


def profile_country_mapping(locations: DataFrame) -> DataFrame:
    return profile_mapping(locations, "cntry", C.normalize_country, "raw_country", "country")


def profile_erp_gender_mapping(demographics: DataFrame) -> DataFrame:
    return profile_mapping(demographics, "gen", C.decode_gender_synonyms, "raw_gender", "gender")


def profile_gender_resolution(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Every (CRM gender, ERP gender, resolved gender) combination with joined row counts.

    Both sides are first reduced to (key, gender) counts, so the join moves
    one row per key and value instead of one per customer row.
    """
    crm = (customers.groupBy(C.conform_key("cst_key").alias("__k"), F.col("cst_gndr").alias("crm_gender"))
           .agg(F.count(F.lit(1)).alias("__n1")))
    erp = (demographics.groupBy(C.conform_key("cid").alias("__k2"), F.col("gen").alias("erp_gender"))
           .agg(F.count(F.lit(1)).alias("__n2")))
    joined = crm.join(erp, F.col("__k") == F.col("__k2"), "left")
    weight = F.col("__n1") * F.coalesce(F.col("__n2"), F.lit(1))
    return (joined.groupBy("crm_gender", "erp_gender",
                           C.prefer_master("crm_gender", "erp_gender").alias("gender"))
            .agg(F.sum(weight).cast("bigint").alias("row_count")))


def preview_measure_repair(sales: DataFrame) -> DataFrame:
    """Each distinct inconsistent raw measure triple beside the repaired sales and price."""
    triples = (sales.filter(inconsistent_measures())
               .select("sls_sales", "sls_quantity", "sls_price").distinct())
    return triples.select(
        "sls_sales", "sls_quantity", "sls_price",
        C.repair_sales("sls_sales", "sls_quantity", "sls_price").alias("new_sales"),
        C.derive_price("sls_sales", "sls_quantity", "sls_price").alias("new_price"))


def preview_product_validity(products: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Raw product versions with their raw dates beside the derived end date.

    The end date is derived over all versions of the raw key; ``keys`` (raw
    product keys, compared ignoring case and trailing spaces) selects which
    versions to show, all of them when ``None``.  The key filter only keeps or
    drops whole version histories, so Spark applies it before the window.
    """
    if keys is not None:
        wanted = [k.rstrip(" ").upper() for k in keys]
        products = products.filter(C.conform_key("prd_key").isin(wanted))
    end = F.date_sub(F.col("next_prd_start_dt").cast("date"), 1)
    return product_versions(products).select("prd_id", "prd_key", "prd_start_dt", "prd_end_dt",
                                             end.alias("derived_end_dt"))


def _like_literal(pattern: str) -> str:
    """A wildcard pattern where only ``%`` and ``_`` are special (backslashes are literal)."""
    return pattern.replace("\\", "\\\\")


def search_customer_keys(demographics: DataFrame, pattern: str = "NAS%") -> DataFrame:
    """Distinct ERP customer keys matching a wildcard pattern (ignoring case), with row counts."""
    return (demographics.filter(F.col("cid").ilike(_like_literal(pattern)))
            .groupBy("cid").agg(F.count(F.lit(1)).alias("row_count")))


def approx_column_profile(tables: Mapping[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Rows, NULLs and an estimate of distinct values for every column of every table.

    One aggregation per table computes all its columns in a single scan.
    """
    parts = []
    for table, df in tables.items():
        total = F.count(F.lit(1))
        stats = F.array(*[
            F.struct(F.lit(c).alias("column_name"), total.alias("row_count"),
                     (total - F.count(F.col(c))).alias("null_count"),
                     F.approx_count_distinct(F.col(c), rsd).alias("approx_distinct"))
            for c in df.columns])
        parts.append(df.agg(stats.alias("s")).select(F.lit(table).alias("table_name"),
                                                     F.explode("s").alias("x"))
                     .select("table_name", "x.column_name",
                             F.col("x.row_count").cast("bigint").alias("row_count"),
                             F.col("x.null_count").cast("bigint").alias("null_count"),
                             F.col("x.approx_distinct").cast("bigint").alias("approx_distinct")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union


def approx_top_products(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Product keys on at least ``min_share`` of all sales lines, with their line counts.

    The counts are exact (a partially aggregated group-by, so the hottest
    product is summed inside each input partition first); an exact count is
    within any error bound an estimate must meet.
    """
    total = sales.count()
    counts = (sales.filter(F.col("sls_prd_key").isNotNull())
              .groupBy("sls_prd_key").agg(F.count(F.lit(1)).alias("approx_lines")))
    return counts.filter(F.col("approx_lines") >= F.lit(min_share * total))


def product_cost_history(products_raw: DataFrame, max_group_rows: int | None = None) -> DataFrame:
    """Per product version: its number in the key's history and the cost change from the previous one.

    Versions are the rows sharing a raw key (compared like the end-date rule),
    ordered by start date; costs are the silver costs (missing cost is 0).
    """
    costed = products_raw.withColumn("__cost", C.default_if_null("prd_cost", 0).cast("int"))
    limits = {} if max_group_rows is None else {"max_group_rows": max_group_rows}
    history = product_versions(costed, lead_cols=("prd_start_dt",), lag_cols=("__cost",),
                               number="version_no", **limits)
    return history.select(
        "prd_id",
        C.split_category_id("prd_key").alias("cat_id"),
        C.split_product_number("prd_key").alias("prd_key"),
        F.col("version_no").cast("int").alias("version_no"),
        C.timestamp_to_date("prd_start_dt").alias("prd_start_dt"),
        F.date_sub(F.col("next_prd_start_dt").cast("date"), 1).alias("prd_end_dt"),
        F.col("__cost").alias("prd_cost"),
        F.col("prev___cost").alias("previous_cost"),
        (F.col("__cost") - F.col("prev___cost")).alias("cost_change"),
    )


def sales_with_product_version(sales: DataFrame, products: DataFrame,
                               max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Each silver sales line with the product version valid on its order date.

    An equi-join on the conformed product number with the validity range as
    an extra condition: the versions are broadcast behind a row-count check,
    else shuffled with the hot products of the sales side salted.  Every
    matching version adds a row; no match leaves NULLs.
    """
    versions = products.select(F.col("prd_key").alias("__pk"), "prd_id", "prd_cost",
                               F.col("prd_start_dt").alias("__start"), F.col("prd_end_dt").alias("__end"),
                               "prd_start_dt")
    valid = ((F.col("__start") <= F.col("sls_order_dt"))
             & (F.col("__end").isNull() | (F.col("__end") >= F.col("sls_order_dt"))))
    joined = lookup_join(sales, versions, "sls_prd_key", "__pk", text_key=True,
                         max_broadcast_rows=max_broadcast_rows, extra=valid)
    return joined.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_sales", "sls_quantity",
        "sls_price", "prd_id", "prd_cost", "prd_start_dt")
