"""Silver layer: one cleansed table per raw table.

Every rule is a single ``select`` over the raw row, so each output column
reads raw values (sales repair and price derivation both see the raw
amounts).  Only two tables need a shuffle: customers (latest version per
id) and products (end dates from the next version's start, computed per key
by :func:`strata.operators.dimensional.key_sequence`, which splits a key
too large for one task over several).  Sales and the three ERP tables are
map-only projections.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.operators.dimensional import MAX_GROUP_ROWS, dedup_latest, key_sequence


def load_stamp(load_ts: _dt.datetime) -> Column:
    """The ``dwh_create_date`` audit column: one load timestamp for all rows."""
    return F.lit(load_ts).cast("timestamp_ntz").alias("dwh_create_date")


def silver_customers(raw: DataFrame, load_ts: _dt.datetime) -> DataFrame:
    """Newest version of each customer id, names trimmed, codes decoded.

    Rows without an id are dropped.  The newest ``cst_create_date`` wins and an
    undated row loses to any dated one; remaining ties are broken by the other
    columns so the kept row does not depend on input order.
    """
    latest = dedup_latest(
        raw.filter(F.col("cst_id").isNotNull()),
        keys=["cst_id"], latest_by="cst_create_date",
        tie_break=["cst_key", "cst_firstname", "cst_lastname", "cst_material_status", "cst_gndr"])
    return latest.select(
        "cst_id", "cst_key",
        C.trim_text("cst_firstname").alias("cst_firstname"),
        C.trim_text("cst_lastname").alias("cst_lastname"),
        C.decode_marital_status("cst_material_status").alias("cst_marital_status"),
        C.decode_gender_code("cst_gndr").alias("cst_gndr"),
        "cst_create_date",
        load_stamp(load_ts),
    )


def version_order() -> list[Column]:
    """Order of a product key's versions: start, then version id."""
    return [F.col("prd_start_dt").asc_nulls_first(), F.col("prd_id").asc_nulls_first()]


def product_versions(raw: DataFrame, lead_cols=("prd_start_dt",), lag_cols=(), number: str | None = None,
                     max_group_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Raw product rows with per-key sequence columns over their version history.

    Versions are the rows of one raw key (compared ignoring case and trailing
    spaces; NULL keys form one group) in start order, ties by version id.
    """
    return key_sequence(raw, C.conform_key("prd_key"), version_order(), lead_cols=lead_cols,
                        lag_cols=lag_cols, number=number, max_group_rows=max_group_rows)


def silver_products(raw: DataFrame, load_ts: _dt.datetime, max_group_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """Product versions with split key, default cost, decoded line and derived end date.

    A version's end is the day before the next version of the same full raw
    key starts (keys compare ignoring case and trailing spaces, NULL keys form
    one group); the last version stays open (NULL).  The source end is ignored.
    """
    end = F.date_sub(F.col("next_prd_start_dt").cast("date"), 1)
    return product_versions(raw, max_group_rows=max_group_rows).select(
        "prd_id",
        C.split_category_id("prd_key").alias("cat_id"),
        C.split_product_number("prd_key").alias("prd_key"),
        "prd_nm",
        C.default_if_null("prd_cost", 0).cast("int").alias("prd_cost"),
        C.decode_product_line("prd_line").alias("prd_line"),
        C.timestamp_to_date("prd_start_dt").alias("prd_start_dt"),
        end.alias("prd_end_dt"),
        load_stamp(load_ts),
    )


def silver_sales_columns() -> list[Column]:
    """The silver sales projection over a raw sales row (without the load stamp)."""
    return [
        F.col("sls_ord_num"), F.col("sls_prd_key"), F.col("sls_cust_id"),
        C.int_to_date("sls_order_dt").alias("sls_order_dt"),
        C.int_to_date("sls_ship_dt").alias("sls_ship_dt"),
        C.int_to_date("sls_due_dt").alias("sls_due_dt"),
        C.repair_sales("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        F.col("sls_quantity"),
        C.derive_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
    ]


def silver_sales(raw: DataFrame, load_ts: _dt.datetime) -> DataFrame:
    """Sales lines with real dates and repaired amounts; one row per raw row, no shuffle."""
    return raw.select(*silver_sales_columns(), load_stamp(load_ts))


def silver_demographics(raw: DataFrame, as_of: _dt.date, load_ts: _dt.datetime) -> DataFrame:
    """ERP demographics: NAS prefix stripped, future birth dates nulled, gender normalised."""
    return raw.select(
        C.strip_prefix("cid", "NAS").alias("cid"),
        C.null_future_date("bdate", as_of).alias("bdate"),
        C.decode_gender_synonyms("gen").alias("gen"),
        load_stamp(load_ts),
    )


def silver_locations(raw: DataFrame, load_ts: _dt.datetime) -> DataFrame:
    """ERP locations: hyphens removed from keys, country codes and blanks normalised."""
    return raw.select(
        C.remove_separator("cid", "-").alias("cid"),
        C.normalize_country("cntry").alias("cntry"),
        load_stamp(load_ts),
    )


def silver_categories(raw: DataFrame, load_ts: _dt.datetime) -> DataFrame:
    """ERP categories copied unchanged."""
    return raw.select("id", "cat", "subcat", "maintenance", load_stamp(load_ts))


SILVER_BUILDERS = {
    "crm_cust_info": lambda raw, as_of, ts: silver_customers(raw, ts),
    "crm_prd_info": lambda raw, as_of, ts: silver_products(raw, ts),
    "crm_sales_details": lambda raw, as_of, ts: silver_sales(raw, ts),
    "erp_cust_az12": lambda raw, as_of, ts: silver_demographics(raw, as_of, ts),
    "erp_loc_a101": lambda raw, as_of, ts: silver_locations(raw, ts),
    "erp_px_cat_g1v2": lambda raw, as_of, ts: silver_categories(raw, ts),
}


def build_silver(raw_tables: dict[str, DataFrame], as_of: _dt.date,
                 load_ts: _dt.datetime) -> dict[str, DataFrame]:
    """All six silver tables (lazy) from the six raw tables."""
    return {name: SILVER_BUILDERS[name](raw_tables[name], as_of, load_ts) for name in SILVER_BUILDERS}
