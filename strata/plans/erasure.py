"""Erases the personal data of customers who have been inactive for years, in every layer.

Who is inactive follows from dates alone, and no date that decides it is erased.
So the whole job can be repeated: after a stop it finds the same customers, and
once it is complete it changes nothing more.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.operators.relational import lookup_join
from strata.plans import gold as G
from strata.plans import silver as S
from strata.session import run_concurrently
from strata.sources.warehouse import Warehouse

KEEP_DAYS = 1095
# The personal columns of each table that holds any.
PERSONAL = {
    "crm_cust_info": ["cst_firstname", "cst_lastname", "cst_material_status", "cst_gndr"],
    "erp_cust_az12": ["bdate", "gen"],
    "erp_loc_a101": ["cntry"],
}


def inactive_customers(customers: DataFrame, sales: DataFrame, as_of: _dt.date, keep_days: int = KEEP_DAYS) -> DataFrame:
    """Ids in the raw ``customers`` without a row created, or a silver sale ordered, in the last ``keep_days`` days.

    Customers without any date are inactive too; rows without an id belong to nobody.
    """
    since = F.lit(as_of - _dt.timedelta(days=keep_days))
    created = customers.filter(F.col("cst_id").isNotNull()).groupBy("cst_id").agg(F.max("cst_create_date").alias("created"))
    active = sales.filter(F.col("sls_order_dt") > since).select("sls_cust_id").distinct()
    return (created.filter(F.col("created").isNull() | (F.col("created") <= since))
            .join(active, F.col("cst_id") == F.col("sls_cust_id"), "left_anti").select("cst_id"))


def _cleared(rows: DataFrame, table: str, erased: DataFrame) -> DataFrame:
    """A raw table with NULL in the personal columns of its ``erased`` customers (one column: ids or keys)."""
    key = {"crm_cust_info": "cst_id", "erp_cust_az12": C.strip_prefix("cid", "NAS"), "erp_loc_a101": C.remove_separator("cid", "-")}[table]
    marked = lookup_join(rows, erased.toDF("__erased"), key, "__erased", text_key=table != "crm_cust_info")
    return marked.select(*[F.when(F.col("__erased").isNull(), F.col(c)).alias(c) if c in PERSONAL[table] else F.col(c)
                           for c in rows.columns])


def erase_inactive_customers(wh: Warehouse, as_of: _dt.date, keep_days: int = KEEP_DAYS) -> DataFrame:
    """Erase inactive customers in bronze, silver and gold; return the customer dimension with an ``erased`` mark.

    Sales and the fact stay as they are: they hold no personal data, and the
    dimension is numbered by customer id first, so surrogate keys don't move.
    Rows keep their load time.  Replaced files are deleted at once as far as
    ``wh`` wrote them itself, so queries that still read them fail.  Files that
    other sessions wrote, checkpoints among them, are not this job's to delete.
    """
    customers = wh.table("bronze", "crm_cust_info")
    # both stored, because the tables that they come from are replaced below
    inactive = inactive_customers(customers, wh.table("silver", "crm_sales_details"), as_of, keep_days).checkpoint(eager=True)
    keys = (customers.join(inactive, "cst_id", "left_semi").select(C.conform_key("cst_key").alias("key"))
            .dropna().distinct().checkpoint(eager=True))

    def erase(table: str) -> None:
        wh.full_refresh(_cleared(wh.table("bronze", table), table, inactive if table == "crm_cust_info" else keys), "bronze", table)
        loaded = wh.table("silver", table).agg(F.max("dwh_create_date")).first()[0]
        wh.full_refresh(S.SILVER_BUILDERS[table](wh.table("bronze", table), as_of, loaded), "silver", table)

    # no table's erasure depends on another's: they run side by side
    run_concurrently({table: (lambda table=table: erase(table)) for table in PERSONAL})
    dimension = wh.full_refresh(G.dim_customers(*[wh.table("silver", table) for table in PERSONAL]), "gold", "dim_customers")
    wh.remove_replaced(grace_seconds=0)
    return (lookup_join(dimension, inactive.toDF("__erased"), "customer_id", "__erased")
            .select("customer_id", "customer_number", "first_name", "last_name", "country", "marital_status", "gender", "birth_date",
                    F.col("__erased").isNotNull().alias("erased")))
