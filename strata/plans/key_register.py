"""Surrogate keys that stay the same across refreshes.

The register ``gold.key_register`` holds every business key that a refresh has
seen, with the surrogate key it was given then.  A refresh numbers only keys it
doesn't find there and adds them as one partition, which appears whole or not at
all; so a refresh that is repeated, or restarted after a stop, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.cleanse import conform_key
from strata.operators.dimensional import number_rows
from strata.sources.warehouse import Warehouse

REGISTER = ("gold", "key_register")
REGISTER_DDL = "dimension string, business_key string, surrogate_key bigint, refresh string"


def business_keys(customers: DataFrame, products: DataFrame) -> DataFrame:
    """The business keys of raw customers and product versions as (dimension, business_key)."""
    def keys(df: DataFrame, dimension: str, key: Column) -> DataFrame:
        return df.select(F.lit(dimension).alias("dimension"), key.alias("business_key"))
    return keys(customers, "customers", F.col("cst_id").cast("string")).unionByName(
        keys(products, "products", conform_key("prd_key")))


def register_keys(wh: Warehouse, keys: DataFrame, refresh: str) -> DataFrame:
    """Give each key that the register lacks the next surrogate key of its dimension; return the register.

    ``refresh`` names the run; a refresh that is registered already is left as it
    is.  NULL keys are left out.  Keys are numbered from 1 without gaps per
    dimension, by many tasks at once.
    """
    wh.create_layers([REGISTER[0]])
    name = wh.name(*REGISTER)
    wh.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({REGISTER_DDL}) USING parquet PARTITIONED BY (refresh)")
    register = wh.table(*REGISTER)
    if not wh.has_partition(*REGISTER, "refresh", refresh):
        unseen = (keys.dropna().distinct()
                  .join(register.select("dimension", "business_key"), ["dimension", "business_key"], "left_anti"))
        numbered, _ = number_rows(unseen, [F.col("dimension"), F.col("business_key")], "number")
        # one row per dimension: the last key given so far and the first number of this refresh
        given = register.groupBy("dimension").agg(F.max("surrogate_key").alias("last"))
        first = numbered.groupBy("dimension").agg(F.min("number").alias("first")).join(given, "dimension", "left")
        key = F.col("number") - F.col("first") + 1 + F.coalesce("last", F.lit(0))
        wh.replace_partition(numbered.join(F.broadcast(first), "dimension").select(
            "dimension", "business_key", key.alias("surrogate_key")), *REGISTER, "refresh", refresh)
    return wh.table(*REGISTER)
