"""The data dictionary: every column of every published table, read from the tables themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import run_concurrently
from strata.sources.schemas import GOLD_DDL, RAW_TABLES, SILVER_DDL
from strata.sources.warehouse import Warehouse

PUBLISHED = {"bronze": RAW_TABLES, "silver": tuple(SILVER_DDL), "gold": tuple(GOLD_DDL)}


def describe_table(wh: Warehouse, layer: str, table: str) -> list[tuple]:
    """Layer, table, column, position, type and number of NULLs of each column; one scan counts them all."""
    df = wh.table(layer, table)
    nulls = df.agg(*[F.count_if(F.col(c).isNull()) for c in df.columns]).first()
    return [(layer, table, f.name, position, f.dataType.simpleString(), count)
            for position, (f, count) in enumerate(zip(df.schema.fields, nulls), 1)]


def data_dictionary(wh: Warehouse) -> DataFrame:
    """Document all columns of the bronze, silver and gold tables."""
    described = run_concurrently({(layer, table): (lambda at=(layer, table): describe_table(wh, *at))
                                  for layer, tables in PUBLISHED.items() for table in tables})
    return wh.spark.createDataFrame(
        [row for rows in described.values() for row in rows],
        "layer string, table_name string, column_name string, position int, data_type string, null_count bigint")
