"""Readers for the raw extract tables stored as Parquet.

``read_raw`` returns a lazy DataFrame with the declared raw types; Catalyst
prunes unused columns and pushes filters into the Parquet scan, so callers
select only what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.schemas import RAW_DDL, RAW_TABLES, parse_ddl


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def conform_types(df: DataFrame, ddl: str) -> DataFrame:
    """Select the declared columns in order, casting only where types differ."""
    schema = parse_ddl(ddl)
    actual = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if actual.get(field.name) == field.dataType:
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One raw table from ``{source_dir}/{table}.parquet`` with declared types."""
    return conform_types(spark.read.parquet(table_path(source_dir, table)), RAW_DDL[table])


def read_raw_tables(spark: SparkSession, source_dir: str, tables=RAW_TABLES) -> dict[str, DataFrame]:
    return {t: read_raw(spark, source_dir, t) for t in tables}
