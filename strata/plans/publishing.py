"""Publishes sales extracts to silver and gold in one step that can be repeated.

Silver sales and the sales fact live in two tables, and no commit spans both.
So each extract's rows go to a partition of their own in either table, where
nobody sees them yet, and one more row in ``audit.published_sales`` makes both
visible at once: ``silver.crm_sales_details`` and ``gold.fact_sales`` become
views of the published partitions.  A job that stops before that row is written
has changed nothing, and its rerun overwrites the partitions; after it, a rerun
finds the extract published and only reports.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans import gold as G
from strata.plans import silver as S
from strata.plans.reports import month_of
from strata.sources import extract as X
from strata.sources.schemas import GOLD_DDL, SILVER_DDL, parse_ddl
from strata.sources.warehouse import Warehouse

SALES, FACT = ("silver", "crm_sales_details"), ("gold", "fact_sales")
COLUMNS = {SALES: SILVER_DDL["crm_sales_details"], FACT: GOLD_DDL["fact_sales"]}
# Extract lines are known by number and text, so that an extract sent again under another name adds nothing.
LINE_COLUMNS = {SALES: ", line_no bigint, line_hash bigint", FACT: ""}
REJECTS_DDL = "line_no bigint, line string, reason string, field int"


def _parts(at: tuple[str, str]) -> tuple[str, str]:
    """The table that holds the partitions behind a view."""
    return at[0], f"{at[1]}_by_extract"


def start_publishing(wh: Warehouse) -> None:
    """Turn silver sales and the fact into views of partitions; their present rows become partition ``base``.

    The files stay where they are.  Repeating the call, after a stop too, completes
    it.  A refresh of both tables replaces the views, and with them all extracts.
    """
    wh.create_layers()
    refreshed = [at for at in (SALES, FACT) if wh.exists(*at) and not wh.is_view(*at)]
    if refreshed:
        wh.full_refresh(_publication(wh, "base"), "audit", "published_sales")
    for at in refreshed:
        parts = wh.name(*_parts(at))
        wh.spark.sql(f"DROP TABLE IF EXISTS {parts}")
        wh.spark.sql(f"CREATE TABLE {parts} ({COLUMNS[at]}{LINE_COLUMNS[at]}, extract string) USING parquet PARTITIONED BY (extract)")
        wh.spark.sql(f"ALTER TABLE {parts} ADD PARTITION (extract = 'base') LOCATION '{wh.folder(*at)}'")
        # the table only points at its files, which the partition now holds
        wh.spark.sql(f"DROP TABLE {wh.name(*at)}")
    for at in (SALES, FACT):
        columns = ", ".join(f.name for f in parse_ddl(COLUMNS[at]).fields)
        wh.spark.sql(f"CREATE OR REPLACE VIEW {wh.name(*at)} AS SELECT {columns} FROM {wh.name(*_parts(at))} "
                     f"WHERE extract IN (SELECT extract FROM {wh.name('audit', 'published_sales')})")


def _publication(wh: Warehouse, extract_id: str) -> DataFrame:
    return wh.spark.createDataFrame([(extract_id, _dt.datetime.now())], "extract string, published_at timestamp_ntz").coalesce(1)


def _publish(wh: Warehouse, extract_id: str) -> None:
    """The commit: one row in one file."""
    wh.append(_publication(wh, extract_id), "audit", "published_sales")


def publish_sales_extract(wh: Warehouse, extract: DataFrame, extract_id: str, load_ts: _dt.datetime) -> DataFrame:
    """Add an extract's well-formed lines to silver sales and the fact, once; report the months that changed.

    Malformed lines go to ``silver.crm_sales_extract_rejects``.  Dimensions keep
    their rows and keys.  Returns per order month (NULL for undated facts) how
    many fact rows the extract added and the month's sales without and with them.
    """
    start_publishing(wh)
    published = wh.table("audit", "published_sales")
    if not published.filter(F.col("extract") == extract_id).count():
        stage_extract(wh, extract, extract_id, load_ts)
        _publish(wh, extract_id)
    return changed_months(wh, extract_id)


def stage_extract(wh: Warehouse, extract: DataFrame, extract_id: str, load_ts: _dt.datetime) -> None:
    """Write the extract's rows to its own partitions, replacing what a stopped run left there."""
    classified = X.classify_lines(X.data_lines(extract))
    rejects = wh.name("silver", "crm_sales_extract_rejects")
    wh.spark.sql(f"CREATE TABLE IF NOT EXISTS {rejects} ({REJECTS_DDL}, extract string) USING parquet PARTITIONED BY (extract)")
    wh.replace_partition(X.quarantined(classified), "silver", "crm_sales_extract_rejects", "extract", extract_id)

    sales = wh.table(*_parts(SALES))
    known = (sales.join(wh.table("audit", "published_sales"), "extract", "left_semi")
             .filter(F.col("line_no").isNotNull()).select("line_no", "line_hash"))
    lines = extract.select("line_no", F.xxhash64("line").alias("line_hash"))
    fresh = X.typed_rows(classified).join(lines, "line_no").join(known, ["line_no", "line_hash"], "left_anti")
    wh.replace_partition(fresh.select(*S.silver_sales_columns(), S.load_stamp(load_ts), "line_no", "line_hash"),
                           *_parts(SALES), "extract", extract_id)
    staged = wh.table(*_parts(SALES)).filter(F.col("extract") == extract_id)
    fact = G.fact_sales(staged, wh.table("gold", "dim_products"), wh.table("gold", "dim_customers"))
    wh.replace_partition(fact, *_parts(FACT), "extract", extract_id)


def changed_months(wh: Warehouse, extract_id: str) -> DataFrame:
    """The order months that an extract added facts to, with their sales before and after."""
    facts = wh.table(*_parts(FACT)).join(F.broadcast(wh.table("audit", "published_sales").select("extract").distinct()),
                                                 "extract", "left_semi")
    added = F.col("extract") == extract_id
    sales = F.col("sales").cast("bigint")
    return (facts.groupBy(month_of("order_date").alias("month"))
            .agg(F.count_if(added).alias("added_lines"), F.coalesce(F.sum(F.when(~added, sales)), F.lit(0)).alias("sales_before"),
                 F.coalesce(F.sum(sales), F.lit(0)).alias("sales_after"))
            .filter("added_lines > 0"))
