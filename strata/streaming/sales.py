"""Structured Streaming versions of the sales rules.

Sources are folders (or globs) of arriving Parquet files read with the raw
schema; every query keeps its progress in a checkpoint folder, so a stop and
restart neither loses nor repeats input.

* :func:`silver_sales_stream`  -- the batch silver sales projection, appended
  to a file sink (exactly once through the sink's commit log).
* :func:`daily_sales_stream`   -- totals per order date.  No watermark: late
  lines (up to a year old) still update their day.  State holds one row per
  calendar date, so it stays bounded however many lines arrive.
* :func:`quality_counts_stream` -- violation counts per check; four rows of state.
* :func:`fact_enrichment_stream` -- sales lines joined to static dimension
  snapshots (broadcast only behind a row-count check) and appended as facts.
* :func:`extract_ingest_stream` -- text lines parsed per micro-batch; good
  rows and quarantined lines are written to one partition per batch id, which
  a replayed batch overwrites, so each line lands once across both outputs.

Aggregating queries use ``foreachBatch`` with the complete result of each
micro-batch and overwrite their sink: replaying a batch after a failure
rewrites the same answer.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators.relational import DEFAULT_BROADCAST_ROWS
from strata.plans import gold as G
from strata.plans.quality import inconsistent_measures, invalid_int_date
from strata.plans.silver import silver_sales_columns
from strata.session import scratch_path
from strata.sources import extract as X
from strata.sources.schemas import RAW_DDL, parse_ddl

QUALITY_CHECKS = ["int_dates", "date_order", "measures", "missing_keys"]


def table_glob(source_dir: str, table: str) -> str:
    """A glob naming exactly one table (a Parquet file or a folder of them) below ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{{{table}.parquet}}"


def raw_stream(spark: SparkSession, source: str, table: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of a raw table; ``source`` is a folder or glob of arriving files."""
    reader = spark.readStream.schema(parse_ddl(RAW_DDL[table]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _start(df: DataFrame, checkpoint: str, available_now: bool, *, sink: str | None = None,
           batch_fn: Callable | None = None, mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    if batch_fn is not None:
        return writer.foreachBatch(batch_fn).start()
    return writer.format("parquet").option("path", sink).start()


def silver_sales_stream(sales: DataFrame, sink: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Cleanse arriving sales lines with the silver rules and append them to ``sink``."""
    stamped = sales.select(*silver_sales_columns(),
                           F.current_timestamp().cast("timestamp_ntz").alias("dwh_create_date"))
    return _start(stamped, checkpoint, available_now, sink=sink)


def _overwrite(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def daily_sales_stream(sales: DataFrame, sink: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep sales totals and line counts per order date; late lines update their date."""
    cleansed = sales.select(*silver_sales_columns())
    daily = (cleansed.groupBy(F.col("sls_order_dt").alias("order_date"))
             .agg(F.sum(F.col("sls_sales").cast("bigint")).alias("total_sales"),
                  F.count(F.lit(1)).alias("line_count")))
    return _start(daily, checkpoint, available_now, batch_fn=_overwrite(sink), mode="complete")


def quality_flags(sales: DataFrame) -> DataFrame:
    """One row per violated check of each raw sales line (a line can violate several)."""
    checks = {
        "int_dates": invalid_int_date("sls_order_dt") | invalid_int_date("sls_ship_dt")
        | invalid_int_date("sls_due_dt"),
        "date_order": (F.col("sls_order_dt") > F.col("sls_ship_dt"))
        | (F.col("sls_order_dt") > F.col("sls_due_dt")),
        "measures": inconsistent_measures(),
        "missing_keys": F.col("sls_ord_num").isNull() | F.col("sls_prd_key").isNull()
        | F.col("sls_cust_id").isNull(),
    }
    names = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()])
    return sales.select(F.explode(F.filter(names, lambda x: x.isNotNull())).alias("check_name"))


def quality_counts_stream(sales: DataFrame, sink: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Violation counts per check of all arriving raw sales lines (every check listed, 0 included)."""
    counts = quality_flags(sales).groupBy("check_name").agg(F.count(F.lit(1)).alias("violations"))

    def write(batch: DataFrame, batch_id: int) -> None:
        # A sum reads every partition of the counts, which a join to the names would not; unread state is not committed.
        none = batch.sparkSession.createDataFrame([(c, 0) for c in QUALITY_CHECKS], "check_name string, violations bigint")
        (batch.unionByName(none).groupBy("check_name").agg(F.sum("violations").alias("violations"))
         .write.mode("overwrite").parquet(sink))
    return _start(counts, checkpoint, available_now, batch_fn=write, mode="complete")


def fact_enrichment_stream(sales: DataFrame, star: G.Star, sink: str, checkpoint: str,
                           available_now: bool = True,
                           max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> StreamingQuery:
    """Turn arriving sales lines into fact rows with the current dimensions' surrogate keys.

    Dimensions too large to broadcast are joined with the keys salted that have
    carried a large share of the facts so far.
    """
    cleansed = sales.select(*silver_sales_columns())
    large = max(star.product_rows, star.customer_rows) > max_broadcast_rows
    fact = G.fact_sales(cleansed, star.dim_products, star.dim_customers,
                        product_rows=star.product_rows, customer_rows=star.customer_rows,
                        max_broadcast_rows=max_broadcast_rows,
                        hot=star.hot_natural_keys() if large else {"product": [], "customer": []})
    return _start(fact, checkpoint, available_now, sink=sink)


MAIN_DDL = ("line_no bigint, sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
            "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int")
REJECT_DDL = "line_no bigint, line string, reason string, field int"


def extract_ingest_stream(lines: DataFrame, sink: str, checkpoint: str, header_line_no: int | None,
                          available_now: bool = True) -> StreamingQuery:
    """Parse arriving extract lines; good rows to ``{sink}/main``, malformed ones to ``{sink}/rejects``.

    Each micro-batch writes its own ``batch_id=N`` partition in both outputs,
    so a replayed batch replaces what it wrote before.  ``header_line_no`` is
    the header line to skip (NULL: no header in the stream).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        body = batch if header_line_no is None else batch.filter(F.col("line_no") != F.lit(header_line_no))
        classified = X.classify_lines(body).persist()
        try:
            X.typed_rows(classified).write.mode("overwrite").parquet(f"{sink}/main/batch_id={batch_id}")
            X.quarantined(classified).write.mode("overwrite").parquet(f"{sink}/rejects/batch_id={batch_id}")
        finally:
            classified.unpersist()
    return _start(lines, checkpoint, available_now, batch_fn=write)


def read_ingest_output(spark: SparkSession, sink: str, which: str = "main") -> DataFrame:
    ddl = MAIN_DDL if which == "main" else REJECT_DDL
    return (spark.read.schema(parse_ddl(ddl + ", batch_id bigint"))
            .option("basePath", f"{sink}/{which}").parquet(f"{sink}/{which}").drop("batch_id"))


# ---------------------------------------------------------------- runnable jobs

def _run(query: StreamingQuery) -> None:
    query.awaitTermination()


def stream_silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the raw sales lines through the silver rules to a file sink; return the sink."""
    root = scratch_path(spark, "stream-silver-sales")
    _run(silver_sales_stream(raw_stream(spark, table_glob(source_dir, "crm_sales_details"),
                                        "crm_sales_details"), f"{root}/out", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/out")


def stream_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the raw sales lines into daily totals; return the final totals."""
    root = scratch_path(spark, "stream-daily-sales")
    _run(daily_sales_stream(raw_stream(spark, table_glob(source_dir, "crm_sales_details"),
                                       "crm_sales_details"), f"{root}/out", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/out")


def stream_quality_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the raw sales lines into per-check violation counts; return the final counts."""
    root = scratch_path(spark, "stream-quality")
    _run(quality_counts_stream(raw_stream(spark, table_glob(source_dir, "crm_sales_details"),
                                          "crm_sales_details"), f"{root}/out", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/out")


def stream_fact_enrichment(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Stream the raw sales lines into fact rows against dimensions built from the other tables."""
    root = scratch_path(spark, "stream-facts")
    star = G.star_from_raw(spark, source_dir, as_of)
    _run(fact_enrichment_stream(raw_stream(spark, table_glob(source_dir, "crm_sales_details"),
                                           "crm_sales_details"), star, f"{root}/out", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/out")


def stream_extract_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the sales extract lines into parsed rows and quarantined lines; return the parsed rows."""
    root = scratch_path(spark, "stream-extract")
    source = table_glob(source_dir, "crm_sales_extract")
    header = spark.read.parquet(source).agg(F.min("line_no")).first()[0]
    _run(extract_ingest_stream(raw_stream(spark, source, "crm_sales_extract"), f"{root}/out",
                               f"{root}/checkpoint", header))
    return read_ingest_output(spark, f"{root}/out", "main")
