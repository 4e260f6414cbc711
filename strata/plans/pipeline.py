"""Load pipelines: files to bronze, bronze to silver, silver to gold, and the whole refresh.

* :func:`load_bronze` reads one comma-separated extract per raw table by
  field position (header skipped, no quoting, empty field = NULL), sets
  aside lines that fail type conversion and fails a file with more than
  ``max_errors`` of them before its bronze table is replaced.  Tables loaded before it keep their new rows.
* :func:`load_silver` and :func:`build_gold` replace every table of their
  layer; row counts come from ``DataFrame.observe`` on the write itself.
* :func:`refresh_warehouse` runs the three layers in order and appends one
  audit row per table and per layer; a failed step is audited, raised, and
  stops the run.  Every step replaces whole tables, so a rerun after a
  failure or a stop leaves the same tables as one clean run.
* :func:`append_sales_extract` appends a parsed sales extract to silver
  sales exactly once per extract line: the extract's rows go to their own
  partition, which a rerun overwrites, and lines already loaded under
  another partition are left out.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid
from contextlib import contextmanager
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.plans import gold as G
from strata.plans import silver as S
from strata.sources import extract as X
from strata.sources.schemas import GOLD_DDL, RAW_DDL, RAW_TABLES, SILVER_DDL, parse_ddl
from strata.session import run_concurrently
from strata.sources.warehouse import Warehouse

CORRUPT = "_corrupt_record"
DEFAULT_MAX_ERRORS = 10

AUDIT_DDL = ("run_id string, layer string, table_name string, rows_written bigint, status string, "
             "error_message string, started_at timestamp_ntz, ended_at timestamp_ntz, "
             "duration_seconds double")


class LoadError(RuntimeError):
    """A load step failed; the message names the table."""


def write_counted(wh: Warehouse, df: DataFrame, layer: str, table: str) -> int:
    """Replace a table with ``df`` and return the number of rows written (counted during the write)."""
    obs = Observation(f"rows_{layer}_{table}_{uuid.uuid4().hex[:8]}")
    wh.full_refresh(df.observe(obs, F.count(F.lit(1)).alias("rows")), layer, table)
    return int(obs.get["rows"])


# ---------------------------------------------------------------- bronze

CSV_OPTIONS = {
    "quote": "", "escape": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": "", "dateFormat": "yyyy-MM-dd", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
}
# Columns of free text, which may hold commas; the files quote nothing.
FREE_TEXT = {"crm_prd_info": "prd_nm"}


def csv_load(spark: SparkSession, path: str, ddl: str, free_text: str | None = None) -> DataFrame:
    """Read a comma-separated file by position into declared types, keeping malformed lines.

    The header line is skipped; quotes are ordinary characters; padding and
    tabs are kept; an empty field is NULL.  Lines that fail conversion (or
    have the wrong number of fields) keep their text in ``_corrupt_record``.
    If a line has too many fields, the surplus commas belong to the column
    ``free_text``: fields before and after it are taken from both ends.
    """
    schema = parse_ddl(ddl + f", {CORRUPT} string")
    lines = (spark.read.schema(schema).option("header", True).option("enforceSchema", True)
             .options(sep=",", **CSV_OPTIONS).csv(path).withColumn("__file", F.input_file_name()))
    if free_text is None:
        return lines
    columns = [f.name for f in parse_ddl(ddl).fields]
    before, after = columns.index(free_text), len(columns) - columns.index(free_text) - 1
    fields = F.split(CORRUPT, ",", -1)
    surplus = F.size(fields) - len(columns)
    joined = F.concat_ws("\x01", F.slice(fields, 1, before),
                         F.concat_ws(",", F.slice(fields, F.lit(before + 1), F.greatest(surplus, F.lit(0)) + 1)),
                         F.slice(fields, F.greatest(F.size(fields) - after + 1, F.lit(1)), F.lit(after)))
    repaired = F.from_csv(joined, ddl + f", {CORRUPT} string", {"sep": "\x01", **CSV_OPTIONS})
    return (lines.withColumn("__repaired", F.when(F.col(CORRUPT).isNotNull() & (surplus > 0), repaired))
            .select(*[F.when(F.col("__repaired").isNotNull() & F.col(f"__repaired.{CORRUPT}").isNull(),
                             F.col(f"__repaired.{c}")).otherwise(F.col(c)).alias(c) for c in [*columns, CORRUPT]],
                    "__file"))


def check_rejects(rejected: int, max_errors: int = DEFAULT_MAX_ERRORS, label: str = "") -> None:
    """Fail when more than ``max_errors`` lines of an extract were rejected."""
    if rejected > max_errors:
        raise LoadError(f"{label}: {rejected} lines failed conversion (limit {max_errors})")


def load_bronze_table(wh: Warehouse, path: str, table: str,
                      max_errors: int = DEFAULT_MAX_ERRORS) -> tuple[int, int]:
    """Load one extract file into ``bronze.{table}``; returns (rows loaded, rows rejected).

    The rows are written once: their lines are counted on the way, and the
    table takes the new rows only if few enough were rejected.  The file is
    read again only when there are rejected lines to keep.
    """
    lines = csv_load(wh.spark, path, RAW_DDL[table], FREE_TEXT.get(table))
    columns = [f.name for f in parse_ddl(RAW_DDL[table]).fields]
    seen = Observation(f"lines_{table}_{uuid.uuid4().hex[:8]}")
    good = (lines.observe(seen, F.count(F.lit(1)).alias("lines"), F.count(CORRUPT).alias("rejected"))
            .filter(F.col(CORRUPT).isNull()).select(*columns))
    wh.full_refresh(good, "bronze", table, accept=lambda: check_rejects(seen.get["rejected"], max_errors, table))
    rejected = int(seen.get["rejected"])
    # whole lines are stored, because a file can't be read for its rejected text alone
    bad = lines.filter(F.col(CORRUPT).isNotNull()).checkpoint(eager=True) if rejected else lines.limit(0)
    wh.full_refresh(bad.select(F.col("__file").alias("file"), F.col(CORRUPT).alias("line")), "bronze", f"{table}_rejects")
    return int(seen.get["lines"]) - rejected, rejected


def extract_file(csv_dir: str, table: str) -> str:
    return f"{csv_dir.rstrip('/')}/{table}.csv"


def load_bronze(wh: Warehouse, csv_dir: str, max_errors: int = DEFAULT_MAX_ERRORS,
                audit: "RunAudit | None" = None) -> DataFrame:
    """Refresh all six bronze tables from ``{csv_dir}/{table}.csv``.

    Returns (table_name, rows_loaded, rows_rejected), one row per table.
    """
    wh.declare_tables("bronze", {table: RAW_DDL[table] for table in RAW_TABLES})
    results = []
    for table in RAW_TABLES:
        step = audit.step("bronze", table) if audit else _NoAudit()
        with step as record:
            loaded, rejected = load_bronze_table(wh, extract_file(csv_dir, table), table, max_errors)
            record.rows = loaded
        results.append((table, loaded, rejected))
    return wh.spark.createDataFrame(results, "table_name string, rows_loaded bigint, rows_rejected bigint")


# ---------------------------------------------------------------- silver and gold

def read_layer(wh: Warehouse, layer: str, tables=RAW_TABLES) -> dict[str, DataFrame]:
    return {t: wh.table(layer, t) for t in tables}


def load_silver(wh: Warehouse, as_of: _dt.date, load_ts: _dt.datetime,
                bronze: Mapping[str, DataFrame] | None = None,
                audit: "RunAudit | None" = None) -> DataFrame:
    """Refresh the six silver tables from bronze (the warehouse's, or the given frames).

    Returns (table_name, row_count).  A failing table raises; tables already
    refilled keep their new rows.
    """
    bronze = bronze or read_layer(wh, "bronze")
    silver = S.build_silver(dict(bronze), as_of, load_ts)
    wh.declare_tables("silver", SILVER_DDL)

    def refill(table: str) -> int:
        with (audit.step("silver", table) if audit else _NoAudit()) as record:
            record.rows = write_counted(wh, silver[table], "silver", table)
        return record.rows

    # the six tables are independent: their writes run side by side
    counts = run_concurrently({t: (lambda t=t: refill(t)) for t in RAW_TABLES})
    results = [(t, counts[t]) for t in RAW_TABLES]
    return wh.spark.createDataFrame(results, "table_name string, row_count bigint")


def build_gold(wh: Warehouse, silver: Mapping[str, DataFrame] | None = None,
               audit: "RunAudit | None" = None) -> DataFrame:
    """Publish dim_customers, dim_products and fact_sales in the gold layer.

    The fact looks up the surrogate keys in the *published* dimensions, so its
    keys always agree with what readers see.  Returns (table_name, row_count).
    """
    silver = silver or read_layer(wh, "silver")
    wh.declare_tables("gold", GOLD_DDL)

    def publish(table: str, build) -> int:
        with (audit.step("gold", table) if audit else _NoAudit()) as record:
            record.rows = write_counted(wh, build(), "gold", table)
        return record.rows

    # the two dimensions are independent: they are numbered and written side by side
    dims = run_concurrently({
        "dim_customers": lambda: publish("dim_customers", lambda: G.dim_customers(
            silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])),
        "dim_products": lambda: publish("dim_products", lambda: G.dim_products(
            silver["crm_prd_info"], silver["erp_px_cat_g1v2"])),
    })
    results = [("dim_customers", dims["dim_customers"]), ("dim_products", dims["dim_products"])]
    with (audit.step("gold", "fact_sales") if audit else _NoAudit()) as record:
        fact = G.fact_sales(silver["crm_sales_details"], wh.table("gold", "dim_products"),
                            wh.table("gold", "dim_customers"),
                            product_rows=results[1][1], customer_rows=results[0][1])
        record.rows = write_counted(wh, fact, "gold", "fact_sales")
    results.append(("fact_sales", record.rows))
    return wh.spark.createDataFrame(results, "table_name string, row_count bigint")


# ---------------------------------------------------------------- audit

class _Record:
    rows: int | None = None


class _NoAudit:
    def __enter__(self):
        return _Record()

    def __exit__(self, *exc):
        return False


class RunAudit:
    """Collects per-table and per-layer timings, row counts and errors of one run.

    Rows are appended to ``audit.load_audit`` as each layer finishes (or fails),
    so the audit of earlier runs is kept and a failed run still leaves its trace.
    """

    def __init__(self, wh: Warehouse, run_id: str):
        self.wh, self.run_id = wh, run_id
        self.rows: list[tuple] = []
        self._layer_start: dict[str, _dt.datetime] = {}

    def step(self, layer: str, table: str):
        audit = self

        class _Step:
            def __enter__(self):
                self.record = _Record()
                self.start = _dt.datetime.now()
                self.t0 = time.perf_counter()
                audit._layer_start.setdefault(layer, self.start)
                return self.record

            def __exit__(self, exc_type, exc, tb):
                end = self.start + _dt.timedelta(seconds=time.perf_counter() - self.t0)
                status = "ok" if exc is None else "failed"
                audit.rows.append((audit.run_id, layer, table, self.record.rows, status,
                                   None if exc is None else f"{exc_type.__name__}: {exc}"[:4000],
                                   self.start, end, (end - self.start).total_seconds()))
                return False

        return _Step()

    @contextmanager
    def layer(self, layer: str):
        """Write the layer's rows once all its tables have ended, well or not."""
        self._layer_start[layer] = _dt.datetime.now()
        try:
            yield
        finally:
            self.close_layer(layer)

    def close_layer(self, layer: str) -> None:
        """Add the layer row (summing its tables) and append this layer's rows to the audit table."""
        mine = [r for r in self.rows if r[1] == layer and r[2] is not None]
        failed = [r for r in mine if r[4] == "failed"]
        start = self._layer_start.get(layer, _dt.datetime.now())
        end = max([r[7] for r in mine], default=start)
        layer_row = (self.run_id, layer, None, sum(r[3] or 0 for r in mine),
                     "failed" if failed else "ok", failed[0][5] if failed else None,
                     start, end, (end - start).total_seconds())
        batch = mine + [layer_row]
        df = self.wh.spark.createDataFrame(batch, AUDIT_DDL)
        self.wh.append(df, "audit", "load_audit")

    def table(self) -> DataFrame:
        return self.wh.table("audit", "load_audit")


def refresh_warehouse(wh: Warehouse, csv_dir: str, as_of: _dt.date, load_ts: _dt.datetime,
                      run_id: str | None = None, max_errors: int = DEFAULT_MAX_ERRORS) -> DataFrame:
    """Files to bronze, bronze to silver, silver to gold; audited; raises on the first failure.

    Returns (layer, table_name, row_count) for the 15 tables written.
    """
    audit = RunAudit(wh, run_id or uuid.uuid4().hex)
    with audit.layer("bronze"):
        bronze = load_bronze(wh, csv_dir, max_errors, audit)
    with audit.layer("silver"):
        silver = load_silver(wh, as_of, load_ts, audit=audit)
    with audit.layer("gold"):
        gold = build_gold(wh, audit=audit)
    return (bronze.select(F.lit("bronze").alias("layer"), "table_name", F.col("rows_loaded").alias("row_count"))
            .unionByName(silver.select(F.lit("silver").alias("layer"), "table_name", "row_count"))
            .unionByName(gold.select(F.lit("gold").alias("layer"), "table_name", "row_count")))


def load_audit_rows(wh: Warehouse, run_id: str) -> DataFrame:
    """The audit rows of one run."""
    return wh.table("audit", "load_audit").filter(F.col("run_id") == F.lit(run_id))


# ---------------------------------------------------------------- incremental extract

SILVER_SALES_WITH_LINES = (
    "line_no bigint, sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
    "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, "
    "dwh_create_date timestamp_ntz, line_hash bigint, load_batch string")
SALES_TABLE = "crm_sales_details"


def create_sales_table(wh: Warehouse) -> None:
    """Silver sales with extract line numbers, partitioned by the batch that loaded each row."""
    wh.create_layers(["silver"])
    wh.spark.sql(f"CREATE TABLE IF NOT EXISTS {wh.name('silver', SALES_TABLE)} "
                 f"({SILVER_SALES_WITH_LINES}) USING parquet PARTITIONED BY (load_batch)")


def _overwrite_batch(wh: Warehouse, df: DataFrame, table: str, ddl: str, batch: str) -> None:
    """Replace exactly one ``load_batch`` partition of a silver table with ``df``."""
    cols = [f.name for f in parse_ddl(ddl).fields if f.name != "load_batch"]
    view = f"__batch_{uuid.uuid4().hex}"
    df.select(*cols).createOrReplaceTempView(view)
    literal = batch.replace("\\", "\\\\").replace("'", "\\'")
    try:
        wh.spark.sql(f"INSERT OVERWRITE TABLE {wh.name('silver', table)} "
                     f"PARTITION (load_batch = '{literal}') SELECT {', '.join(cols)} FROM {view}")
    finally:
        wh.spark.catalog.dropTempView(view)


def seed_silver_sales(wh: Warehouse, raw_sales: DataFrame, load_ts: _dt.datetime) -> None:
    """The start state: silver sales from the raw lines, without line numbers (batch 'base')."""
    create_sales_table(wh)
    base = S.silver_sales(raw_sales, load_ts).select(
        F.lit(None).cast("bigint").alias("line_no"), "*", F.lit(None).cast("bigint").alias("line_hash"))
    _overwrite_batch(wh, base, SALES_TABLE, SILVER_SALES_WITH_LINES, "base")


def extract_batch_id(extract: DataFrame) -> str:
    """A name for an extract derived from all its lines, the same on every rerun."""
    line = F.xxhash64("line_no", "line")
    r = extract.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(line).alias("x"),
                    F.sum(F.pmod(line, F.lit(1 << 31))).alias("s")).first()
    return f"extract-{r['n']}-{(r['x'] or 0) & 0xFFFFFFFFFFFFFFFF:016x}-{r['s'] or 0}"


def append_sales_extract(wh: Warehouse, extract: DataFrame, load_ts: _dt.datetime,
                         batch_id: str | None = None, header_line_no: int | None = None) -> DataFrame:
    """Append the cleansed well-formed lines of an extract to silver sales, once per line.

    Malformed lines go to ``silver.crm_sales_extract_rejects`` (partition of the
    batch).  A loaded line is known by its number and its text, so another
    extract may use the same numbers.  Returns the whole silver sales table.
    """
    create_sales_table(wh)
    batch_id = batch_id or extract_batch_id(extract)
    classified = X.classify_lines(X.data_lines(extract, header_line_no))
    parsed = X.typed_rows(classified)
    target = wh.table("silver", SALES_TABLE)
    loaded = (target.filter(F.col("line_no").isNotNull() & (F.col("load_batch") != F.lit(batch_id)))
              .select("line_no", "line_hash").distinct())
    texts = extract.select("line_no", F.xxhash64("line").alias("line_hash"))
    fresh = parsed.join(texts, "line_no").join(loaded, ["line_no", "line_hash"], "left_anti")
    # Checkpointing cuts the lineage back to the target, which this batch overwrites.
    rows = fresh.select("line_no", *S.silver_sales_columns(), S.load_stamp(load_ts), "line_hash").checkpoint(eager=True)
    _overwrite_batch(wh, rows, SALES_TABLE, SILVER_SALES_WITH_LINES, batch_id)
    rejects_ddl = "line_no bigint, line string, reason string, field int, load_batch string"
    wh.spark.sql(f"CREATE TABLE IF NOT EXISTS {wh.name('silver', 'crm_sales_extract_rejects')} "
                 f"({rejects_ddl}) USING parquet PARTITIONED BY (load_batch)")
    _overwrite_batch(wh, X.quarantined(classified), "crm_sales_extract_rejects", rejects_ddl, batch_id)
    return wh.table("silver", SALES_TABLE).drop("load_batch", "line_hash")
