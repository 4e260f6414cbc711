"""Layer loads and the exactly-once extract append."""

import tempfile

from pyspark.sql import functions as F

from helpers import rows_of
from strata.plans import jobs
from strata.plans import pipeline as L
from strata.sources import extract as X
from strata.sources.tables import read_raw, read_raw_tables
from strata.sources.warehouse import Warehouse
from strata.session import now, today


def _wh(spark, prefix):
    return Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), prefix=prefix)


def test_load_silver_counts_and_rerun(spark, odd_dir):
    wh = _wh(spark, "t_ls_")
    raw = read_raw_tables(spark, odd_dir)
    first = {r.table_name: r.row_count for r in L.load_silver(wh, today(), now(), bronze=raw).collect()}
    second = {r.table_name: r.row_count for r in L.load_silver(wh, today(), now(), bronze=raw).collect()}
    assert first == second
    for table, df in raw.items():
        expected = (df.filter("cst_id is not null").select("cst_id").distinct().count()
                    if table == "crm_cust_info" else df.count())
        assert first[table] == expected == wh.table("silver", table).count()
    stamps = wh.table("silver", "crm_sales_details").select("dwh_create_date").distinct().count()
    assert stamps == 1


def test_build_gold_keys_agree_with_published_dimensions(spark, odd_dir):
    wh = _wh(spark, "t_bg_")
    L.load_silver(wh, today(), now(), bronze=read_raw_tables(spark, odd_dir))
    counts = {r.table_name: r.row_count for r in L.build_gold(wh).collect()}
    fact, dims = wh.table("gold", "fact_sales"), wh.table("gold", "dim_products")
    assert counts["fact_sales"] == fact.count()
    keys = [r.product_key for r in dims.select("product_key").collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))
    orphan = fact.filter("product_key is not null").join(dims, "product_key", "left_anti")
    assert orphan.count() == 0
    assert spark.sql(f"SELECT count(*) AS n FROM {wh.name('gold', 'dim_customers')}").first().n == \
        counts["dim_customers"]


def test_append_extract_exactly_once(spark, odd_dir):
    wh = _wh(spark, "t_app_")
    ts = now()
    raw_sales = read_raw(spark, odd_dir, "crm_sales_details")
    extract = read_raw(spark, odd_dir, "crm_sales_extract")
    L.seed_silver_sales(wh, raw_sales, ts)
    header = extract.agg(F.min("line_no")).first()[0]
    # a stop after part of the extract: the first half loads under its own batch name
    half = extract.filter(F.col("line_no") < F.lit(header + 2000))
    L.append_sales_extract(wh, half, ts, batch_id="partial", header_line_no=header)
    full = L.append_sales_extract(wh, extract, ts)
    again = L.append_sales_extract(wh, extract, ts)
    parsed = X.parse_sales_extract(extract)
    assert full.count() == again.count() == raw_sales.count() + parsed.count()
    loaded = again.filter("line_no is not null")
    assert loaded.select("line_no").distinct().count() == loaded.count() == parsed.count()
    assert rows_of(again)[1] == rows_of(full)[1]


def test_append_job_returns_whole_table(spark, small_dir):
    out = jobs.append_sales_extract(spark, small_dir)
    raw = read_raw(spark, small_dir, "crm_sales_details").count()
    parsed = jobs.parse_sales_extract(spark, small_dir).count()
    assert out.count() == raw + parsed
    assert out.columns[0] == "line_no" and out.columns[-1] == "dwh_create_date"


def test_csv_load_keeps_text_as_sent(spark, tmp_path):
    import datetime as dt
    folder = tmp_path / "erp_loc_a101.csv"
    folder.mkdir()
    # made-up extract: CRLF line ends, no final newline, quotes, a tab, padding and empty fields
    (folder / "part.csv").write_bytes(b'cid,cntry\r\n"AW-1", Germany \r\nAW-2,\r\nAW-3,\tUS\r\n,USA')
    staged = L.csv_load(spark, str(folder), "cid string, cntry string").collect()
    rows = sorted(((r.cid, r.cntry) for r in staged), key=lambda t: (t[0] is None, t[0] or ""))
    assert rows == [('"AW-1"', " Germany "), ("AW-2", None), ("AW-3", "\tUS"), (None, "USA")]
    assert all(r._corrupt_record is None for r in staged)
    prd = tmp_path / "crm_prd_info.csv"
    prd.mkdir()
    (prd / "part.csv").write_text(
        "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt\n"
        "1,AB-CD-X,Name,12,R ,2011-07-01 00:00:00,\n"
        "2,AB-CD-Y,Name,twelve,R,2011-07-01 00:00:00,2011-06-30 00:00:00\n")
    parsed = {r.prd_id: r for r in L.csv_load(spark, str(prd), read_raw_ddl("crm_prd_info")).collect()}
    assert parsed[1].prd_start_dt == dt.datetime(2011, 7, 1) and parsed[1].prd_end_dt is None
    assert parsed[1].prd_line == "R " and parsed[1]._corrupt_record is None
    assert parsed[2]._corrupt_record is not None


def read_raw_ddl(table):
    from strata.sources.schemas import RAW_DDL
    return RAW_DDL[table]
