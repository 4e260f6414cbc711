"""Erasing inactive customers: who is inactive, all layers, reruns and stops."""

import datetime as dt
import os
import tempfile
import threading

import pytest

from helpers import data_dir, rows_of
from strata.plans import erasure, jobs
from strata.plans import gold as G
from strata.plans import silver as S
from strata.sources.schemas import RAW_DDL
from strata.sources.tables import read_raw_tables
from strata.sources.warehouse import Warehouse

DAY = dt.date(2024, 6, 1)


def all_rows(wh):
    tables = [("bronze", t) for t in S.SILVER_BUILDERS] + [("silver", t) for t in S.SILVER_BUILDERS]
    return {at: rows_of(wh.table(*at))[1] for at in tables + [("gold", t) for t in ("dim_customers", "dim_products", "fact_sales")]}


def test_all_layers_equal_a_rebuild_and_reruns_change_nothing(spark, monkeypatch):
    source, root = data_dir("odd"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wh = Warehouse(spark, root, prefix="t_erase_")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped on purpose")

    # the first run stops when bronze and silver are done
    with monkeypatch.context() as patched:
        patched.setattr(erasure.G, "dim_customers", stop)
        patched.setattr(jobs.L, "build_gold", lambda wh: None)
        with pytest.raises(RuntimeError, match="on purpose"):
            jobs.erase_inactive_customers(spark, source, DAY, 400, warehouse=wh)
    jobs.L.build_gold(wh, silver=S.build_silver(read_raw_tables(spark, source), DAY, dt.datetime(2024, 1, 1)))
    fact = rows_of(wh.table("gold", "fact_sales"))[1]
    out = erasure.erase_inactive_customers(wh, DAY, 400)
    result, first = rows_of(out)[1], all_rows(wh)

    raw = {t: [r.asDict() for r in df.collect()] for t, df in read_raw_tables(spark, source).items()}
    since = DAY - dt.timedelta(days=400)
    sold = {r.sls_cust_id for r in wh.table("silver", "crm_sales_details").collect() if r.sls_order_dt and r.sls_order_dt > since}
    created = {r["cst_id"] for r in raw["crm_cust_info"] if r["cst_create_date"] and r["cst_create_date"] > since}
    inactive = {r["cst_id"] for r in raw["crm_cust_info"]} - sold - created - {None}
    keys = {r["cst_key"].rstrip(" ").upper() for r in raw["crm_cust_info"] if r["cst_id"] in inactive and r["cst_key"]}
    assert inactive and {r.customer_id for r in out.collect() if r.erased} == inactive

    def silver_key(table, cid):
        cid = cid or ""
        cid = cid.replace("-", "") if table == "erp_loc_a101" else cid[3:] if cid[:3].upper() == "NAS" else cid
        return cid.rstrip(" ").upper()

    for table, columns in erasure.PERSONAL.items():
        for row in raw[table]:
            gone = row["cst_id"] in inactive if table == "crm_cust_info" else silver_key(table, row["cid"]) in keys
            row.update(dict.fromkeys(columns) if gone else {})
    for table, rows in raw.items():
        bronze = wh.table("bronze", table)
        assert first["bronze", table] == rows_of(spark.createDataFrame(rows, bronze.schema))[1]
    rebuilt = S.build_silver({t: wh.table("bronze", t) for t in raw}, DAY, dt.datetime(2024, 1, 1))
    for table, df in rebuilt.items():
        assert rows_of(df, drop=["dwh_create_date"]) == rows_of(wh.table("silver", table), drop=["dwh_create_date"])
    star = G.build_star(rebuilt)
    assert rows_of(star.dim_customers)[1] == first["gold", "dim_customers"]
    assert rows_of(star.fact_sales)[1] == first["gold", "fact_sales"] == fact

    assert rows_of(erasure.erase_inactive_customers(wh, DAY, 400))[1] == result and all_rows(wh) == first
    # one folder is left of each table that was replaced
    for layer in ("bronze", "silver"):
        folders = os.listdir(f"{root}/{layer}")
        assert all(sum(f.startswith(f"{table}-") and len(os.listdir(f"{root}/{layer}/{f}")) > 0 for f in folders) == 1 for table in erasure.PERSONAL)


def test_boundary_and_missing_dates(spark):
    day = dt.date(2020, 1, 1)
    customers = spark.createDataFrame([(1, day), (2, day + dt.timedelta(1)), (3, None), (4, None), (None, None), (5, day), (5, None)],
                                      "cst_id bigint, cst_create_date date")
    sales = spark.createDataFrame([(4, day + dt.timedelta(1)), (5, day), (3, None), (None, day)], "sls_cust_id bigint, sls_order_dt date")
    out = erasure.inactive_customers(customers, sales, day + dt.timedelta(30), 30)
    assert sorted(r.cst_id for r in out.collect()) == [1, 3, 5]


def test_tables_are_erased_side_by_side(spark, monkeypatch):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), prefix="t_side_")
    # a made-up customer, long inactive
    rows = {"crm_cust_info": [(1, "A", "Ann", "Lee", "M", "F", dt.date(2015, 1, 1))],
            "erp_cust_az12": [("A", dt.date(1980, 1, 1), "F")], "erp_loc_a101": [("A", "DE")]}
    for table, ddl in RAW_DDL.items():
        wh.full_refresh(spark.createDataFrame(rows.get(table, []), ddl), "bronze", table)
    jobs.L.load_silver(wh, DAY, dt.datetime(2024, 6, 1))
    together, cleared = threading.Barrier(len(erasure.PERSONAL)), erasure._cleared

    def when_all_have_begun(*args):
        together.wait(timeout=60)
        return cleared(*args)

    monkeypatch.setattr(erasure, "_cleared", when_all_have_begun)
    out = erasure.erase_inactive_customers(wh, DAY, 400).collect()
    assert [(r.customer_id, r.first_name, r.birth_date, r.country, r.erased) for r in out] == [(1, None, None, "n/a", True)]
