"""Loads lose no lines and no tables: commas in names, failed writes, several extracts, several failing tables."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.plans import pipeline as L
from strata.plans.quality import check_sales_measures
from strata.plans.silver import silver_sales
from strata.sources.schemas import RAW_DDL
from strata.sources.warehouse import Warehouse

LOAD_TS = dt.datetime(2025, 1, 1)


def scratch(spark, prefix):
    return Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), prefix=prefix)


def products_file(lines):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/part-1.csv", "w") as file:
        file.write("prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt\n" + "\n".join(lines) + "\n")
    return folder


def test_names_with_commas_load_and_bad_lines_count(spark):
    # made-up product lines; eleven of them have a cost that is no number
    good = [f"{i},AB-CD-{i},Tent, {i} persons, green,5,R ,2020-01-01 00:00:00," for i in range(12)]
    bad = [f"{i},AB-CD-{i},Tent, small,cheap,R ,2020-01-01 00:00:00," for i in range(11)]
    wh = scratch(spark, "t_comma_")
    assert L.load_bronze_table(wh, products_file([*good, *bad[:10]]), "crm_prd_info") == (12, 10)
    row = wh.table("bronze", "crm_prd_info").where("prd_id = 3").first()
    assert (row.prd_nm, row.prd_cost, row.prd_line, row.prd_end_dt) == ("Tent, 3 persons, green", 5, "R ", None)
    with pytest.raises(L.LoadError):
        L.load_bronze_table(wh, products_file([*good, *bad]), "crm_prd_info")


def test_loaded_rows_are_written_once(spark):
    # made-up location lines, one of them with a field too many
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/part-1.csv", "w") as file:
        file.write("cid,cntry\nAW-1,Chile\nAW-2,Peru,extra\nAW-3,\n")
    wh = scratch(spark, "t_once_")
    assert L.load_bronze_table(wh, folder, "erp_loc_a101") == (2, 1)
    assert [r.line for r in wh.table("bronze", "erp_loc_a101_rejects").collect()] == ["AW-2,Peru,extra"]
    written = sorted(name.rsplit("-", 1)[0] for name in os.listdir(f"{wh.root}/bronze"))
    assert os.listdir(wh.root) == ["bronze"] and written == ["erp_loc_a101", "erp_loc_a101_rejects"]


def test_tables_take_less_space_than_plain_parquet(spark):
    rows = spark.range(100_000).selectExpr("concat('SO', id) as order_number", "id % 977 as customer_id")
    plain = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/plain"
    rows.write.parquet(plain, compression="snappy")
    wh = scratch(spark, "t_space_")
    stored = wh.full_refresh(rows, "gold", "numbers")
    assert stored.exceptAll(rows).isEmpty() and stored.count() == 100_000

    def size(folder):
        return sum(os.path.getsize(f"{folder}/{name}") for name in os.listdir(folder) if name.startswith("part-"))
    assert size(wh.folder("gold", "numbers").removeprefix("file:")) < 0.8 * size(plain)


def test_failed_write_keeps_the_old_rows(spark):
    wh = scratch(spark, "t_keep_")
    wh.full_refresh(spark.range(3), "gold", "numbers")
    with pytest.raises(Exception, match="stopped on purpose"):
        wh.full_refresh(spark.range(5).where(F.raise_error(F.lit("stopped on purpose")).isNull()), "gold", "numbers")
    assert wh.table("gold", "numbers").count() == 3
    assert wh.full_refresh(spark.range(5), "gold", "numbers").count() == 5
    assert wh.full_refresh(spark.range(5).selectExpr("cast(id as string) id"), "gold", "numbers").dtypes == [("id", "string")]


def test_two_extracts_with_the_same_line_numbers(spark):
    # made-up extract lines
    def extract(order, n):
        lines = ["sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"]
        lines += [f"{order}{i},P1,7,20240101,20240102,20240103,10,2,5" for i in range(n)]
        return spark.createDataFrame(list(enumerate(lines, 1)), "line_no bigint, line string")

    wh = scratch(spark, "t_extracts_")
    for order, n in (("A", 3), ("B", 3), ("C", 5), ("A", 3)):
        L.append_sales_extract(wh, extract(order, n), LOAD_TS)
    orders = [r.sls_ord_num for r in wh.table("silver", "crm_sales_details").collect()]
    assert sorted(orders) == ["A0", "A1", "A2", "B0", "B1", "B2", "C0", "C1", "C2", "C3", "C4"]


def test_layer_with_two_failing_tables_is_audited_once(spark):
    wh = scratch(spark, "t_audit_")
    audit = L.RunAudit(wh, "run")
    with pytest.raises(ValueError), audit.layer("silver"):
        for table in ("a", "b"):
            try:
                with audit.step("silver", table):
                    raise ValueError(table)
            except ValueError as error:
                failure = error
        raise failure
    rows = L.load_audit_rows(wh, "run").collect()
    assert sorted((r.table_name or "", r.status) for r in rows) == [("", "failed"), ("a", "failed"), ("b", "failed")]


def test_measures_beyond_int_are_listed(spark):
    sales = spark.createDataFrame([(1, 100_000, 100_000)], "sls_sales int, sls_quantity int, sls_price int")
    assert check_sales_measures(sales).count() == 1


def test_one_absurd_line_does_not_stop_a_load(spark):
    # made-up line whose amount exceeds the column
    sales = spark.createDataFrame([("O", "P", 1, 20240101, 20240101, 20240101, None, 100_000, 100_000),
                                   ("O", "P", 1, 20240101, 20240101, 20240101, -2**31, -1, None)], RAW_DDL["crm_sales_details"])
    rows = silver_sales(sales, LOAD_TS).select("sls_sales", "sls_price").collect()
    assert [tuple(r) for r in rows] == [(None, 100_000), (None, None)]
