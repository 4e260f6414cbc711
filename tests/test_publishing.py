"""Publishing an extract to two tables at once, declared columns and the data dictionary."""

import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, rows_of
from strata.plans import gold as G
from strata.plans import jobs, publishing
from strata.plans import pipeline as L
from strata.plans import sql as Q
from strata.session import now, today
from strata.sources import extract as X
from strata.sources.schemas import SILVER_DDL
from strata.sources.tables import read_raw, read_raw_tables
from strata.sources.warehouse import SchemaMismatch, Warehouse


def scratch(spark, prefix):
    return Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), prefix=prefix)


def counts(wh):
    return wh.table("silver", "crm_sales_details").count(), wh.table("gold", "fact_sales").count()


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_published_extract_matches_sql(spark, request, which):
    source = request.getfixturevalue(which)
    assert_same_rows(jobs.publish_sales_extract(spark, source), Q.PUBLISH_SALES_EXTRACT, source)


def test_a_stop_at_any_point_leaves_both_tables_alike(spark, odd_dir, monkeypatch):
    wh = scratch(spark, "t_publish_")
    L.load_silver(wh, today(), now(), bronze=read_raw_tables(spark, odd_dir))
    L.build_gold(wh)
    extract = read_raw(spark, odd_dir, "crm_sales_extract")
    before = counts(wh)

    def stop(*args):
        raise RuntimeError("stopped on purpose")

    # once silver's partition is written, and once both are
    for owner, name in ((G, "fact_sales"), (publishing, "_publish")):
        with monkeypatch.context() as patched:
            patched.setattr(owner, name, stop)
            with pytest.raises(RuntimeError, match="on purpose"):
                publishing.publish_sales_extract(wh, extract, "x1", now())
        assert counts(wh) == before
    first = rows_of(publishing.publish_sales_extract(wh, extract, "x1", now()))[1]
    after = counts(wh)
    assert after[0] == before[0] + X.parse_sales_extract(extract).count() and after[1] > before[1]
    # again, and the same lines under another name
    assert rows_of(publishing.publish_sales_extract(wh, extract, "x1", now()))[1] == first
    assert publishing.publish_sales_extract(wh, extract, "x2", now()).count() == 0
    assert counts(wh) == after
    rebuilt = G.fact_sales(wh.table("silver", "crm_sales_details"), wh.table("gold", "dim_products"), wh.table("gold", "dim_customers"))
    assert rows_of(rebuilt)[1] == rows_of(wh.table("gold", "fact_sales"))[1]
    assert wh.table("silver", "crm_sales_extract_rejects").filter("extract = 'x1'").count() == X.quarantine_sales_extract(extract).count()
    # a later refresh starts anew
    L.load_silver(wh, today(), now(), bronze=read_raw_tables(spark, odd_dir))
    L.build_gold(wh)
    assert counts(wh) == before
    assert rows_of(publishing.publish_sales_extract(wh, extract, "x1", now()))[1] == first


def test_writes_must_match_the_declaration(spark):
    wh = scratch(spark, "t_declared_")
    ddl = SILVER_DDL["erp_loc_a101"]
    wh.declare_tables("silver", {"erp_loc_a101": ddl})
    good = spark.createDataFrame([("A", "Chile", None)], ddl)
    wh.full_refresh(good, "silver", "erp_loc_a101")
    wrong = [good.drop("cntry"), good.select("cntry", "cid", "dwh_create_date"), good.withColumn("cntry", F.lit(1)),
             good.withColumnRenamed("cid", "id"), good.withColumn("more", F.lit(1))]
    for df in wrong:
        with pytest.raises(SchemaMismatch):
            wh.full_refresh(df, "silver", "erp_loc_a101")
    assert [r.cid for r in wh.table("silver", "erp_loc_a101").collect()] == ["A"]
    wh.declare_tables("silver", {"erp_loc_a101": ddl})
    assert wh.table("silver", "erp_loc_a101").count() == 1


def test_replaced_folders_go_after_the_grace_period(spark):
    wh = scratch(spark, "t_replaced_")
    for rows in (3, 4, 5):
        wh.full_refresh(spark.range(rows), "gold", "numbers")
    assert wh.remove_replaced(grace_seconds=60) == 0
    assert wh.remove_replaced(grace_seconds=0) == 2 and wh.remove_replaced(grace_seconds=0) == 0
    assert wh.table("gold", "numbers").count() == 5


def test_data_dictionary(spark, odd_dir):
    wh = scratch(spark, "t_dictionary_")
    rows = {(r.layer, r.table_name, r.column_name): (r.position, r.data_type, r.null_count)
            for r in jobs.data_dictionary(spark, odd_dir, warehouse=wh).collect()}
    assert len({key[:2] for key in rows}) == 15
    raw = read_raw(spark, odd_dir, "crm_prd_info")
    assert rows["bronze", "crm_prd_info", "prd_start_dt"] == (6, "timestamp_ntz", raw.filter("prd_start_dt is null").count())
    assert rows["gold", "fact_sales", "product_key"] == (2, "bigint", wh.table("gold", "fact_sales").filter("product_key is null").count())
    assert rows["silver", "crm_sales_details", "sls_order_dt"][:2] == (4, "date")
