"""Streaming queries end where the batch rules end, across batches and restarts."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from helpers import rows_of
from strata.plans import gold as G
from strata.plans import silver as S
from strata.session import now
from strata.sources import extract as X
from strata.sources.tables import read_raw
from strata.streaming import sales as ST


def _split(df, parts):
    """Write ``df`` as ``parts`` files; return the folder and the file names."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df.repartition(parts).write.mode("overwrite").parquet(folder + "/all")
    files = sorted(f for f in os.listdir(folder + "/all") if f.endswith(".parquet"))
    return folder + "/all", files


def _feed(src, files, dest):
    os.makedirs(dest, exist_ok=True)
    for f in files:
        shutil.copy(os.path.join(src, f), os.path.join(dest, f))


def _paths():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return root + "/source", root + "/out", root + "/checkpoint"


def test_silver_stream_equals_batch_with_restart(spark, odd_dir):
    raw = read_raw(spark, odd_dir, "crm_sales_details")
    src, files = _split(raw, 4)
    source, out, ck = _paths()
    _feed(src, files[:2], source)
    ST.silver_sales_stream(ST.raw_stream(spark, source, "crm_sales_details", 1), out, ck).awaitTermination()
    _feed(src, files[2:], source)
    ST.silver_sales_stream(ST.raw_stream(spark, source, "crm_sales_details", 1), out, ck).awaitTermination()
    got = spark.read.parquet(out)
    batch = S.silver_sales(raw, now())
    assert rows_of(got, drop=("dwh_create_date",))[1] == rows_of(batch, drop=("dwh_create_date",))[1]


def test_daily_totals_include_late_rows(spark, odd_dir):
    raw = read_raw(spark, odd_dir, "crm_sales_details")
    src, files = _split(raw.orderBy("sls_order_dt"), 3)
    source, out, ck = _paths()
    _feed(src, files[:1], source)
    ST.daily_sales_stream(ST.raw_stream(spark, source, "crm_sales_details", 1), out, ck).awaitTermination()
    _feed(src, files[1:], source)
    ST.daily_sales_stream(ST.raw_stream(spark, source, "crm_sales_details", 1), out, ck).awaitTermination()
    expected = (S.silver_sales(raw, now()).groupBy(F.col("sls_order_dt").alias("order_date"))
                .agg(F.sum(F.col("sls_sales").cast("bigint")).alias("total_sales"),
                     F.count(F.lit(1)).alias("line_count")))
    assert rows_of(spark.read.parquet(out))[1] == rows_of(expected)[1]


def test_quality_counts(spark, odd_dir):
    raw = read_raw(spark, odd_dir, "crm_sales_details")
    src, files = _split(raw, 3)
    source, out, ck = _paths()
    _feed(src, files, source)
    ST.quality_counts_stream(ST.raw_stream(spark, source, "crm_sales_details", 1), out, ck).awaitTermination()
    got = {r.check_name: r.violations for r in spark.read.parquet(out).collect()}
    assert set(got) == set(ST.QUALITY_CHECKS)
    expected = {r.check_name: r["count"] for r in ST.quality_flags(raw).groupBy("check_name").count().collect()}
    assert got == {c: expected.get(c, 0) for c in ST.QUALITY_CHECKS}
    assert got["missing_keys"] == raw.filter("sls_ord_num is null or sls_prd_key is null "
                                             "or sls_cust_id is null").count()


def test_fact_enrichment_equals_batch_fact(spark, odd_dir):
    star = G.star_from_raw(spark, odd_dir)
    raw = read_raw(spark, odd_dir, "crm_sales_details")
    src, files = _split(raw, 3)
    source, out, ck = _paths()
    _feed(src, files, source)
    ST.fact_enrichment_stream(ST.raw_stream(spark, source, "crm_sales_details", 1), star, out, ck).awaitTermination()
    assert rows_of(spark.read.parquet(out))[1] == rows_of(star.fact_sales)[1]


def test_extract_ingest_restart_each_line_once(spark, odd_dir):
    lines = read_raw(spark, odd_dir, "crm_sales_extract")
    header = lines.agg(F.min("line_no")).first()[0]
    src, files = _split(lines.orderBy("line_no"), 4)
    source, out, ck = _paths()
    _feed(src, files[:1], source)
    ST.extract_ingest_stream(ST.raw_stream(spark, source, "crm_sales_extract", 1), out, ck, header).awaitTermination()
    _feed(src, files[1:], source)
    ST.extract_ingest_stream(ST.raw_stream(spark, source, "crm_sales_extract", 1), out, ck, header).awaitTermination()
    main = ST.read_ingest_output(spark, out, "main")
    rejects = ST.read_ingest_output(spark, out, "rejects")
    assert rows_of(main)[1] == rows_of(X.parse_sales_extract(lines))[1]
    assert rows_of(rejects)[1] == rows_of(X.quarantine_sales_extract(lines))[1]
    ids = main.select("line_no").union(rejects.select("line_no"))
    assert ids.count() == ids.distinct().count() == lines.count() - 1


def test_registered_stream_jobs_run_on_table_files(spark, small_dir):
    assert ST.stream_silver_sales(spark, small_dir).count() == read_raw(spark, small_dir, "crm_sales_details").count()
    assert ST.stream_extract_ingest(spark, small_dir).count() == \
        X.parse_sales_extract(read_raw(spark, small_dir, "crm_sales_extract")).count()


def test_registered_stream_jobs_equal_batch(spark, small_dir):
    raw = read_raw(spark, small_dir, "crm_sales_details")
    daily = ST.stream_daily_sales(spark, small_dir)
    expected = (S.silver_sales(raw, now()).groupBy(F.col("sls_order_dt").alias("order_date"))
                .agg(F.sum(F.col("sls_sales").cast("bigint")).alias("total_sales"),
                     F.count(F.lit(1)).alias("line_count")))
    assert rows_of(daily)[1] == rows_of(expected)[1]
    counts = {r.check_name: r.violations for r in ST.stream_quality_counts(spark, small_dir).collect()}
    flags = {r.check_name: r["count"] for r in ST.quality_flags(raw).groupBy("check_name").count().collect()}
    assert counts == {c: flags.get(c, 0) for c in ST.QUALITY_CHECKS}
    facts = ST.stream_fact_enrichment(spark, small_dir)
    assert rows_of(facts)[1] == rows_of(G.star_from_raw(spark, small_dir).fact_sales)[1]


def test_quality_counts_read_every_partition_of_the_state(spark, small_dir):
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        counts = {r.check_name: r.violations for r in ST.stream_quality_counts(spark, small_dir).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert set(counts) == set(ST.QUALITY_CHECKS) and max(counts.values()) > 0
