"""Data-quality checks agree with the DuckDB SQL and the report agrees with the checks."""

import datetime as dt
from dataclasses import replace

import pytest

from helpers import assert_same_rows
from strata.plans import gold, jobs, quality, silver
from strata.plans import sql as Q
from strata.sources.schemas import SILVER_DDL
from strata.sources.tables import read_raw_tables

CHECKS = [
    (jobs.check_customer_id_keys, Q.CHECK_CUSTOMER_ID_KEYS),
    (jobs.check_product_id_keys, Q.CHECK_PRODUCT_ID_KEYS),
    (jobs.check_untrimmed_text, Q.CHECK_UNTRIMMED_TEXT),
    (jobs.check_product_costs, Q.CHECK_PRODUCT_COSTS),
    (jobs.check_product_date_order, Q.CHECK_PRODUCT_DATE_ORDER),
    (jobs.check_sales_date_order, Q.CHECK_SALES_DATE_ORDER),
    (jobs.check_int_dates, Q.CHECK_INT_DATES),
    (jobs.check_birth_dates, Q.CHECK_BIRTH_DATES),
    (jobs.check_sales_measures, Q.CHECK_SALES_MEASURES),
    (jobs.check_key_separators, Q.CHECK_KEY_SEPARATORS),
    (jobs.duplicate_sales_lines, Q.DUPLICATE_SALES_LINES),
    (jobs.products_with_sales, Q.PRODUCTS_WITH_SALES),
    (jobs.orphan_references, Q.ORPHAN_REFERENCES),
    (jobs.audit_not_in_checks, Q.AUDIT_NOT_IN_CHECKS),
    (jobs.check_surrogate_keys, Q.CHECK_SURROGATE_KEYS),
    (jobs.check_dimension_fanout, Q.CHECK_DIMENSION_FANOUT),
    (jobs.check_fact_orphans, Q.CHECK_FACT_ORPHANS),
]


@pytest.mark.parametrize("job,sql", CHECKS, ids=[j.__name__ for j, _ in CHECKS])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_checks_match_sql(spark, request, which, job, sql):
    source = request.getfixturevalue(which)
    assert_same_rows(job(spark, source), sql, source)


def test_checks_find_planted_defects(spark, odd_dir):
    # the odd tables carry repeated ids, untrimmed text and orphans
    assert jobs.check_customer_id_keys(spark, odd_dir).count() > 0
    assert jobs.check_untrimmed_text(spark, odd_dir).count() > 0
    assert jobs.orphan_references(spark, odd_dir).count() > 0
    assert jobs.check_dimension_fanout(spark, odd_dir).count() > 0


def test_quality_report_counts(spark, odd_dir):
    report = {(r.suite, r.table_name, r.check_name): r for r in jobs.quality_report(spark, odd_dir).collect()}
    assert report[("bronze", "crm_cust_info", "check_customer_id_keys")].violations == \
        jobs.check_customer_id_keys(spark, odd_dir).count()
    assert report[("bronze", "crm_sales_details", "check_int_dates")].violations == \
        jobs.check_int_dates(spark, odd_dir).count()
    assert report[("silver", "crm_cust_info", "check_customer_id_keys")].violations == 0
    assert report[("silver", "erp_loc_a101", "check_key_separators")].passed
    assert report[("gold", "dim_customers", "check_surrogate_keys")].passed
    orphans = jobs.orphan_references(spark, odd_dir)
    assert report[("silver", "crm_sales_details", "orphan_references")].violations == \
        orphans.filter("relation in ('sales_product', 'sales_customer')").count()
    for suite in ("bronze", "silver"):
        for table, relations in (("erp_cust_az12", "demographics_customer"), ("erp_loc_a101", "location_customer")):
            assert report[(suite, table, "orphan_references")].violations == orphans.filter(f"relation = '{relations}'").count()
    assert ("silver", "crm_sales_details", "check_int_dates") not in report
    for row in report.values():
        assert row.passed == (row.violations == 0)


def test_report_counts_equal_standalone_checks(spark, odd_dir):
    from strata.plans import gold as G
    from strata.plans import quality as QC
    from strata.plans import silver as S
    from strata.session import now, today
    from strata.sources.tables import read_raw_tables

    as_of = today()
    raw = read_raw_tables(spark, odd_dir)
    silver = S.build_silver(raw, as_of, now())
    report = {(r.suite, r.table_name, r.check_name): r.violations
              for r in QC.quality_report(raw, silver, G.build_star(silver), as_of).collect()}
    for suite, tables in (("bronze", raw), ("silver", silver)):
        standalone = {
            ("crm_prd_info", "check_product_costs"): QC.check_product_costs(tables["crm_prd_info"]),
            ("crm_prd_info", "check_product_date_order"): QC.check_product_date_order(tables["crm_prd_info"]),
            ("crm_sales_details", "check_sales_date_order"): QC.check_sales_date_order(tables["crm_sales_details"]),
            ("crm_sales_details", "check_sales_measures"): QC.check_sales_measures(tables["crm_sales_details"]),
            ("erp_cust_az12", "check_birth_dates"): QC.check_birth_dates(tables["erp_cust_az12"], as_of),
        }
        if suite == "bronze":
            standalone[("crm_sales_details", "check_int_dates")] = QC.check_int_dates(tables["crm_sales_details"])
        else:
            standalone[("erp_loc_a101", "check_key_separators")] = QC.check_key_separators(tables["erp_loc_a101"])
        for (table, check), df in standalone.items():
            assert report[(suite, table, check)] == df.count(), (suite, table, check)
    expected_rows = (2 + 2 + 3 + 1 + 6 + 4) + (2 + 2 + 2 + 1 + 1 + 6 + 4) + 6
    assert len(report) == expected_rows


def test_fact_orphans_of_large_dimensions(spark, odd_dir):
    star = gold.build_star(silver.build_silver(read_raw_tables(spark, odd_dir), dt.date(2025, 1, 1), dt.datetime(2025, 1, 1)))
    large = replace(star, customer_rows=10**9, product_rows=10**9)
    few, many = (sorted(map(str, quality.check_fact_orphans(s).collect())) for s in (star, large))
    assert few and few == many


def test_facts_without_a_key_are_found_from_the_sales_lines(spark, odd_dir):
    star = gold.build_star(silver.build_silver(read_raw_tables(spark, odd_dir), dt.date(2025, 1, 1), dt.datetime(2025, 1, 1)))
    large = replace(star, customer_rows=10**9, product_rows=10**9)
    for key in ("product_key", "customer_key"):
        missing = sorted(map(str, star.fact_sales.filter(f"{key} IS NULL").collect()))
        for known in (star, large, replace(large, sales=None)):
            assert missing and sorted(map(str, known.facts_without(key).collect())) == missing


def test_silver_violations_are_listed_in_order(spark):
    day, late = dt.date(2020, 1, 1), dt.date(2020, 2, 1)
    rows = {  # made up: each table holds good rows and rows that fail
        "crm_cust_info": [(1, "B", "Ann", "Lee", "n/a", "n/a", day, None), (1, "A", "Ann ", "Lee", "n/a", "n/a", day, None),
                          (None, None, "Bo", "Lee", "n/a", "n/a", day, None), (2, "C", "Cy", None, "n/a", "n/a", day, None)],
        "crm_prd_info": [(1, "c", "P", "p", -1, "n/a", late, day, None), (2, "c", "Q", "q", 0, "n/a", day, None, None)],
        "crm_sales_details": [("O1", "P", 1, late, day, None, 10, 2, 5, None), ("O2", "P", 1, day, day, day, 1, 10**5, 10**5, None),
                              ("O3", "P", 1, None, day, day, 10, 2, 5, None)],
        "erp_cust_az12": [("B", dt.date(1900, 1, 1), "n/a", None), ("A", None, "n/a", None)],
        "erp_loc_a101": [("A-1", "n/a", None), (None, "n/a", None)],
        "erp_px_cat_g1v2": [("c", "cat", " sub", "Yes", None)],
    }
    tables = {name: spark.createDataFrame(rows[name], ddl) for name, ddl in SILVER_DDL.items()}
    found = [(r.table_name, r.check_name, r.business_key) for r in quality.silver_violations(tables, late).collect()]
    assert found == [
        ("crm_cust_info", "key", None), ("crm_cust_info", "key", "A"), ("crm_cust_info", "key", "B"),
        ("crm_cust_info", "untrimmed", "A"), ("crm_prd_info", "cost", "P"), ("crm_prd_info", "date_order", "P"),
        ("crm_sales_details", "date_order", "O1"), ("crm_sales_details", "measures", "O2"),
        ("erp_cust_az12", "birth_date", "B"), ("erp_loc_a101", "separator", "A-1"), ("erp_px_cat_g1v2", "untrimmed", "c")]


def test_report_reads_the_sales_four_times(spark, small_dir):
    as_of, stamp = dt.date(2025, 1, 1), dt.datetime(2025, 1, 1)
    raw = read_raw_tables(spark, small_dir)
    tables = silver.build_silver(raw, as_of, stamp)
    report = quality.quality_report(raw, tables, gold.build_star(tables), as_of)
    scans = [line for line in report._jdf.queryExecution().optimizedPlan().toString().splitlines()
             if "Relation" in line and "sls_ord_num" in line]
    assert len(scans) == 4


def test_not_in_without_referred_rows_and_with_nulls(spark):
    empty = {name: spark.createDataFrame([], ddl) for name, ddl in SILVER_DDL.items()}
    products = spark.createDataFrame([(1, "x", None, "p", 0, "n/a", None, None, None)], SILVER_DDL["crm_prd_info"])
    sales = spark.createDataFrame([("O", k, c, None, None, None, 1, 1, 1, None) for k, c in (("a", 1), (None, None))],
                                  SILVER_DDL["crm_sales_details"])
    found = quality.audit_not_in_checks(empty | {"crm_prd_info": products, "crm_sales_details": sales}).collect()
    assert {r.relation: tuple(r)[1:] for r in found} == {
        "product_category": (0, 1, 1), "sales_product": (1, 0, 2), "sales_customer": (0, 2, 2),
        "demographics_customer": (0, 0, 0), "location_customer": (0, 0, 0)}


def test_repeated_lines_are_compared_only_where_fingerprints_repeat(spark):
    from pyspark.sql import functions as F

    columns = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_quantity", "sls_price"]
    sales = spark.range(50).select(*[F.when(F.col("id") % 25 > 0, F.col("id")).alias(c) for c in columns])
    found = quality.duplicate_sales_lines(sales)
    assert [tuple(row) for row in found.collect()] == [(*[None] * 9, 2)]
    assert "Join" in found._jdf.queryExecution().optimizedPlan().toString()
