"""Silver, gold and the flagship report agree with the DuckDB SQL."""

import pytest

from helpers import assert_same_rows
from strata.plans import jobs
from strata.plans import sql as Q

SILVER = [
    (jobs.silver_customers, Q.SILVER_CUSTOMERS),
    (jobs.silver_products, Q.SILVER_PRODUCTS),
    (jobs.silver_sales, Q.SILVER_SALES),
    (jobs.silver_demographics, Q.SILVER_DEMOGRAPHICS),
    (jobs.silver_locations, Q.SILVER_LOCATIONS),
    (jobs.silver_categories, Q.SILVER_CATEGORIES),
]


@pytest.mark.parametrize("job,sql", SILVER, ids=[j.__name__ for j, _ in SILVER])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_silver_tables(spark, request, which, job, sql):
    source = request.getfixturevalue(which)
    df = job(spark, source)
    assert df.columns[-1] == "dwh_create_date"
    assert_same_rows(df, sql, source, drop=("dwh_create_date",))


@pytest.mark.parametrize("job,sql", [
    (jobs.dim_customers, Q.DIM_CUSTOMERS),
    (jobs.dim_products, Q.DIM_PRODUCTS),
    (jobs.fact_sales, Q.FACT_SALES),
    (jobs.sales_by_country_category, Q.SALES_BY_COUNTRY_CATEGORY),
], ids=["dim_customers", "dim_products", "fact_sales", "sales_by_country_category"])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_gold_and_flagship(spark, request, which, job, sql):
    source = request.getfixturevalue(which)
    assert_same_rows(job(spark, source), sql, source)


def test_salted_lookups_equal_broadcast_lookups(spark, odd_dir):
    from helpers import rows_of
    from strata.operators import relational as R
    from strata.plans import gold as G

    star = G.star_from_raw(spark, odd_dir)
    silver_sales = star.fact_sales  # the broadcast build
    salted = G.fact_sales(
        G.build_silver(G.read_raw_tables(spark, odd_dir), G.today(), G.now())["crm_sales_details"],
        star.dim_products, star.dim_customers, max_broadcast_rows=0)
    assert rows_of(salted)[1] == rows_of(silver_sales)[1]
    hot = R.hot_keys(silver_sales, silver_sales["product_key"], 0.01)
    assert hot, "the odd sales carry hot products"
    wide_salted = star.fact_with_dimensions(max_broadcast_rows=0)
    assert rows_of(wide_salted)[1] == rows_of(star.fact_with_dimensions())[1]


@pytest.mark.parametrize("report", [
    jobs.gross_margin_by_category,
    jobs.approx_sales_quantiles,
    jobs.approx_customers_by_country,
    jobs.category_sales_by_year,
    jobs.category_revenue_share,
    jobs.sales_by_age_band,
    jobs.sales_by_customer_profile,
    jobs.top_products_by_category,
], ids=lambda job: job.__name__)
def test_report_looks_up_each_dimension_once(spark, small_dir, report):
    plan = report(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 4  # a lookup for each dimension, and one for its numbering


def test_salted_dimension_lookups_equal_broadcast(spark, odd_dir):
    from helpers import rows_of
    from strata.plans import gold as G
    from strata.operators import relational as R

    silver = G.build_silver(G.read_raw_tables(spark, odd_dir), G.today(), G.now())
    args = (silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    plain = G.dim_customers_unkeyed(*args)
    salted = G.dim_customers_unkeyed(*args, max_broadcast_rows=0)
    assert rows_of(salted)[1] == rows_of(plain)[1]
    prods = G.dim_products_unkeyed(silver["crm_prd_info"], silver["erp_px_cat_g1v2"], max_broadcast_rows=0)
    assert rows_of(prods)[1] == rows_of(G.dim_products_unkeyed(silver["crm_prd_info"],
                                                                silver["erp_px_cat_g1v2"]))[1]


def test_lookup_side_hot_key_split(spark):
    from helpers import rows_of
    from pyspark.sql import functions as F
    from strata.operators import relational as R

    # made-up rows: key 'h' is copied 300 times on the lookup side; 'x' has no match
    big = spark.createDataFrame([("h", 1), ("h", 2), ("a", 3), ("x", 4), (None, 5)], "k string, v int")
    lookup = spark.createDataFrame([("h", i) for i in range(300)] + [("a", 7), ("A ", 8), (None, 9)],
                                   "lk string, w int")
    plain = big.join(lookup, R.conform_key("k") == R.conform_key("lk"), "left")
    split = R.lookup_join(big, lookup, "k", "lk", text_key=True, max_broadcast_rows=0, salts=8, hot_share=0.1)
    assert rows_of(split)[1] == rows_of(plain)[1]
    assert split.count() == 2 * 300 + 2 + 1 + 1
