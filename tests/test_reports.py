"""Star reports agree with the DuckDB SQL; approximate reports stay within their bounds."""

import pytest

from helpers import assert_same_rows, duck
from strata.plans import jobs
from strata.plans import sql as Q

EXACT = [
    (jobs.sales_by_month, Q.SALES_BY_MONTH),
    (jobs.category_sales_by_year, Q.CATEGORY_SALES_BY_YEAR),
    (jobs.running_sales_by_month, Q.RUNNING_SALES_BY_MONTH),
    (jobs.customer_sales_summary, Q.CUSTOMER_SALES_SUMMARY),
    (jobs.category_revenue_share, Q.CATEGORY_REVENUE_SHARE),
    (jobs.gross_margin_by_category, Q.GROSS_MARGIN_BY_CATEGORY),
    (jobs.order_summary, Q.ORDER_SUMMARY),
    (jobs.fulfillment_times, Q.FULFILLMENT_TIMES),
    (jobs.late_shipments, Q.LATE_SHIPMENTS),
    (jobs.sales_by_customer_profile, Q.SALES_BY_CUSTOMER_PROFILE),
    (jobs.new_customers_by_month, Q.NEW_CUSTOMERS_BY_MONTH),
    (jobs.cohort_retention, Q.COHORT_RETENTION),
    (jobs.sales_by_age_band, Q.SALES_BY_AGE_BAND),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_exact_reports(spark, request, which, job, sql):
    source = request.getfixturevalue(which)
    assert_same_rows(job(spark, source), sql, source)


def test_top_products_ranks(spark, small_dir):
    df = jobs.top_products_by_category(spark, small_dir).collect()
    by_cat = {}
    for r in df:
        by_cat.setdefault(r.category, []).append(r)
    for rows in by_cat.values():
        rows.sort(key=lambda r: r.sales_rank)
        assert rows[0].sales_rank == 1
        for a, b in zip(rows, rows[1:]):
            assert a.total_sales >= b.total_sales
        assert all(r.sales_rank <= 5 for r in rows)


def test_approx_customers_within_five_percent(spark, odd_dir):
    got = {r.country: r.approx_customers for r in jobs.approx_customers_by_country(spark, odd_dir).collect()}
    _, exact = duck(Q.STAR_CTES + """
        SELECT country, count(DISTINCT customer_key) FROM fact_wide
        WHERE customer_key IS NOT NULL GROUP BY 1""", odd_dir)
    assert set(got) == {r[0] for r in exact}
    for country, n in exact:
        assert abs(got[country] - n) <= 0.05 * n


def test_approx_quantiles_rank_bounds(spark, odd_dir):
    got = {r.category: r for r in jobs.approx_sales_quantiles(spark, odd_dir).collect()}
    _, rows = duck(Q.STAR_CTES + "SELECT category, sales FROM fact_wide WHERE sales IS NOT NULL", odd_dir)
    groups = {}
    for cat, s in rows:
        groups.setdefault(cat, []).append(s)
    assert set(got) == set(groups)
    for cat, values in groups.items():
        n = len(values)
        for q, v in ((0.5, got[cat].median_sales), (0.9, got[cat].p90_sales)):
            # A block of tied values can straddle the target rank; the value is
            # right when its block [below, at_or_below] reaches within 1% of q*n.
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert v in values
            assert below <= q * n + 0.01 * n
            assert at_or_below >= q * n - 0.01 * n


def test_age_in_years_birthdays(spark):
    import datetime as dt
    from strata.plans.reports import age_in_years
    as_of = dt.date(2025, 2, 28)
    df = spark.createDataFrame([(dt.date(2000, 2, 29),), (dt.date(2000, 2, 28),), (dt.date(1999, 3, 1),), (None,)],
                               "b date")
    assert [r[0] for r in df.select(age_in_years("b", as_of)).collect()] == [24, 25, 25, None]


def test_top_products_brute_force(spark, odd_dir):
    rows = jobs.top_products_by_category(spark, odd_dir).collect()
    got = {(r.category, r.product_key): (r.total_sales, r.sales_rank) for r in rows}
    _, sums = duck(Q.STAR_CTES + """
        SELECT category, product_key, CAST(coalesce(sum(sales), 0) AS BIGINT)
        FROM fact_wide WHERE product_key IS NOT NULL GROUP BY 1, 2""", odd_dir)
    by_cat = {}
    for cat, key, total in sums:
        by_cat.setdefault(cat, []).append((key, total))
    expected = {}
    for cat, items in by_cat.items():
        for key, total in items:
            rank = 1 + sum(1 for _, other in items if other > total)
            if rank <= 5:
                expected[(cat, key)] = (total, rank)
    assert got == expected
