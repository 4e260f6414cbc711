"""Scores, classes and reconciliations agree with the DuckDB SQL; ties, empty tables and plans."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, rows_of
from strata.operators.totals import totals_before
from strata.plans import gold as G
from strata.plans import jobs
from strata.plans import reconciliation, scoring
from strata.plans import sql as Q
from strata.sources import sql as XQ

FACT = "order_number string, product_key bigint, customer_key bigint, order_date date, sales int"


@pytest.mark.parametrize("job,sql", [
    (jobs.score_customers, Q.SCORE_CUSTOMERS), (jobs.classify_products_abc, Q.CLASSIFY_PRODUCTS_ABC),
    (jobs.explain_sales_total, Q.EXPLAIN_SALES_TOTAL), (jobs.reconcile_sales_extract, XQ.RECONCILE_SALES_EXTRACT),
], ids=lambda v: getattr(v, "__name__", ""))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_reports(spark, request, which, job, sql):
    source = request.getfixturevalue(which)
    assert_same_rows(job(spark, source), sql, source)


def star_of(spark, facts, customers=(), products=()):
    """A star with the columns that the scores read."""
    return G.Star(spark.createDataFrame(list(customers), "customer_key bigint, customer_number string, customer_id bigint"),
                  spark.createDataFrame(list(products), "product_key bigint, product_number string"),
                  spark.createDataFrame(facts, FACT), len(customers), len(products))


@pytest.mark.parametrize("descending", [False, True])
def test_totals_before_equal_a_loop(spark, descending):
    values = [None, 3, 3, 1, 9, 9, 9, 4, *range(20, 120), *range(20, 60)]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v int, amount int").repartition(5)
    got = {r.v: (r.rows, r.total) for r in totals_before(
        df, "v", {"rows": F.count(F.lit(1)), "total": F.sum("amount")}, descending).collect()}

    def before(a, b):
        low, high = (-1 if a is None else a), (-1 if b is None else b)
        return low > high if descending else low < high

    assert got == {v: (sum(before(w, v) for w in values), sum(i for i, w in enumerate(values) if before(w, v)))
                   for v in values}
    assert totals_before(df.limit(0), "v", {"rows": F.count(F.lit(1))}).count() == 0


def test_equal_customers_share_scores(spark):
    day = dt.date(2024, 1, 1)
    # ten customers: six alike, then four ever better; later and undated facts don't count
    facts = [(f"o{c}", 1, c, day, 10) for c in range(1, 7)]
    facts += [(f"o{c}-{i}", 1, c, day + dt.timedelta(c), 10) for c in range(7, 11) for i in range(c)]
    facts += [("late", 1, 1, dt.date(2030, 1, 1), 10 ** 6), ("undated", 1, 1, None, 10 ** 6), ("nobody", 1, None, day, 5)]
    out = scoring.score_customers(star_of(spark, facts, [(c, f"AW{c}", c) for c in range(1, 11)]), dt.date(2024, 12, 31))
    scores = {r.customer_key: (r.recency_score, r.frequency_score, r.spend_score) for r in out.collect()}
    assert scores == {**{c: (1, 1, 1) for c in range(1, 7)}, 7: (4, 4, 4), 8: (4, 4, 4), 9: (5, 5, 5), 10: (5, 5, 5)}
    assert scoring.score_customers(star_of(spark, []), day).count() == 0


def test_classes_of_ties_and_of_nothing_sold(spark):
    products = [(i, f"P{i}") for i in range(1, 6)]
    facts = [("a", 1, 1, None, 60), ("a", 2, 1, None, 20), ("a", 3, 1, None, 20), ("a", 4, 1, None, None), ("a", None, 1, None, 99)]
    star = star_of(spark, facts, products=products)
    out = {r.product_key: (r.total_sales, r.share_above, r.abc_class) for r in scoring.classify_products_abc(star).collect()}
    assert out == {1: (60, 0.0, "A"), 2: (20, 0.6, "A"), 3: (20, 0.6, "A"), 4: (0, 1.0, "C"), 5: (0, 1.0, "C")}
    unsold = scoring.classify_products_abc(star_of(spark, [], products=products)).collect()
    assert {(r.total_sales, r.share_above, r.abc_class) for r in unsold} == {(0, None, "C")}


def test_no_task_receives_all_rows(spark, small_dir):
    star = G.star_from_raw(spark, small_dir)
    for df in (scoring.score_customers(star, dt.date(2025, 1, 1)), scoring.classify_products_abc(star)):
        assert "SinglePartition" not in df._jdf.queryExecution().executedPlan().toString()


def test_steps_add_up_without_broadcasts(spark, odd_dir):
    raw = G.read_raw_tables(spark, odd_dir)
    silver = G.build_silver(raw, G.today(), G.now())
    star = G.build_star(silver)
    args = (raw["crm_sales_details"], silver["crm_sales_details"], star)
    rows = {r.step: (r.line_count, r.sales) for r in reconciliation.explain_sales_total(*args, max_broadcast_rows=0).collect()}
    gold = rows.pop("gold")
    assert tuple(map(sum, zip(*rows.values()))) == gold and rows["product_matches"][0] > 0
    assert rows_of(reconciliation.explain_sales_total(*args))[1] == sorted([*((s, *v) for s, v in rows.items()), ("gold", *gold)])
