"""Column rules and generic operators on small hand-built rows, plus plan shape checks."""

import contextlib
import datetime as dt
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.functions import cleanse as C
from strata.operators import dimensional as D
from strata.operators import relational as R
from strata.plans import silver as S
from strata.session import now
from strata.sources.tables import read_raw


def test_measure_repair_table(spark):
    # made-up measure triples: (sales, quantity, price) -> (sales out, price out)
    cases = [
        ((20, 2, 10), (20, 10)), ((None, 2, 10), (20, 10)), ((0, 2, 10), (20, 10)),
        ((-20, 2, 10), (20, 10)), ((25, 2, 10), (20, 10)), ((20, 2, None), (20, 10)),
        ((20, 2, -10), (20, 10)), ((25, 2, None), (25, 12)), ((20, 2, 0), (0, 10)),
        ((None, 2, -10), (20, None)), ((30, 2, -10), (20, 15)), ((-7, 2, None), (None, -3)),
        ((20, 0, None), (20, None)), ((20, None, 10), (20, 10)), ((20, -2, 10), (-20, 10)),
        ((None, 2, None), (None, None)),
    ]
    df = spark.createDataFrame([c[0] for c in cases], "s int, q int, p int")
    out = df.select(C.repair_sales("s", "q", "p").alias("s2"), C.derive_price("s", "q", "p").alias("p2"),
                    "s", "q", "p").collect()
    got = {(r.s, r.q, r.p): (r.s2, r.p2) for r in out}
    assert got == {k: v for k, v in cases}


def test_code_rules(spark):
    # made-up dirty codes: padded, lower-case, spelt out, blank, NULL, unknown
    rows = [(" s", "f ", "f ", "S ", "DE"), ("M", " male ", " male ", "r", "de"), ("Single", "Female", "FEMALE", "Z", "USA"),
            ("", None, None, None, "  "), (None, "X", "m", "t", " France "), ("m ", "M", "U", "s", None)]
    df = spark.createDataFrame(rows, "ms string, g string, eg string, pl string, c string")
    out = df.select(C.decode_marital_status("ms").alias("ms"), C.decode_gender_code("g").alias("g"),
                    C.decode_gender_synonyms("eg").alias("eg"), C.decode_product_line("pl").alias("pl"),
                    C.normalize_country("c").alias("c")).collect()
    assert [tuple(r) for r in out] == [
        ("Single", "Female", "Female", "other Sales", "Germany"),
        ("Married", "n/a", "Male", "Road", "Germany"),
        ("n/a", "n/a", "Female", "n/a", "United States"),
        ("n/a", "n/a", "n/a", "n/a", "n/a"),
        ("n/a", "n/a", "Male", "Touring", "France"),
        ("Married", "Male", "n/a", "other Sales", "n/a"),
    ]


def test_key_rules(spark):
    # made-up compound and prefixed keys
    df = spark.createDataFrame([("AB-CD-X-1", "NASAW1", "AW-0-1"), ("AB", "NASNAS1", None),
                                (None, "XNAS1", "a-b"), ("AB-CD-", "nasAW2", "")], "k string, cid string, loc string")
    out = df.select(C.split_category_id("k"), C.split_product_number("k"), C.strip_prefix("cid"),
                    C.remove_separator("loc")).collect()
    assert [tuple(r) for r in out] == [("AB_CD", "X-1", "AW1", "AW01"), ("AB", "", "NAS1", None),
                                       (None, None, "XNAS1", "ab"), ("AB_CD", "", "AW2", "")]


def test_int_to_date_and_dates(spark):
    values = [20110105, 0, 5489, 2011015, None, 99991231, 20110231, -1234567, 20240229, 20230229,
              20111301, 20110100, 10000101]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = [r[0] for r in df.select(C.int_to_date("v")).collect()]
    assert got == [dt.date(2011, 1, 5), None, None, None, None, dt.date(9999, 12, 31), None, None,
                   dt.date(2024, 2, 29), None, None, None, dt.date(1000, 1, 1)]
    as_of = dt.date(2026, 1, 1)
    bd = spark.createDataFrame([(as_of,), (dt.date(2026, 1, 2),), (dt.date(1916, 2, 10),)], "d date")
    assert [r[0] for r in bd.select(C.null_future_date("d", as_of)).collect()] == [as_of, None, dt.date(1916, 2, 10)]


def test_prefer_master(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None), (None, "Male")], "m string, f string")
    assert [r[0] for r in df.select(C.prefer_master("m", "f")).collect()] == ["Male", "Female", "n/a", "Male"]


def test_anti_join_null_semantics(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    right = spark.createDataFrame([(1,), (None,)], "k int")
    assert sorted([r.k for r in R.anti_join(left, right.withColumnRenamed("k", "r"), "k", "r").collect()],
                  key=lambda x: (x is None, x)) == [2, None]
    assert R.anti_join(left, right.withColumnRenamed("k", "r"), "k", "r", sql_nulls=True).count() == 0
    empty = right.filter("false").withColumnRenamed("k", "r")
    assert R.anti_join(left, empty, "k", "r", sql_nulls=True).count() == 3


def test_end_dates_and_ties(spark):
    # made-up product versions, two of them tied on their start
    rows = [(1, "AA-BB-X", dt.datetime(2011, 7, 1)), (2, "AA-BB-X", dt.datetime(2012, 7, 1)),
            (3, "AA-BB-Y", dt.datetime(2012, 1, 1)), (4, "aa-bb-y ", dt.datetime(2012, 1, 1))]
    df = spark.createDataFrame(rows, "prd_id bigint, prd_key string, prd_start_dt timestamp_ntz")
    df = df.select("*", F.lit(None).cast("string").alias("prd_nm"), F.lit(5).alias("prd_cost"),
                   F.lit("R").alias("prd_line"), F.lit(None).cast("timestamp_ntz").alias("prd_end_dt"))
    got = {r.prd_id: r.prd_end_dt for r in S.silver_products(df, now()).collect()}
    assert got[1] == dt.date(2012, 6, 30) and got[2] is None
    # tied starts of one key (case and trailing spaces ignored): one ends the day before it starts
    assert got[3] == dt.date(2011, 12, 31) and got[4] is None


def test_dedup_latest_ignores_input_order(spark):
    # made-up customer versions: dated, undated and tied
    rows = [(1, dt.date(2020, 1, 1), "a"), (1, dt.date(2020, 3, 1), "b"), (1, None, "c"),
            (2, None, "d"), (3, dt.date(2020, 1, 1), "z"), (3, dt.date(2020, 1, 1), "y")]
    df = spark.createDataFrame(rows, "id int, d date, v string")
    for frame in (df, df.orderBy(F.desc("v")), df.repartition(3)):
        got = {r.id: r.v for r in D.dedup_latest(frame, ["id"], "d", ["v"]).collect()}
        assert got == {1: "b", 2: "d", 3: "y"}


@settings(max_examples=15, deadline=None)
@given(values=st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 5)), st.text(alphabet="ab", max_size=2)),
                       min_size=0, max_size=60),
       parts=st.integers(1, 7))
def test_surrogate_key_equals_row_number(spark, values, parts):
    df = spark.createDataFrame(values, "a int, b string").repartition(parts)
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()]
    keyed, n = D.number_rows(df, order, "k", num_partitions=parts)
    assert n == len(values)
    got = sorted((r.a is None, r.a or 0, r.b or "", r.k) for r in keyed.collect())
    expected = sorted((r.a is None, r.a or 0, r.b or "", r.k) for r in df.select(
        "a", "b", F.row_number().over(Window.orderBy(*order)).alias("k")).collect())
    # rows equal in the order may swap keys; compare the key sets per distinct row
    assert [g[:3] for g in got] == [e[:3] for e in expected]
    assert sorted(g[3] for g in got) == list(range(1, len(values) + 1))
    groups_got, groups_exp = {}, {}
    for g in got:
        groups_got.setdefault(g[:3], set()).add(g[3])
    for e in expected:
        groups_exp.setdefault(e[:3], set()).add(e[3])
    assert groups_got == groups_exp


def _plan(df):
    """The physical plan as ``explain`` prints it."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


def test_plans_stay_in_the_jvm(spark, small_dir):
    sales = S.silver_sales(read_raw(spark, small_dir, "crm_sales_details"), now())
    plan = _plan(sales)
    assert "Exchange" not in plan and "Python" not in plan and "BatchEvalPython" not in plan
    products = S.silver_products(read_raw(spark, small_dir, "crm_prd_info"), now())
    assert "Python" not in _plan(products)


def test_surrogate_key_never_gathers_rows_in_one_partition(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("a"), F.col("id").alias("b"))
    ranged = df.repartitionByRange(F.col("a"), F.col("b"))
    assert "SinglePartition" not in _plan(ranged)
    keyed, n = D.number_rows(df, [F.col("a").asc(), F.col("b").asc()], "k", num_partitions=8)
    assert n == 5000
    assert "SinglePartition" not in _plan(keyed)
    assert keyed.agg(F.min("k"), F.max("k"), F.countDistinct("k")).first() == (1, 5000, 5000)


def test_untrimmed_sides(spark):
    from strata.plans.quality import check_untrimmed_text
    df = spark.createDataFrame([(" a",), ("a ",), ("a",), ("\ta",), (None,)], "v string")
    both = {r.value for r in check_untrimmed_text({"t": df}).collect()}
    leading = {r.value for r in check_untrimmed_text({"t": df}, side="leading").collect()}
    assert both == {" a", "a "} and leading == {" a"}


def test_define_tables_and_views(spark, tmp_path):
    from strata.sources.schemas import SILVER_DDL
    from strata.sources.warehouse import Warehouse
    wh = Warehouse(spark, str(tmp_path / "wh"), prefix="t_def_")
    wh.define_tables("silver", SILVER_DDL)
    assert wh.table("silver", "crm_sales_details").count() == 0
    assert wh.table("silver", "crm_cust_info").columns[-1] == "dwh_create_date"
    wh.define_tables("silver", {"only": "a int"}, reset=True)
    assert not wh.exists("silver", "crm_cust_info") and wh.exists("silver", "only")
    wh.publish_view(spark.range(3), "t_def_view")
    assert spark.sql("SELECT count(*) FROM t_def_view").first()[0] == 3


def test_key_sequence_split_over_partitions_equals_window(spark):
    # made-up rows: one key holds most rows, with exact copies, NULL keys and tied orders
    rows = [("HOT", i % 50, i % 7) for i in range(400)] + [("HOT", 3, 3)] * 30 + \
           [(None, i, i) for i in range(20)] + [("b", 1, 1), ("b", 1, 1), ("c", None, 2), ("c", 5, None)]
    df = spark.createDataFrame(rows, "k string, s int, v int")
    order = [F.col("s").asc_nulls_first(), F.col("v").asc_nulls_first()]
    args = dict(lead_cols=["s"], lag_cols=["v"], number="n")
    plain = D.key_sequence(df, F.col("k"), order, **args)
    split = D.key_sequence(df, F.col("k"), order, max_group_rows=10, num_partitions=9, **args)
    def canon(frame):
        return sorted(((r.k is None, r.k or "", r.s is None, r.s or 0, r.v is None, r.v or 0,
                        r.next_s, r.prev_v, r.n) for r in frame.collect()),
                      key=lambda t: tuple((x is None, x if x is not None else 0) for x in t))
    assert canon(split) == canon(plain)


def test_product_history_split_equals_window(spark, odd_dir):
    from strata.plans import profiles as P
    raw = read_raw(spark, odd_dir, "crm_prd_info")
    plain = P.product_cost_history(raw)
    split = P.product_cost_history(raw, max_group_rows=1)
    cols = plain.columns
    key = lambda r: tuple((v is None, str(v)) for v in r)
    assert sorted(map(tuple, split.select(*cols).collect()), key=key) == \
        sorted(map(tuple, plain.collect()), key=key)
    ends_plain = S.silver_products(raw, now()).drop("dwh_create_date")
    ends_split = S.silver_products(raw, now(), max_group_rows=1).drop("dwh_create_date")
    assert sorted(map(tuple, ends_split.collect()), key=key) == sorted(map(tuple, ends_plain.collect()), key=key)


def test_derive_end_date_operator(spark):
    rows = [("a", dt.date(2011, 7, 1), 1), ("a", dt.date(2012, 7, 1), 2), ("b", dt.date(2012, 1, 1), 3)]
    df = spark.createDataFrame(rows, "k string, s date, i int")
    for limit in (None, 0):
        got = {r.i: r.end_date for r in D.derive_end_date(df, ["k"], "s", tie_break=["i"],
                                                           max_group_rows=limit).collect()}
        assert got == {1: dt.date(2012, 6, 30), 2: None, 3: None}


def test_int_to_date_strict(spark):
    import pytest
    ok = spark.createDataFrame([(20110105,), (0,), (2011015,)], "v int")
    assert [r[0] for r in ok.select(C.int_to_date("v", strict=True)).collect()] == [dt.date(2011, 1, 5), None, None]
    bad = spark.createDataFrame([(20110231,)], "v int")
    with pytest.raises(Exception, match="not a calendar date"):
        bad.select(C.int_to_date("v", strict=True)).collect()


def test_numbering_spreads_copies(spark):
    # made-up rows: one row copied 3000 times next to 100 distinct rows
    df = spark.createDataFrame([(1, "x")] * 3000 + [(i, "y") for i in range(2, 102)], "a int, b string")
    keyed, n = D.number_rows(df, [F.col("a").asc(), F.col("b").asc()], "k", num_partitions=8)
    assert n == 3100
    per_part = keyed.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert max(r["count"] for r in per_part) < 3000
    assert keyed.filter("a = 1").agg(F.min("k"), F.max("k")).first() == (1, 3000)
