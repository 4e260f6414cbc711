"""Product pairs and lasting surrogate keys agree with the DuckDB SQL and survive odd orders and stops."""

import tempfile

import pytest

from helpers import assert_same_rows, rows_of
from strata.plans import baskets, jobs, key_register
from strata.plans import sql as Q
from strata.sources.warehouse import Warehouse


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_pairs_and_register_match_sql(spark, request, which):
    source = request.getfixturevalue(which)
    assert_same_rows(jobs.basket_pairs(spark, source), Q.BASKET_PAIRS, source)
    register = jobs.register_surrogate_keys(spark, source)
    assert_same_rows(register, Q.REGISTER_SURROGATE_KEYS, source, drop=("surrogate_key",))
    for dimension in ("customers", "products"):
        rows = sorted((r.surrogate_key, r.first_refresh) for r in register.filter(f"dimension = '{dimension}'").collect())
        assert [key for key, _ in rows] == list(range(1, len(rows) + 1))
        assert [refresh for _, refresh in rows] == sorted(refresh for _, refresh in rows)


def test_pairs_of_repeated_and_rare_products(spark):
    lines = [("1", "b "), ("1", "A"), ("1", "a"), ("1", "rare"), ("2", "A"), ("2", "B"), ("3", "B"), (None, "A"), ("3", None)]
    sales = spark.createDataFrame(lines, "sls_ord_num string, sls_prd_key string")
    assert [tuple(r) for r in baskets.basket_pairs(sales).collect()] == [("A", "B", 2)]
    assert baskets.basket_pairs(sales, 1).count() == 3


def test_keys_stay_after_a_stop_and_a_repeat(spark, monkeypatch):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), prefix="t_keys_")

    def keys(names):
        return spark.createDataFrame([("customers", n) for n in names], "dimension string, business_key string")

    key_register.register_keys(wh, keys(["m", "c", None, "c"]), "1")
    with monkeypatch.context() as patched:
        patched.setattr(Warehouse, "replace_partition", lambda *args: 1 / 0)  # a stop before the new keys appear
        with pytest.raises(ZeroDivisionError):
            key_register.register_keys(wh, keys(["a", "m"]), "2")
    for refresh, names in (("2", ["a", "m", "z"]), ("2", ["other"]), ("1", ["other"]), ("3", [])):
        key_register.register_keys(wh, keys(names), refresh)
    assert rows_of(wh.table("gold", "key_register"))[1] == [
        ("customers", "a", 3, "2"), ("customers", "c", 1, "1"), ("customers", "m", 2, "1"), ("customers", "z", 4, "2")]
