"""Shared test fixtures (one local Spark session) and helpers to compare results with DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

RAW_AND_EXTRACT = ("crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12",
                   "erp_loc_a101", "erp_px_cat_g1v2", "crm_sales_extract")


def data_dir(name: str) -> str:
    """A folder of test tables below $TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from strata.session import build_session
    checkpoints = tempfile.mkdtemp(prefix="strata-tests-", dir="/tmp")
    session = build_session("local[4]", app_name="strata-tests", shuffle_partitions=4,
                            checkpoint_dir=checkpoints,
                            extra_conf={"spark.sql.warehouse.dir": checkpoints + "/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return data_dir("odd")


def duck(sql: str, source_dir: str):
    """Run DuckDB SQL over views named like the tables in ``source_dir``."""
    import duckdb
    con = duckdb.connect()
    for table in RAW_AND_EXTRACT:
        path = os.path.join(source_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return cols, sorted([tuple(_norm(v) for v in r) for r in df.select(*cols).collect()], key=_sort_key)


def assert_same_rows(df, sql: str, source_dir: str, drop=()):
    """The Spark result equals the DuckDB result as a multiset, column names included."""
    cols, got = rows_of(df, drop)
    dcols, drows = duck(sql, source_dir)
    keep = [i for i, c in enumerate(dcols) if c not in drop]
    expected = sorted([tuple(_norm(r[i]) for i in keep) for r in drows], key=_sort_key)
    assert cols == [dcols[i] for i in keep]
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g == e, (g, e)
