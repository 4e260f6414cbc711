"""Changes in sales by cause, and customer predictions that beat simple ones without looking ahead."""

import datetime as dt

import pytest

from helpers import duck, rows_of
from strata.plans import gold as G
from strata.plans import jobs
from strata.plans import sql as Q

DAY = dt.date(2025, 1, 1)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_changes_match_sql_and_add_up(spark, request, which):
    source = request.getfixturevalue(which)
    columns, got = rows_of(jobs.explain_sales_change(spark, source))
    names, expected = duck(Q.EXPLAIN_SALES_CHANGE, source)
    want = {row[:2]: row[2:] for row in expected}
    assert columns == names and {row[:2] for row in got} == set(want)
    for row in got:
        assert row[2:] == pytest.approx(want[row[:2]], abs=1e-3)
        assert sum(row[3:]) == pytest.approx(row[2], abs=1e-3)
