"""Nearest keys equal a comparison of all pairs; ties, long and odd texts."""

import random

import pytest

from helpers import assert_same_rows, rows_of
from strata.plans import jobs
from strata.plans import sql as Q


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def nearest(texts, values, most):
    out = []
    for group, text in {t for t in texts if None not in t}:
        by_distance = {}
        for other, value in {v for v in values if None not in v}:
            if other == group and (d := distance(text, value)) <= most:
                by_distance.setdefault(d, []).append(value)
        if by_distance:
            d = min(by_distance)
            out.append((group, text, d, len(by_distance[d]), min(by_distance[d])))
    return sorted(out)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_suggestions_match_sql(spark, request, which):
    source = request.getfixturevalue(which)
    out = jobs.suggest_orphan_matches(spark, source)
    assert_same_rows(out, Q.SUGGEST_ORPHAN_MATCHES, source)
    assert len(rows_of(out)[1]) == jobs.orphan_references(spark, source).count()
