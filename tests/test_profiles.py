"""Profiles, previews and version history agree with the DuckDB SQL."""

import pytest

from helpers import assert_same_rows, duck
from strata.plans import jobs
from strata.plans import sql as Q

PROFILES = [
    (jobs.profile_code_domains, Q.PROFILE_CODE_DOMAINS),
    (jobs.profile_country_mapping, Q.PROFILE_COUNTRY_MAPPING),
    (jobs.profile_erp_gender_mapping, Q.PROFILE_ERP_GENDER_MAPPING),
    (jobs.profile_gender_resolution, Q.PROFILE_GENDER_RESOLUTION),
    (jobs.preview_measure_repair, Q.PREVIEW_MEASURE_REPAIR),
    (jobs.preview_product_validity, Q.PREVIEW_PRODUCT_VALIDITY),
    (jobs.search_customer_keys, Q.SEARCH_CUSTOMER_KEYS),
    (jobs.product_cost_history, Q.PRODUCT_COST_HISTORY),
    (jobs.sales_with_product_version, Q.SALES_WITH_PRODUCT_VERSION),
    (jobs.approx_top_products, Q.APPROX_TOP_PRODUCTS),
]


@pytest.mark.parametrize("job,sql", PROFILES, ids=[j.__name__ for j, _ in PROFILES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_profiles_match_sql(spark, request, which, job, sql):
    source = request.getfixturevalue(which)
    assert_same_rows(job(spark, source), sql, source)


def test_preview_product_validity_selects_keys(spark, odd_dir):
    full = jobs.preview_product_validity(spark, odd_dir)
    key = full.filter("prd_key is not null").first().prd_key
    picked = jobs.preview_product_validity(spark, odd_dir, keys=[key.lower() + "  "])
    expected = full.filter(full.prd_key == key)
    assert sorted(map(tuple, picked.collect())) == sorted(map(tuple, expected.collect()))


def test_search_pattern_is_literal_except_wildcards(spark, small_dir):
    assert jobs.search_customer_keys(spark, small_dir, pattern="nas%").count() > 0
    assert jobs.search_customer_keys(spark, small_dir, pattern="NAS\\%").count() == 0


def test_approx_column_profile(spark, odd_dir):
    from strata.sources.schemas import RAW_DDL, RAW_TABLES
    rows = {(r.table_name, r.column_name): r for r in jobs.approx_column_profile(spark, odd_dir).collect()}
    assert len(rows) == 7 + 7 + 9 + 3 + 2 + 4
    for table in RAW_TABLES:
        for column in [part.strip().split(" ")[0] for part in RAW_DDL[table].split(",")]:
            _, exact = duck(f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) "
                            f"FROM {table}", odd_dir)
            n, nulls, distinct = exact[0]
            r = rows[(table, column)]
            assert (r.row_count, r.null_count) == (n, nulls), (table, column)
            assert abs(r.approx_distinct - distinct) <= 0.05 * distinct, (table, column)


def test_versioned_lookup_salted_equals_broadcast(spark, odd_dir):
    from helpers import rows_of
    from strata.plans import profiles as P
    from strata.plans import silver as S
    from strata.session import now
    from strata.sources.tables import read_raw
    sales = S.silver_sales(read_raw(spark, odd_dir, "crm_sales_details"), now())
    products = S.silver_products(read_raw(spark, odd_dir, "crm_prd_info"), now())
    assert rows_of(P.sales_with_product_version(sales, products, max_broadcast_rows=0))[1] == \
        rows_of(P.sales_with_product_version(sales, products))[1]
