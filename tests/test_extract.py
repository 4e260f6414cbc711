"""Sales extract parsing: every data line is either parsed or quarantined, as the rule says."""

import pytest

from helpers import assert_same_rows
from strata.plans import jobs
from strata.sources import extract as X
from strata.sources import sql as XQ


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_parse_and_quarantine_match_sql(spark, request, which):
    source = request.getfixturevalue(which)
    assert_same_rows(jobs.parse_sales_extract(spark, source), XQ.PARSE_SALES_EXTRACT, source)
    assert_same_rows(jobs.quarantine_sales_extract(spark, source), XQ.QUARANTINE_SALES_EXTRACT, source)


def test_every_data_line_lands_once(spark, odd_dir):
    raw = jobs._raw(spark, odd_dir, "crm_sales_extract")
    parsed = jobs.parse_sales_extract(spark, odd_dir).select("line_no")
    rejected = jobs.quarantine_sales_extract(spark, odd_dir).select("line_no")
    both = parsed.union(rejected)
    assert both.count() == both.distinct().count() == raw.count() - 1


def test_edge_lines(spark):
    # made-up extract lines covering each malformation
    rows = [
        (1, "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"),
        (2, '"SO1", P-1 ,11,20200101,20200108,20200113,20,2,10\r'),
        (3, "SO2,P-1,,,,,,,"),
        (4, ""),
        (5, "SO3,P-1,11,2020-01-01,1,1,1,1,1"),
        (6, "SO4,P-1,11,1,1,1,1,1,2147483648"),
        (7, "SO5,P-1,11,1,1,1,1,1"),
        (8, "SO6,P-1,11,1,1,1,1,1,1,1"),
        (9, "SO7,P-1,x1,1,1,1,1,1,1"),
        (10, "SO8,P-1,9223372036854775807,-1,1,1,1,1,1\r\r"),
        (11, "SO9,P-1,1,+1,1,1,1,1,1"),
    ]
    df = spark.createDataFrame(rows, "line_no bigint, line string")
    parsed = {r.line_no: r for r in X.parse_sales_extract(df).collect()}
    rejects = {r.line_no: (r.reason, r.field) for r in X.quarantine_sales_extract(df).collect()}
    assert set(parsed) == {2, 3}
    assert parsed[2].sls_ord_num == '"SO1"' and parsed[2].sls_prd_key == " P-1 " and parsed[2].sls_price == 10
    assert parsed[3].sls_cust_id is None and parsed[3].sls_price is None
    assert rejects == {4: ("field_count", None), 5: ("bad_number", 4), 6: ("bad_number", 9),
                       7: ("field_count", None), 8: ("field_count", None), 9: ("bad_number", 3),
                       10: ("bad_number", 9), 11: ("bad_number", 4)}
