"""DuckDB SQL for parsing and quarantining sales extracts, used to test the Spark plans.

Queries run over a view ``crm_sales_extract`` (line_no, line) and follow the
same well-formedness rule as :mod:`strata.sources.extract`.
"""

from __future__ import annotations

_TYPES = ["VARCHAR", "VARCHAR", "BIGINT", "INTEGER", "INTEGER", "INTEGER", "INTEGER", "INTEGER", "INTEGER"]
_NAMES = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
          "sls_sales", "sls_quantity", "sls_price"]

_CLASSIFIED = """
WITH body AS (
  SELECT line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN substring(line, 1, length(line) - 1) ELSE line END AS b
  FROM crm_sales_extract
  WHERE line_no <> (SELECT min(line_no) FROM crm_sales_extract)),
split AS (SELECT line_no, line, string_split(b, ',') AS fs FROM body),
classified AS (
  SELECT *,
         CASE WHEN len(fs) <> 9 THEN NULL ELSE coalesce({first_bad}) END AS bad_field
  FROM split)
"""

_FIRST_BAD = ", ".join(
    f"CASE WHEN NOT (fs[{i + 1}] = '' OR (regexp_full_match(fs[{i + 1}], '-?[0-9]+') "
    f"AND TRY_CAST(fs[{i + 1}] AS {t}) IS NOT NULL)) THEN {i + 1} END"
    for i, t in enumerate(_TYPES) if t != "VARCHAR")

CLASSIFIED_EXTRACT = _CLASSIFIED.format(first_bad=_FIRST_BAD)

PARSE_SALES_EXTRACT = CLASSIFIED_EXTRACT + "SELECT line_no, " + ", ".join(
    f"CAST(nullif(fs[{i + 1}], '') AS {t}) AS {n}" for i, (n, t) in enumerate(zip(_NAMES, _TYPES))
) + "\nFROM classified WHERE len(fs) = 9 AND bad_field IS NULL"

QUARANTINE_SALES_EXTRACT = CLASSIFIED_EXTRACT + """
SELECT line_no, line,
       CASE WHEN len(fs) <> 9 THEN 'field_count' ELSE 'bad_number' END AS reason,
       CAST(bad_field AS INTEGER) AS field
FROM classified WHERE len(fs) <> 9 OR bad_field IS NOT NULL
"""

RECONCILE_SALES_EXTRACT = "WITH parsed AS (" + PARSE_SALES_EXTRACT + """),
loaded AS (SELECT nullif(sls_ord_num, '') AS sls_ord_num, nullif(sls_prd_key, '') AS sls_prd_key, * EXCLUDE (sls_ord_num, sls_prd_key)
           FROM crm_sales_details),
marked AS (
  SELECT p.*, EXISTS (SELECT 1 FROM loaded l WHERE """ + " AND ".join(f"l.{n} IS NOT DISTINCT FROM p.{n}" for n in _NAMES) + """) AS known
  FROM parsed p WHERE p.sls_ord_num IS NOT NULL)
SELECT sls_ord_num,
       CASE WHEN sls_ord_num NOT IN (SELECT sls_ord_num FROM loaded WHERE sls_ord_num IS NOT NULL) THEN 'new'
            WHEN bool_and(known) THEN 'resent' ELSE 'changed' END AS status,
       count(*) AS extract_lines, count(*) FILTER (known) AS known_lines,
       CAST(coalesce(sum(sls_sales) FILTER (known), 0) AS BIGINT) AS known_sales
FROM marked GROUP BY sls_ord_num
"""
