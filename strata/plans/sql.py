"""DuckDB SQL for the warehouse rules, used to test the Spark plans.

Each constant is a complete query over views named like the raw tables
(``crm_cust_info``, ``crm_sales_details``, ...).  The silver and gold steps
are spelled out once as common table expressions and every report query
builds on them.  ``as_of`` is ``CURRENT_DATE``, the default of the Spark jobs.
Ties that the rules leave open are broken the same way as in the Spark
plans, so results compare row for row.
"""

from __future__ import annotations

from strata.sources.sql import PARSE_SALES_EXTRACT


def _int_date(col: str) -> str:
    return (f"CASE WHEN {col} <> 0 AND length(CAST({col} AS VARCHAR)) = 8 "
            f"THEN CAST(try_strptime(CAST({col} AS VARCHAR), '%Y%m%d') AS DATE) END")


SILVER_CTES = f"""
silver_customers AS (
  SELECT cst_id, cst_key, trim(cst_firstname) AS cst_firstname, trim(cst_lastname) AS cst_lastname,
         CASE upper(trim(cst_material_status)) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married'
              ELSE 'n/a' END AS cst_marital_status,
         CASE upper(trim(cst_gndr)) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
         cst_create_date
  FROM (SELECT *, row_number() OVER (
          PARTITION BY cst_id
          ORDER BY cst_create_date DESC NULLS LAST, cst_key NULLS FIRST, cst_firstname NULLS FIRST,
                   cst_lastname NULLS FIRST, cst_material_status NULLS FIRST, cst_gndr NULLS FIRST) AS rn
        FROM crm_cust_info WHERE cst_id IS NOT NULL) t
  WHERE rn = 1
),
silver_products AS (
  SELECT prd_id, replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
         substring(prd_key, 7) AS prd_key, prd_nm, CAST(coalesce(prd_cost, 0) AS INTEGER) AS prd_cost,
         CASE upper(trim(prd_line)) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
              WHEN 'S' THEN 'other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
         CAST(prd_start_dt AS DATE) AS prd_start_dt,
         CAST(lead(prd_start_dt) OVER (PARTITION BY upper(rtrim(prd_key))
                                       ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST) AS DATE) - 1
           AS prd_end_dt
  FROM crm_prd_info
),
silver_sales AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id,
         {_int_date('sls_order_dt')} AS sls_order_dt,
         {_int_date('sls_ship_dt')} AS sls_ship_dt,
         {_int_date('sls_due_dt')} AS sls_due_dt,
         TRY_CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                   THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT)) ELSE sls_sales END AS INTEGER) AS sls_sales,
         sls_quantity,
         CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
                   THEN sls_sales // nullif(sls_quantity, 0) ELSE sls_price END AS INTEGER) AS sls_price
  FROM crm_sales_details
),
silver_demographics AS (
  SELECT CASE WHEN upper(substring(cid, 1, 3)) = 'NAS' THEN substring(cid, 4) ELSE cid END AS cid,
         CASE WHEN bdate <= CURRENT_DATE THEN bdate END AS bdate,
         CASE WHEN upper(trim(gen)) IN ('F', 'FEMALE') THEN 'Female'
              WHEN upper(trim(gen)) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen
  FROM erp_cust_az12
),
silver_locations AS (
  SELECT replace(cid, '-', '') AS cid,
         CASE WHEN trim(cntry) IS NULL OR trim(cntry) = '' THEN 'n/a'
              WHEN upper(trim(cntry)) = 'DE' THEN 'Germany'
              WHEN upper(trim(cntry)) IN ('US', 'USA') THEN 'United States'
              ELSE trim(cntry) END AS cntry
  FROM erp_loc_a101
),
silver_categories AS (
  SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2
)"""

GOLD_CTES = """
dim_customers_base AS (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
         c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
         CASE WHEN c.cst_gndr IS NOT NULL AND c.cst_gndr <> 'n/a' THEN c.cst_gndr
              ELSE coalesce(d.gen, 'n/a') END AS gender,
         d.bdate AS birth_date, c.cst_create_date AS create_date
  FROM silver_customers c
  LEFT JOIN silver_demographics d ON upper(rtrim(c.cst_key)) = upper(rtrim(d.cid))
  LEFT JOIN silver_locations l ON upper(rtrim(c.cst_key)) = upper(rtrim(l.cid))
),
dim_customers AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST,
           first_name NULLS FIRST, last_name NULLS FIRST, country NULLS FIRST, marital_status NULLS FIRST,
           gender NULLS FIRST, birth_date NULLS FIRST, create_date NULLS FIRST) AS BIGINT) AS customer_key,
         *
  FROM dim_customers_base
),
dim_products_base AS (
  SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
         p.cat_id AS category_id, k.cat AS category, k.subcat AS subcategory, k.maintenance,
         p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
  FROM silver_products p
  LEFT JOIN silver_categories k ON upper(rtrim(p.cat_id)) = upper(rtrim(k.id))
  WHERE p.prd_end_dt IS NULL
),
dim_products AS (
  SELECT CAST(row_number() OVER (ORDER BY start_date NULLS FIRST, product_number NULLS FIRST,
           product_id NULLS FIRST, product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST,
           subcategory NULLS FIRST, maintenance NULLS FIRST, cost NULLS FIRST,
           product_line NULLS FIRST) AS BIGINT) AS product_key,
         *
  FROM dim_products_base
),
fact_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key,
         s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
         s.sls_sales AS sales, s.sls_quantity AS quantity, s.sls_price AS price
  FROM silver_sales s
  LEFT JOIN dim_products p ON upper(rtrim(s.sls_prd_key)) = upper(rtrim(p.product_number))
  LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
),
fact_wide AS (
  SELECT f.*, c.customer_number, c.country, c.gender, c.marital_status, c.birth_date,
         p.category, p.cost AS product_cost
  FROM fact_sales f
  LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
  LEFT JOIN dim_products p ON f.product_key = p.product_key
)"""

STAR_CTES = "WITH " + SILVER_CTES.strip() + "," + GOLD_CTES


def _star(select: str) -> str:
    return STAR_CTES + "\n" + select.strip()


SILVER_CUSTOMERS = _star("SELECT * FROM silver_customers")
SILVER_PRODUCTS = _star("SELECT * FROM silver_products")
SILVER_SALES = _star("SELECT * FROM silver_sales")
SILVER_DEMOGRAPHICS = _star("SELECT * FROM silver_demographics")
SILVER_LOCATIONS = _star("SELECT * FROM silver_locations")
SILVER_CATEGORIES = _star("SELECT * FROM silver_categories")

DIM_CUSTOMERS = _star("SELECT * FROM dim_customers")
DIM_PRODUCTS = _star("SELECT * FROM dim_products")
FACT_SALES = _star("SELECT * FROM fact_sales")

SALES_BY_COUNTRY_CATEGORY = _star("""
SELECT country, category, CAST(sum(sales) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(count(*) AS BIGINT) AS line_count
FROM fact_wide GROUP BY country, category
""")

SALES_BY_MONTH = _star("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       CAST(sum(sales) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS customers,
       CAST(count(DISTINCT order_number) AS BIGINT) AS orders
FROM fact_sales GROUP BY 1
""")

CATEGORY_SALES_BY_YEAR = _star("""
, yearly AS (
  SELECT category, CAST(year(order_date) AS INTEGER) AS year, CAST(sum(sales) AS BIGINT) AS total_sales
  FROM fact_wide WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT y.category, y.year, y.total_sales, p.total_sales AS previous_sales,
       CASE WHEN p.total_sales IS NOT NULL AND p.total_sales <> 0 AND y.total_sales IS NOT NULL
            THEN CAST(y.total_sales - p.total_sales AS DOUBLE) / CAST(p.total_sales AS DOUBLE) END AS growth
FROM yearly y LEFT JOIN yearly p
  ON y.category IS NOT DISTINCT FROM p.category AND p.year = y.year - 1
""")

RUNNING_SALES_BY_MONTH = _star("""
, monthly AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
         CAST(coalesce(sum(sales), 0) AS BIGINT) AS total_sales
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT month, total_sales,
       CAST(sum(total_sales) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS BIGINT) AS running_total
FROM monthly
""")

CUSTOMER_SALES_SUMMARY = _star("""
SELECT customer_key, any_value(customer_number) AS customer_number,
       CAST(count(DISTINCT order_number) AS BIGINT) AS orders,
       CAST(sum(sales) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       min(order_date) AS first_order, max(order_date) AS last_order,
       CAST((year(max(order_date)) - year(min(order_date))) * 12
            + month(max(order_date)) - month(min(order_date)) AS INTEGER) AS lifespan_months
FROM fact_wide WHERE customer_key IS NOT NULL GROUP BY customer_key
""")

CATEGORY_REVENUE_SHARE = _star("""
, per_cat AS (
  SELECT category, CAST(coalesce(sum(sales), 0) AS BIGINT) AS total_sales FROM fact_wide GROUP BY 1)
SELECT category, total_sales,
       CASE WHEN sum(total_sales) OVER () <> 0
            THEN CAST(total_sales AS DOUBLE) / CAST(sum(total_sales) OVER () AS DOUBLE) END AS share
FROM per_cat
""")

EXPLAIN_SALES_CHANGE = _star("""
, yearly AS (
  SELECT product_key, category, year(order_date) AS y, coalesce(sum(sales), 0) AS s, coalesce(sum(quantity), 0) AS u
  FROM fact_wide WHERE product_key IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL)
, compared AS (
  SELECT coalesce(a.category, b.category) AS category, CAST(coalesce(a.y, b.y + 1) AS INTEGER) AS year,
         coalesce(a.s, 0) - coalesce(b.s, 0) AS change, a.u AS u1, b.u AS u0, a.s / a.u AS p1, b.s / b.u AS p0,
         coalesce(a.u > 0 AND b.u > 0, false) AS priced, a.y IS NOT NULL AS has_now, b.y IS NOT NULL AS has_old
  FROM yearly a FULL JOIN yearly b ON a.product_key = b.product_key AND a.y = b.y + 1)
SELECT category, year, CAST(sum(change) AS BIGINT) AS sales_change,
       coalesce(sum((p1 - p0) * u1) FILTER (priced), 0) AS price_effect,
       coalesce(sum((u1 - u0) * p0) FILTER (priced), 0) AS volume_effect,
       CAST(coalesce(sum(change) FILTER (NOT priced), 0) AS DOUBLE) AS range_effect
FROM compared GROUP BY category, year HAVING bool_or(has_now) AND bool_or(has_old)
""")

GROSS_MARGIN_BY_CATEGORY = _star("""
, per_cat AS (
  SELECT category, CAST(coalesce(sum(sales), 0) AS BIGINT) AS revenue,
         CAST(coalesce(sum(CAST(quantity AS BIGINT) * CAST(product_cost AS BIGINT)), 0) AS BIGINT) AS cost
  FROM fact_wide GROUP BY 1)
SELECT category, revenue, cost, revenue - cost AS margin FROM per_cat
""")

ORDER_SUMMARY = _star("""
SELECT order_number, CAST(count(*) AS BIGINT) AS line_count, CAST(sum(sales) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, min(order_date) AS order_date,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS customers
FROM fact_sales GROUP BY order_number
""")

FULFILLMENT_TIMES = _star("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       avg(date_diff('day', order_date, shipping_date)) AS avg_ship_days,
       CAST(max(date_diff('day', order_date, shipping_date)) AS INTEGER) AS max_ship_days,
       avg(date_diff('day', order_date, due_date)) AS avg_due_days
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
""")

LATE_SHIPMENTS = _star("""
SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date,
       CAST(date_diff('day', due_date, shipping_date) AS INTEGER) AS days_late
FROM fact_sales
WHERE shipping_date IS NOT NULL AND due_date IS NOT NULL AND shipping_date > due_date
""")

SALES_BY_CUSTOMER_PROFILE = _star("""
SELECT gender, marital_status, CAST(count(DISTINCT customer_key) AS BIGINT) AS customers,
       CAST(sum(sales) AS BIGINT) AS total_sales
FROM fact_wide WHERE customer_key IS NOT NULL GROUP BY 1, 2
""")

NEW_CUSTOMERS_BY_MONTH = _star("""
, firsts AS (
  SELECT customer_key, CAST(date_trunc('month', min(order_date)) AS DATE) AS month
  FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1)
SELECT month, CAST(count(*) AS BIGINT) AS new_customers FROM firsts GROUP BY 1
""")

COHORT_RETENTION = _star("""
, active AS (
  SELECT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS order_month
  FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
cohorts AS (SELECT customer_key, min(order_month) AS cohort FROM active GROUP BY 1),
sizes AS (SELECT cohort, CAST(count(*) AS BIGINT) AS cohort_size FROM cohorts GROUP BY 1)
SELECT c.cohort,
       CAST((year(a.order_month) - year(c.cohort)) * 12 + month(a.order_month) - month(c.cohort)
            AS INTEGER) AS months_since,
       CAST(count(DISTINCT a.customer_key) AS BIGINT) AS active_customers,
       any_value(s.cohort_size) AS cohort_size
FROM active a JOIN cohorts c USING (customer_key) JOIN sizes s ON s.cohort = c.cohort
GROUP BY 1, 2
""")


def _string_columns() -> dict[str, list[str]]:
    from strata.sources.schemas import RAW_DDL, RAW_TABLES
    out = {}
    for table in RAW_TABLES:
        cols = [part.strip().split(" ")[0] for part in RAW_DDL[table].split(",")
                if part.strip().split(" ")[1] == "string"]
        out[table] = cols
    return out


CHECK_CUSTOMER_ID_KEYS = """
SELECT cst_id, CAST(count(*) AS BIGINT) AS row_count FROM crm_cust_info
GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
"""

CHECK_PRODUCT_ID_KEYS = """
SELECT prd_id, CAST(count(*) AS BIGINT) AS row_count FROM crm_prd_info
GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL
"""

CHECK_UNTRIMMED_TEXT = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, {col} AS value, "
    f"CAST(count(*) AS BIGINT) AS row_count FROM {table} WHERE {col} <> trim({col}) GROUP BY {col}"
    for table, cols in _string_columns().items() for col in cols)

CHECK_PRODUCT_COSTS = """
SELECT prd_id, prd_key, prd_cost FROM crm_prd_info WHERE prd_cost < 0 OR prd_cost IS NULL
"""

CHECK_PRODUCT_DATE_ORDER = """
SELECT prd_id, prd_key, prd_start_dt, prd_end_dt FROM crm_prd_info WHERE prd_end_dt < prd_start_dt
"""

CHECK_SALES_DATE_ORDER = """
SELECT * FROM crm_sales_details WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
"""

CHECK_INT_DATES = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(nullif({c}, 0) AS INTEGER) AS value, "
    f"CAST(count(*) AS BIGINT) AS row_count FROM crm_sales_details "
    f"WHERE {c} <= 0 OR length(CAST({c} AS VARCHAR)) <> 8 OR {c} < 19000101 OR {c} > 20500101 "
    f"GROUP BY 1, 2"
    for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt"))

CHECK_BIRTH_DATES = """
SELECT DISTINCT bdate FROM erp_cust_az12 WHERE bdate < DATE '1924-01-01' OR bdate > CURRENT_DATE
"""

CHECK_SALES_MEASURES = """
SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM crm_sales_details
WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0 OR sls_sales <> sls_quantity * sls_price
"""

CHECK_KEY_SEPARATORS = _star("SELECT cid FROM silver_locations WHERE cid LIKE '%-%'")

DUPLICATE_SALES_LINES = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales,
       sls_quantity, sls_price, CAST(count(*) AS BIGINT) AS copies
FROM crm_sales_details GROUP BY ALL HAVING count(*) > 1
"""

PRODUCTS_WITH_SALES = """
SELECT prd_id, prd_key FROM crm_prd_info p
WHERE EXISTS (SELECT 1 FROM crm_sales_details s
              WHERE upper(rtrim(s.sls_prd_key)) = upper(rtrim(substring(p.prd_key, 7))))
"""

ORPHAN_REFERENCES = _star("""
SELECT 'product_category' AS relation, cat_id AS ref_key, CAST(count(*) AS BIGINT) AS row_count
FROM silver_products p
WHERE NOT EXISTS (SELECT 1 FROM silver_categories k WHERE upper(rtrim(k.id)) = upper(rtrim(p.cat_id)))
GROUP BY cat_id
UNION ALL
SELECT 'sales_product', sls_prd_key, CAST(count(*) AS BIGINT) FROM silver_sales s
WHERE NOT EXISTS (SELECT 1 FROM silver_products p WHERE upper(rtrim(p.prd_key)) = upper(rtrim(s.sls_prd_key)))
GROUP BY sls_prd_key
UNION ALL
SELECT 'sales_customer', CAST(sls_cust_id AS VARCHAR), CAST(count(*) AS BIGINT) FROM silver_sales s
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_id = s.sls_cust_id)
GROUP BY sls_cust_id
UNION ALL
SELECT 'demographics_customer', cid, CAST(count(*) AS BIGINT) FROM silver_demographics d
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE upper(rtrim(c.cst_key)) = upper(rtrim(d.cid)))
GROUP BY cid
UNION ALL
SELECT 'location_customer', cid, CAST(count(*) AS BIGINT) FROM silver_locations l
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE upper(rtrim(c.cst_key)) = upper(rtrim(l.cid)))
GROUP BY cid
""")

SUGGEST_ORPHAN_MATCHES = ORPHAN_REFERENCES.replace("SELECT 'product_category' AS relation", """
, orphans AS (SELECT 'product_category' AS relation""", 1) + """)
, referred AS (
  SELECT 'product_category' AS relation, id AS v FROM silver_categories
  UNION ALL SELECT 'sales_product', prd_key FROM silver_products
  UNION ALL SELECT 'sales_customer', CAST(cst_id AS VARCHAR) FROM silver_customers
  UNION ALL SELECT 'demographics_customer', cst_key FROM silver_customers
  UNION ALL SELECT 'location_customer', cst_key FROM silver_customers)
, pairs AS (
  SELECT DISTINCT o.relation, o.ref_key, upper(rtrim(r.v)) AS v, levenshtein(upper(rtrim(o.ref_key)), upper(rtrim(r.v))) AS d
  FROM orphans o JOIN referred r ON o.relation = r.relation AND levenshtein(upper(rtrim(o.ref_key)), upper(rtrim(r.v))) <= 3)
, nearest AS (
  SELECT relation, ref_key, d, count(*) AS n, min(v) AS v,
         row_number() OVER (PARTITION BY relation, ref_key ORDER BY d) AS turn
  FROM pairs GROUP BY relation, ref_key, d)
SELECT o.relation, o.ref_key, o.row_count, CAST(d AS INTEGER) AS edits, coalesce(n, 0) AS candidates,
       CASE WHEN n = 1 THEN v END AS suggested_key
FROM orphans o LEFT JOIN nearest n ON o.relation = n.relation AND o.ref_key = n.ref_key AND turn = 1
"""

CHECK_SURROGATE_KEYS = _star("""
SELECT 'customers' AS dimension, customer_key AS surrogate_key, CAST(count(*) AS BIGINT) AS duplicate_count
FROM dim_customers GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'products', product_key, CAST(count(*) AS BIGINT) FROM dim_products GROUP BY 2 HAVING count(*) > 1
""")

CHECK_DIMENSION_FANOUT = _star("""
SELECT 'customers' AS dimension, CAST(customer_id AS VARCHAR) AS business_key,
       CAST(count(*) AS BIGINT) AS row_count
FROM dim_customers GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'products', product_number, CAST(count(*) AS BIGINT) FROM dim_products GROUP BY 2 HAVING count(*) > 1
""")

CHECK_FACT_ORPHANS = _star("""
SELECT 'products' AS dimension, f.* FROM fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM dim_products d WHERE d.product_key = f.product_key)
UNION ALL
SELECT 'customers', f.* FROM fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM dim_customers d WHERE d.customer_key = f.customer_key)
""")

PROFILE_CODE_DOMAINS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
    f"CAST(count(*) AS BIGINT) AS row_count FROM {t} GROUP BY {c}"
    for t, cols in {"crm_cust_info": ["cst_material_status", "cst_gndr"], "crm_prd_info": ["prd_line"],
                    "erp_cust_az12": ["gen"], "erp_loc_a101": ["cntry"],
                    "erp_px_cat_g1v2": ["cat", "subcat", "maintenance"]}.items()
    for c in cols)

PROFILE_COUNTRY_MAPPING = """
SELECT cntry AS raw_country,
       CASE WHEN trim(cntry) IS NULL OR trim(cntry) = '' THEN 'n/a'
            WHEN upper(trim(cntry)) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry)) IN ('US', 'USA') THEN 'United States'
            ELSE trim(cntry) END AS country,
       CAST(count(*) AS BIGINT) AS row_count
FROM erp_loc_a101 GROUP BY cntry
"""

PROFILE_ERP_GENDER_MAPPING = """
SELECT gen AS raw_gender,
       CASE WHEN upper(trim(gen)) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen)) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gender,
       CAST(count(*) AS BIGINT) AS row_count
FROM erp_cust_az12 GROUP BY gen
"""

PROFILE_GENDER_RESOLUTION = _star("""
SELECT c.cst_gndr AS crm_gender, d.gen AS erp_gender,
       CASE WHEN c.cst_gndr IS NOT NULL AND c.cst_gndr <> 'n/a' THEN c.cst_gndr
            ELSE coalesce(d.gen, 'n/a') END AS gender,
       CAST(count(*) AS BIGINT) AS row_count
FROM silver_customers c LEFT JOIN silver_demographics d ON upper(rtrim(c.cst_key)) = upper(rtrim(d.cid))
GROUP BY 1, 2, 3
""")

PREVIEW_MEASURE_REPAIR = """
SELECT sls_sales, sls_quantity, sls_price,
       TRY_CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                 THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT)) ELSE sls_sales END AS INTEGER) AS new_sales,
       CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
                 THEN sls_sales // nullif(sls_quantity, 0) ELSE sls_price END AS INTEGER) AS new_price
FROM (SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM crm_sales_details
      WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
         OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0 OR sls_sales <> sls_quantity * sls_price)
"""

PREVIEW_PRODUCT_VALIDITY = """
SELECT prd_id, prd_key, prd_start_dt, prd_end_dt,
       CAST(lead(prd_start_dt) OVER (PARTITION BY upper(rtrim(prd_key))
                                     ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST) AS DATE) - 1
         AS derived_end_dt
FROM crm_prd_info
"""

SEARCH_CUSTOMER_KEYS = """
SELECT cid, CAST(count(*) AS BIGINT) AS row_count FROM erp_cust_az12 WHERE cid ILIKE 'NAS%' GROUP BY cid
"""

PRODUCT_COST_HISTORY = """
SELECT prd_id, replace(substring(prd_key, 1, 5), '-', '_') AS cat_id, substring(prd_key, 7) AS prd_key,
       CAST(row_number() OVER w AS INTEGER) AS version_no,
       CAST(prd_start_dt AS DATE) AS prd_start_dt,
       CAST(lead(prd_start_dt) OVER w AS DATE) - 1 AS prd_end_dt,
       CAST(coalesce(prd_cost, 0) AS INTEGER) AS prd_cost,
       CAST(lag(coalesce(prd_cost, 0)) OVER w AS INTEGER) AS previous_cost,
       CAST(coalesce(prd_cost, 0) - lag(coalesce(prd_cost, 0)) OVER w AS INTEGER) AS cost_change
FROM crm_prd_info
WINDOW w AS (PARTITION BY upper(rtrim(prd_key)) ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST)
"""

SALES_WITH_PRODUCT_VERSION = _star("""
SELECT s.sls_ord_num, s.sls_prd_key, s.sls_cust_id, s.sls_order_dt, s.sls_sales, s.sls_quantity,
       s.sls_price, p.prd_id, p.prd_cost, p.prd_start_dt
FROM silver_sales s LEFT JOIN silver_products p
  ON upper(rtrim(s.sls_prd_key)) = upper(rtrim(p.prd_key))
 AND p.prd_start_dt <= s.sls_order_dt AND (p.prd_end_dt IS NULL OR p.prd_end_dt >= s.sls_order_dt)
""")

APPROX_TOP_PRODUCTS = """
SELECT sls_prd_key, CAST(count(*) AS BIGINT) AS approx_lines FROM crm_sales_details
WHERE sls_prd_key IS NOT NULL GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM crm_sales_details)
"""

SALES_BY_AGE_BAND = _star("""
, aged AS (
  SELECT *, CAST(year(CURRENT_DATE) - year(birth_date)
                 - CASE WHEN month(CURRENT_DATE) < month(birth_date)
                          OR (month(CURRENT_DATE) = month(birth_date) AND day(CURRENT_DATE) < day(birth_date))
                        THEN 1 ELSE 0 END AS INTEGER) AS age
  FROM fact_wide WHERE customer_key IS NOT NULL)
SELECT CASE WHEN age IS NOT NULL
            THEN CAST(CAST(floor(age / 10) * 10 AS INTEGER) AS VARCHAR) || '-'
                 || CAST(CAST(floor(age / 10) * 10 + 9 AS INTEGER) AS VARCHAR) END AS age_band,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS customers,
       CAST(sum(sales) AS BIGINT) AS total_sales, CAST(count(*) AS BIGINT) AS line_count
FROM aged GROUP BY 1
""")

SCORE_CUSTOMERS = _star("""
, customers AS (
  SELECT customer_key, date_diff('day', max(order_date), CURRENT_DATE) AS recency_days,
         count(DISTINCT order_number) AS orders, CAST(coalesce(sum(sales), 0) AS BIGINT) AS total_sales
  FROM fact_sales WHERE customer_key IS NOT NULL AND order_date <= CURRENT_DATE GROUP BY 1)
SELECT c.customer_key, d.customer_number, c.recency_days, c.orders, c.total_sales,
       1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // count(*) OVER () AS spend_score
FROM customers c LEFT JOIN dim_customers d USING (customer_key)
""")

CLASSIFY_PRODUCTS_ABC = _star("""
, products AS (
  SELECT p.product_key, any_value(p.product_number) AS product_number, CAST(coalesce(sum(f.sales), 0) AS BIGINT) AS total_sales
  FROM dim_products p LEFT JOIN fact_sales f USING (product_key) GROUP BY 1)
, shares AS (
  SELECT *, CAST(coalesce(sum(total_sales) OVER (ORDER BY total_sales DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            AS DOUBLE) / nullif(sum(total_sales) OVER (), 0) AS share_above
  FROM products)
SELECT *, CASE WHEN share_above < 0.8 THEN 'A' WHEN share_above < 0.95 THEN 'B' ELSE 'C' END AS abc_class FROM shares
""")

EXPLAIN_SALES_TOTAL = _star("""
, matched AS (
  SELECT coalesce(sls_sales, 0) AS s,
         greatest(1, (SELECT count(*) FROM dim_products p WHERE upper(rtrim(p.product_number)) = upper(rtrim(sls_prd_key)))) AS p,
         greatest(1, (SELECT count(*) FROM dim_customers c WHERE c.customer_id = sls_cust_id)) AS c
  FROM silver_sales)
, steps AS (
  SELECT 'raw' AS step, count(*) AS line_count, sum(sls_sales) AS sales FROM crm_sales_details
  UNION ALL SELECT 'repaired', 0, (SELECT coalesce(sum(s), 0) FROM matched) - (SELECT coalesce(sum(sls_sales), 0) FROM crm_sales_details)
  UNION ALL SELECT 'product_matches', sum(p - 1), sum((p - 1) * s) FROM matched
  UNION ALL SELECT 'customer_matches', sum(p * (c - 1)), sum(p * (c - 1) * s) FROM matched
  UNION ALL SELECT 'gold', count(*), sum(sales) FROM fact_sales)
SELECT step, CAST(coalesce(line_count, 0) AS BIGINT) AS line_count, CAST(coalesce(sales, 0) AS BIGINT) AS sales FROM steps
""")

AUDIT_NOT_IN_CHECKS = _star("""
, refs AS (
  SELECT 'product_category' AS relation, upper(rtrim(cat_id)) AS k FROM silver_products
  UNION ALL SELECT 'sales_product', upper(rtrim(sls_prd_key)) FROM silver_sales
  UNION ALL SELECT 'sales_customer', CAST(sls_cust_id AS VARCHAR) FROM silver_sales
  UNION ALL SELECT 'demographics_customer', upper(rtrim(cid)) FROM silver_demographics
  UNION ALL SELECT 'location_customer', upper(rtrim(cid)) FROM silver_locations)
, referred AS (
  SELECT 'product_category' AS relation, upper(rtrim(id)) AS k FROM silver_categories
  UNION ALL SELECT 'sales_product', upper(rtrim(prd_key)) FROM silver_products
  UNION ALL SELECT 'sales_customer', CAST(cst_id AS VARCHAR) FROM silver_customers
  UNION ALL SELECT unnest(['demographics_customer', 'location_customer']), upper(rtrim(cst_key)) FROM silver_customers)
, keys AS (SELECT DISTINCT relation, k FROM referred WHERE k IS NOT NULL)
, nulls AS (SELECT relation, count(*) FILTER (k IS NULL) AS n FROM referred GROUP BY 1)
SELECT r.relation, coalesce(any_value(nulls.n), 0) AS referred_nulls,
       CASE WHEN any_value(nulls.n) IS NULL THEN count(*) WHEN any_value(nulls.n) > 0 THEN 0
            ELSE count(*) FILTER (r.k IS NOT NULL AND keys.k IS NULL) END AS listed_rows,
       count(*) FILTER (keys.k IS NULL) AS orphan_rows
FROM refs r LEFT JOIN keys ON r.relation = keys.relation AND r.k = keys.k LEFT JOIN nulls ON nulls.relation = r.relation
GROUP BY r.relation
""")

_FACTS_BY_MONTH = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS n, CAST(coalesce(sum(sales), 0) AS BIGINT) AS sales
FROM fact_sales GROUP BY 1
"""
# The star built without and with the extract's lines among the raw sales.
PUBLISH_SALES_EXTRACT = f"""
WITH before AS ({_star(_FACTS_BY_MONTH)}), after AS ({_star(_FACTS_BY_MONTH).replace(
    "FROM crm_sales_details",
    f"FROM (SELECT * FROM crm_sales_details UNION ALL SELECT * EXCLUDE (line_no) FROM ({PARSE_SALES_EXTRACT}))")})
SELECT a.month, a.n - coalesce(b.n, 0) AS added_lines, coalesce(b.sales, 0) AS sales_before, a.sales AS sales_after
FROM after a LEFT JOIN before b ON a.month IS NOT DISTINCT FROM b.month
WHERE a.n > coalesce(b.n, 0)
"""

BASKET_PAIRS = """
WITH lines AS (SELECT DISTINCT sls_ord_num AS o, upper(rtrim(sls_prd_key)) AS p FROM crm_sales_details
               WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders
FROM lines a JOIN lines b ON a.o = b.o AND a.p < b.p GROUP BY 1, 2 HAVING count(*) >= 2
"""

# Without the surrogate keys, whose order within a refresh is open.
REGISTER_SURROGATE_KEYS = """
SELECT 'customers' AS dimension, CAST(cst_id AS VARCHAR) AS business_key,
       min(CASE WHEN cst_create_date IS NULL OR cst_create_date < DATE '2023-01-01' THEN 1 ELSE 2 END) AS first_refresh
FROM crm_cust_info WHERE cst_id IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'products', upper(rtrim(prd_key)),
       min(CASE WHEN prd_start_dt IS NULL OR prd_start_dt < DATE '2023-01-01' THEN 1 ELSE 2 END)
FROM crm_prd_info WHERE prd_key IS NOT NULL GROUP BY 2
"""
