"""Runnable jobs: each takes a session and the folder of raw tables and returns a DataFrame.

These are the entry points a scheduler or a notebook calls.  Jobs that
write tables (silver, gold, loads) write into a fresh warehouse below the
session's ``spark.checkpoint.dir`` unless a :class:`Warehouse` is passed,
and return what they wrote, read back by name.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import baskets as B
from strata.plans import erasure as E
from strata.plans import gold as G
from strata.plans import key_register as K
from strata.plans import reports as R
from strata.plans import pipeline as L
from strata.plans import publishing as Pb
from strata.plans import profiles as P
from strata.plans import quality as Qc
from strata.plans import reconciliation as Rc
from strata.plans import scoring as Sc
from strata.plans import silver as S
from strata.plans.dictionary import data_dictionary as data_dictionary_of
from strata.plans.forecast import forecast_category_sales as forecast_sales
from strata.plans.forecast import predict_customer_sales as predict_sales
from strata.session import now, run_concurrently, today
from strata.sources import extract as X
from strata.sources.schemas import RAW_DDL, RAW_TABLES
from strata.sources.tables import read_raw, read_raw_tables
from strata.sources.warehouse import Warehouse


def _silver_job(spark: SparkSession, source_dir: str, table: str, as_of, load_ts,
                warehouse: Warehouse | None) -> DataFrame:
    wh = warehouse or Warehouse.scratch(spark, f"silver_{table}")
    built = S.SILVER_BUILDERS[table](read_raw(spark, source_dir, table), as_of or today(),
                                     load_ts or now())
    return wh.full_refresh(built, "silver", table)


def silver_customers(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None,
                     load_ts: _dt.datetime | None = None, warehouse: Warehouse | None = None) -> DataFrame:
    """Write silver CRM customers (latest version per id, trimmed, decoded)."""
    return _silver_job(spark, source_dir, "crm_cust_info", as_of, load_ts, warehouse)


def silver_products(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None,
                    load_ts: _dt.datetime | None = None, warehouse: Warehouse | None = None) -> DataFrame:
    """Write silver CRM product versions (split key, default cost, derived end dates)."""
    return _silver_job(spark, source_dir, "crm_prd_info", as_of, load_ts, warehouse)


def silver_sales(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None,
                 load_ts: _dt.datetime | None = None, warehouse: Warehouse | None = None) -> DataFrame:
    """Write silver CRM sales lines (real dates, repaired amounts and prices)."""
    return _silver_job(spark, source_dir, "crm_sales_details", as_of, load_ts, warehouse)


def silver_demographics(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None,
                        load_ts: _dt.datetime | None = None, warehouse: Warehouse | None = None) -> DataFrame:
    """Write silver ERP demographics (conformed key, plausible birth date, gender)."""
    return _silver_job(spark, source_dir, "erp_cust_az12", as_of, load_ts, warehouse)


def silver_locations(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None,
                     load_ts: _dt.datetime | None = None, warehouse: Warehouse | None = None) -> DataFrame:
    """Write silver ERP locations (conformed key, normalised country)."""
    return _silver_job(spark, source_dir, "erp_loc_a101", as_of, load_ts, warehouse)


def silver_categories(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None,
                      load_ts: _dt.datetime | None = None, warehouse: Warehouse | None = None) -> DataFrame:
    """Write silver ERP product categories (unchanged copy)."""
    return _silver_job(spark, source_dir, "erp_px_cat_g1v2", as_of, load_ts, warehouse)


def _gold_table(spark: SparkSession, source_dir: str, table: str, as_of, warehouse) -> DataFrame:
    wh = warehouse or Warehouse.scratch(spark, f"gold_{table}")
    star = G.star_from_raw(spark, source_dir, as_of)
    return wh.full_refresh(star.tables()[table], "gold", table)


def dim_customers(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None,
                  warehouse: Warehouse | None = None) -> DataFrame:
    """Publish the customer dimension with gap-free surrogate keys."""
    wh = warehouse or Warehouse.scratch(spark, "gold_dim_customers")
    as_of, ts = as_of or today(), now()
    dim = G.dim_customers(
        S.silver_customers(_raw(spark, source_dir, "crm_cust_info"), ts),
        S.silver_demographics(_raw(spark, source_dir, "erp_cust_az12"), as_of, ts),
        S.silver_locations(_raw(spark, source_dir, "erp_loc_a101"), ts))
    return wh.full_refresh(dim, "gold", "dim_customers")


def dim_products(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None,
                 warehouse: Warehouse | None = None) -> DataFrame:
    """Publish the product dimension (current versions) with gap-free surrogate keys."""
    wh = warehouse or Warehouse.scratch(spark, "gold_dim_products")
    ts = now()
    dim = G.dim_products(S.silver_products(_raw(spark, source_dir, "crm_prd_info"), ts),
                         S.silver_categories(_raw(spark, source_dir, "erp_px_cat_g1v2"), ts))
    return wh.full_refresh(dim, "gold", "dim_products")


def fact_sales(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None,
               warehouse: Warehouse | None = None) -> DataFrame:
    """Publish the sales fact keyed by the dimensions' surrogate keys."""
    return _gold_table(spark, source_dir, "fact_sales", as_of, warehouse)


def sales_by_country_category(spark: SparkSession, source_dir: str,
                              as_of: _dt.date | None = None) -> DataFrame:
    """Flagship report: sales, quantity and lines per customer country and product category."""
    return G.sales_by_country_category_from(G.star_from_raw(spark, source_dir, as_of))


def _report(fn, spark: SparkSession, source_dir: str, as_of) -> DataFrame:
    return fn(G.star_from_raw(spark, source_dir, as_of))


def sales_by_month(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Monthly sales, quantity, distinct customers and orders."""
    return _report(R.sales_by_month, spark, source_dir, as_of)


def category_sales_by_year(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Yearly sales per category with the previous year's total and growth."""
    return _report(R.category_sales_by_year, spark, source_dir, as_of)


def running_sales_by_month(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Monthly sales with a running total."""
    return _report(R.running_sales_by_month, spark, source_dir, as_of)


def customer_sales_summary(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Per-customer orders, sales, first and last order and lifespan."""
    return _report(R.customer_sales_summary, spark, source_dir, as_of)


def top_products_by_category(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Five best-selling products per category with competition ranks."""
    return _report(R.top_products_by_category, spark, source_dir, as_of)


def category_revenue_share(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Each category's share of all sales."""
    return _report(R.category_revenue_share, spark, source_dir, as_of)


def gross_margin_by_category(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Revenue, cost of goods and margin per category."""
    return _report(R.gross_margin_by_category, spark, source_dir, as_of)


def order_summary(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """One row per order: lines, amount, quantity, date, customers."""
    return _report(R.order_summary, spark, source_dir, as_of)


def fulfillment_times(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Average and longest shipping and due days per order month."""
    return _report(R.fulfillment_times, spark, source_dir, as_of)


def late_shipments(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Sales lines shipped after their due date."""
    return _report(R.late_shipments, spark, source_dir, as_of)


def sales_by_customer_profile(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Sales and buying customers per gender and marital status."""
    return _report(R.sales_by_customer_profile, spark, source_dir, as_of)


def new_customers_by_month(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Customers by the month of their first order."""
    return _report(R.new_customers_by_month, spark, source_dir, as_of)


def cohort_retention(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Active customers per first-order cohort and month since."""
    return _report(R.cohort_retention, spark, source_dir, as_of)


def approx_customers_by_country(spark: SparkSession, source_dir: str,
                                as_of: _dt.date | None = None) -> DataFrame:
    """Estimated distinct buying customers per country."""
    return _report(R.approx_customers_by_country, spark, source_dir, as_of)


def approx_sales_quantiles(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Estimated median and 90th percentile of line sales per category."""
    return _report(R.approx_sales_quantiles, spark, source_dir, as_of)


def score_customers(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Every buying customer scored by recency, frequency and spend."""
    as_of = as_of or today()
    return Sc.score_customers(G.star_from_raw(spark, source_dir, as_of), as_of)


def classify_products_abc(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Every current product in class A, B or C by its part in total sales."""
    return _report(Sc.classify_products_abc, spark, source_dir, as_of)


def forecast_category_sales(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Monthly sales forecast per category for a year, with a backtest on the last twelve months."""
    as_of = as_of or today()
    return forecast_sales(G.star_from_raw(spark, source_dir, as_of), as_of)


def explain_sales_change(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Changes in yearly sales per category by price, volume and range."""
    return R.explain_sales_change(G.star_from_raw(spark, source_dir, as_of))


def predict_customer_sales(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Expected sales of every customer in the next twelve months, with a backtest."""
    as_of = as_of or today()
    return predict_sales(G.star_from_raw(spark, source_dir, as_of), as_of)


def explain_sales_total(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """What repairs and repeated matches add on the way from the raw to the gold sales total."""
    silver = _silver_tables(spark, source_dir, as_of)
    return Rc.explain_sales_total(_raw(spark, source_dir, "crm_sales_details"), silver["crm_sales_details"],
                                  G.build_star(silver))


def basket_pairs(spark: SparkSession, source_dir: str, min_orders: int = 2) -> DataFrame:
    """Product pairs bought together, with the number of orders that hold both."""
    return B.basket_pairs(S.silver_sales(_raw(spark, source_dir, "crm_sales_details"), now()), min_orders)


def register_surrogate_keys(spark: SparkSession, source_dir: str, first_until: _dt.date = _dt.date(2023, 1, 1),
                            warehouse: Warehouse | None = None) -> DataFrame:
    """Register the keys of the rows dated before ``first_until`` or undated, then those of all rows."""
    wh = warehouse or Warehouse.scratch(spark, "key_register")
    customers, products = _raw(spark, source_dir, "crm_cust_info"), _raw(spark, source_dir, "crm_prd_info")
    earlier = [df.filter(F.col(date).isNull() | (F.col(date) < F.lit(first_until)))
               for df, date in ((customers, "cst_create_date"), (products, "prd_start_dt"))]
    K.register_keys(wh, K.business_keys(*earlier), "1")
    register = K.register_keys(wh, K.business_keys(customers, products), "2")
    return register.select("dimension", "business_key", "surrogate_key", F.col("refresh").cast("int").alias("first_refresh"))


# ---------------------------------------------------------------- quality checks

def _raw(spark, source_dir, table):
    return read_raw(spark, source_dir, table)


def _silver_tables(spark: SparkSession, source_dir: str, as_of, load_ts=None) -> dict[str, DataFrame]:
    return S.build_silver(read_raw_tables(spark, source_dir), as_of or today(), load_ts or now())


def check_customer_id_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids that repeat or are missing in the raw CRM customers."""
    return Qc.check_customer_id_keys(_raw(spark, source_dir, "crm_cust_info"))


def check_product_id_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product version ids that repeat or are missing in the raw CRM products."""
    return Qc.check_product_id_keys(_raw(spark, source_dir, "crm_prd_info"))


def check_untrimmed_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text values with edge spaces across all raw tables."""
    return Qc.check_untrimmed_text(read_raw_tables(spark, source_dir))


def check_product_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw product versions with a negative or missing cost."""
    return Qc.check_product_costs(_raw(spark, source_dir, "crm_prd_info"))


def check_product_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw product versions that end before they start."""
    return Qc.check_product_date_order(_raw(spark, source_dir, "crm_prd_info"))


def check_sales_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales lines ordered after they were shipped or due."""
    return Qc.check_sales_date_order(_raw(spark, source_dir, "crm_sales_details"))


def check_int_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invalid integer dates in the raw sales lines."""
    return Qc.check_int_dates(_raw(spark, source_dir, "crm_sales_details"))


def check_birth_dates(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Implausibly old or future birth dates in the raw ERP demographics."""
    return Qc.check_birth_dates(_raw(spark, source_dir, "erp_cust_az12"), as_of or today())


def check_sales_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inconsistent, missing or non-positive sales measure triples."""
    return Qc.check_sales_measures(_raw(spark, source_dir, "crm_sales_details"))


def check_key_separators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver location keys that still contain a hyphen."""
    return Qc.check_key_separators(S.silver_locations(_raw(spark, source_dir, "erp_loc_a101"), now()))


def duplicate_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales lines sent more than once, with their copy counts."""
    return Qc.duplicate_sales_lines(_raw(spark, source_dir, "crm_sales_details"))


def products_with_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw product versions whose product number occurs in the sales lines."""
    return Qc.products_with_sales(_raw(spark, source_dir, "crm_prd_info"),
                                  _raw(spark, source_dir, "crm_sales_details"))


def orphan_references(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Silver keys that refer to nothing, per relation and value."""
    return Qc.orphan_references(_silver_tables(spark, source_dir, as_of))


def suggest_orphan_matches(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None, max_edits: int = 3) -> DataFrame:
    """The existing key that each orphan most likely stands for."""
    return Qc.suggest_orphan_matches(_silver_tables(spark, source_dir, as_of), max_edits)


def audit_not_in_checks(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Which reference checks written with NOT IN find nothing because of a NULL."""
    return Qc.audit_not_in_checks(_silver_tables(spark, source_dir, as_of))


def check_surrogate_keys(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Repeated surrogate keys in the dimensions."""
    return Qc.check_surrogate_keys(G.star_from_raw(spark, source_dir, as_of))


def check_dimension_fanout(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Business keys repeated in a dimension after its lookups."""
    return Qc.check_dimension_fanout(G.star_from_raw(spark, source_dir, as_of))


def check_fact_orphans(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Fact rows whose surrogate keys have no dimension row."""
    return Qc.check_fact_orphans(G.star_from_raw(spark, source_dir, as_of))


def list_silver_violations(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Silver rows that still fail a check after cleansing, sorted for review."""
    as_of = as_of or today()
    return Qc.silver_violations(_silver_tables(spark, source_dir, as_of), as_of)


def quality_report(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None,
                   warehouse: Warehouse | None = None) -> DataFrame:
    """Run every check on bronze, silver and gold; write and return the report table."""
    as_of = as_of or today()
    raw = read_raw_tables(spark, source_dir)
    silver = S.build_silver(raw, as_of, now())
    star = G.build_star(silver)
    report = Qc.quality_report(raw, silver, star, as_of)
    wh = warehouse or Warehouse.scratch(spark, "quality_report")
    return wh.full_refresh(report, "audit", "quality_report")


# ---------------------------------------------------------------- profiles and previews

def profile_code_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct values and counts of every coded raw column."""
    return P.profile_code_domains(read_raw_tables(spark, source_dir))


def profile_country_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw country spellings beside their cleansed country."""
    return P.profile_country_mapping(_raw(spark, source_dir, "erp_loc_a101"))


def profile_erp_gender_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw ERP gender spellings beside their normalised value."""
    return P.profile_erp_gender_mapping(_raw(spark, source_dir, "erp_cust_az12"))


def profile_gender_resolution(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """CRM gender, ERP gender and the resolved dimension gender, with counts."""
    silver = _silver_tables(spark, source_dir, as_of)
    return P.profile_gender_resolution(silver["crm_cust_info"], silver["erp_cust_az12"])


def preview_measure_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inconsistent raw measure triples beside their repaired sales and price."""
    return P.preview_measure_repair(_raw(spark, source_dir, "crm_sales_details"))


def preview_product_validity(spark: SparkSession, source_dir: str, keys=None) -> DataFrame:
    """Raw product versions (all, or those of ``keys``) beside their derived end dates."""
    return P.preview_product_validity(_raw(spark, source_dir, "crm_prd_info"), keys)


def search_customer_keys(spark: SparkSession, source_dir: str, pattern: str = "NAS%") -> DataFrame:
    """ERP demographic customer keys matching a wildcard pattern (default: the NAS-prefixed ones)."""
    return P.search_customer_keys(_raw(spark, source_dir, "erp_cust_az12"), pattern)


def approx_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs and estimated distinct values of every raw column."""
    return P.approx_column_profile(read_raw_tables(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products on at least 1% of all sales lines, with line counts."""
    return P.approx_top_products(_raw(spark, source_dir, "crm_sales_details"))


def product_cost_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Version numbers and cost changes along each product's history."""
    return P.product_cost_history(_raw(spark, source_dir, "crm_prd_info"))


def sales_with_product_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines with the product version valid on their order date."""
    ts = now()
    return P.sales_with_product_version(S.silver_sales(_raw(spark, source_dir, "crm_sales_details"), ts),
                                        S.silver_products(_raw(spark, source_dir, "crm_prd_info"), ts))


# ---------------------------------------------------------------- sales extracts

def parse_sales_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed sales rows of the well-formed lines of the sales extract."""
    return X.parse_sales_extract(_raw(spark, source_dir, "crm_sales_extract"))


def reconcile_sales_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order of the sales extract: new, resent or changed against the lines already loaded."""
    return Rc.reconcile_sales_extract(parse_sales_extract(spark, source_dir), _raw(spark, source_dir, "crm_sales_details"))


def quarantine_sales_extract(spark: SparkSession, source_dir: str,
                             warehouse: Warehouse | None = None) -> DataFrame:
    """Write the malformed extract lines, with reason and field, to a reject table and return it."""
    wh = warehouse or Warehouse.scratch(spark, "quarantine")
    rejects = X.quarantine_sales_extract(_raw(spark, source_dir, "crm_sales_extract"))
    return wh.full_refresh(rejects, "bronze", "crm_sales_extract_rejects")


# ---------------------------------------------------------------- layer loads

def load_silver(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None,
                load_ts: _dt.datetime | None = None, warehouse: Warehouse | None = None) -> DataFrame:
    """Refresh all six silver tables, reading the raw tables as bronze; returns row counts."""
    wh = warehouse or Warehouse.scratch(spark, "load_silver")
    return L.load_silver(wh, as_of or today(), load_ts or now(), bronze=read_raw_tables(spark, source_dir))


def build_gold(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None,
               load_ts: _dt.datetime | None = None, warehouse: Warehouse | None = None) -> DataFrame:
    """Load silver from the raw tables, then publish the gold star schema; returns gold row counts."""
    wh = warehouse or Warehouse.scratch(spark, "build_gold")
    L.load_silver(wh, as_of or today(), load_ts or now(), bronze=read_raw_tables(spark, source_dir))
    return L.build_gold(wh)


def append_sales_extract(spark: SparkSession, source_dir: str, load_ts: _dt.datetime | None = None,
                         warehouse: Warehouse | None = None) -> DataFrame:
    """Seed silver sales from the raw sales lines, then append the sales extract exactly once."""
    wh = warehouse or Warehouse.scratch(spark, "append_extract")
    ts = load_ts or now()
    L.seed_silver_sales(wh, _raw(spark, source_dir, "crm_sales_details"), ts)
    return L.append_sales_extract(wh, _raw(spark, source_dir, "crm_sales_extract"), ts)


def _built_warehouse(spark: SparkSession, source_dir: str, label: str, as_of, load_ts, warehouse) -> Warehouse:
    """A warehouse whose silver and gold layers are built from the raw tables."""
    wh = warehouse or Warehouse.scratch(spark, label)
    L.load_silver(wh, as_of or today(), load_ts or now(), bronze=read_raw_tables(spark, source_dir))
    L.build_gold(wh)
    return wh


def publish_sales_extract(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None,
                          load_ts: _dt.datetime | None = None, warehouse: Warehouse | None = None) -> DataFrame:
    """Build silver and gold, then take the sales extract through both; returns the months it changed."""
    wh = _built_warehouse(spark, source_dir, "publish", as_of, load_ts, warehouse)
    extract = _raw(spark, source_dir, "crm_sales_extract")
    return Pb.publish_sales_extract(wh, extract, L.extract_batch_id(extract), load_ts or now())


def _three_layers(spark: SparkSession, source_dir: str, label: str, as_of: _dt.date, warehouse: Warehouse | None) -> Warehouse:
    """A warehouse that holds the raw tables as bronze, and silver and gold built from them."""
    wh = warehouse or Warehouse.scratch(spark, label)
    wh.declare_tables("bronze", {table: RAW_DDL[table] for table in RAW_TABLES})
    raw = read_raw_tables(spark, source_dir)
    run_concurrently({t: (lambda t=t: wh.full_refresh(raw[t], "bronze", t)) for t in raw})
    L.load_silver(wh, as_of, now())
    L.build_gold(wh)
    return wh


def data_dictionary(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None,
                    warehouse: Warehouse | None = None) -> DataFrame:
    """Write all tables of the three layers with their declared columns and document every column."""
    return data_dictionary_of(_three_layers(spark, source_dir, "dictionary", as_of or today(), warehouse))


def erase_inactive_customers(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None,
                             keep_days: int = E.KEEP_DAYS, warehouse: Warehouse | None = None) -> DataFrame:
    """Build all three layers, then erase the personal data of customers inactive for ``keep_days``."""
    as_of = as_of or today()
    return E.erase_inactive_customers(_three_layers(spark, source_dir, "erasure", as_of, warehouse), as_of, keep_days)


def sales_by_age_band(spark: SparkSession, source_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Sales, lines and buying customers per ten-year customer age band at ``as_of``."""
    as_of = as_of or today()
    return R.sales_by_age_band(G.star_from_raw(spark, source_dir, as_of), as_of)
