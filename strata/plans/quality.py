"""Data-quality checks on the bronze, silver and gold layers, and the combined report.

Each check returns the offending rows (or values with their counts) as a
DataFrame; an empty result means the check passes.  Checks that count per
value aggregate before they join: referring values are grouped first
(partial aggregation collapses a hot key inside each input partition) and
only the grouped values meet the referenced keys, so a key carrying a third
of all rows never lands whole in one task.

:func:`quality_report` runs every check of a suite and returns one row per
(suite, table, check) with its violation count and a pass flag.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.cleanse import conform_key, split_product_number
from strata.operators.relational import DEFAULT_BROADCAST_ROWS, lookup_join, sort_rows
from strata.operators.similar import nearest_texts
from strata.plans.gold import Star

OLDEST_BIRTH_DATE = _dt.date(1924, 1, 1)
INT_DATE_LOW, INT_DATE_HIGH = 19000101, 20500101
SALES_COLUMNS = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
                 "sls_due_dt", "sls_sales", "sls_quantity", "sls_price"]


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Key values on more than one row, plus NULL when any row lacks the key, with row counts."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
            .filter((F.col("row_count") > 1) | F.col(key).isNull()))


def check_customer_id_keys(customers: DataFrame) -> DataFrame:
    return check_primary_key(customers, "cst_id")


def check_product_id_keys(products: DataFrame) -> DataFrame:
    return check_primary_key(products, "prd_id")


def _edge_spaced_values(df: DataFrame, table_name: str, side: str = "both") -> DataFrame:
    """(table_name, column_name, value) for every string value with edge spaces, one scan."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not cols:
        return None
    strip = {"both": F.trim, "leading": F.ltrim, "trailing": F.rtrim}[side]
    items = F.array(*[
        F.when(F.col(c) != strip(F.col(c)),
               F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c in cols])
    return (df.select(F.explode(F.filter(items, lambda x: x.isNotNull())).alias("x"))
            .select(F.lit(table_name).alias("table_name"), "x.column_name", "x.value"))


def check_untrimmed_text(tables: Mapping[str, DataFrame], side: str = "both") -> DataFrame:
    """Text values with leading or trailing spaces, per table and column, with row counts.

    ``side`` is 'both' (default), 'leading' or 'trailing'.
    """
    parts = [p for name, df in tables.items() if (p := _edge_spaced_values(df, name, side)) is not None]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))


def check_product_costs(products: DataFrame) -> DataFrame:
    """Product versions whose cost is negative or missing (zero passes)."""
    return (products.filter((F.col("prd_cost") < 0) | F.col("prd_cost").isNull())
            .select("prd_id", "prd_key", "prd_cost"))


def check_product_date_order(products: DataFrame) -> DataFrame:
    """Product versions that end before they start; NULL ends and starts pass."""
    return (products.filter(F.col("prd_end_dt") < F.col("prd_start_dt"))
            .select("prd_id", "prd_key", "prd_start_dt", "prd_end_dt"))


def check_sales_date_order(sales: DataFrame) -> DataFrame:
    """Sales lines ordered after they were shipped or due (NULL comparisons pass)."""
    late = (F.col("sls_order_dt") > F.col("sls_ship_dt")) | (F.col("sls_order_dt") > F.col("sls_due_dt"))
    return sales.filter(F.coalesce(late, F.lit(False))).select(*SALES_COLUMNS)


def invalid_int_date(c) -> Column:
    """An integer date that is 0 or negative, not 8 characters long, or out of range."""
    col = F.col(c) if isinstance(c, str) else c
    return ((col <= 0) | (F.length(col.cast("string")) != 8)
            | (col < INT_DATE_LOW) | (col > INT_DATE_HIGH))


def check_int_dates(sales: DataFrame,
                    columns=("sls_order_dt", "sls_ship_dt", "sls_due_dt")) -> DataFrame:
    """Invalid integer dates per column and value (0 shown as NULL), with row counts."""
    items = F.array(*[
        F.when(invalid_int_date(c), F.struct(F.lit(c).alias("column_name"),
                                             F.nullif(F.col(c), F.lit(0)).alias("value")))
        for c in columns])
    flagged = sales.select(F.explode(F.filter(items, lambda x: x.isNotNull())).alias("x"))
    return (flagged.groupBy(F.col("x.column_name").alias("column_name"), F.col("x.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("row_count")))


def check_birth_dates(demographics: DataFrame, as_of: _dt.date) -> DataFrame:
    """Distinct birth dates before 1924-01-01 or after ``as_of``."""
    bad = (F.col("bdate") < F.lit(OLDEST_BIRTH_DATE)) | (F.col("bdate") > F.lit(as_of))
    return demographics.filter(bad).select("bdate").distinct()


def inconsistent_measures(sales="sls_sales", qty="sls_quantity", price="sls_price") -> Column:
    """Sales differs from quantity times price (no absolute value), or any value missing or not positive."""
    s, q, p = F.col(sales), F.col(qty), F.col(price)
    return (s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0)
            | (s != q.cast("bigint") * p))


def check_sales_measures(sales: DataFrame) -> DataFrame:
    """Distinct inconsistent, missing or non-positive (sales, quantity, price) triples."""
    return (sales.filter(inconsistent_measures())
            .select("sls_sales", "sls_quantity", "sls_price").distinct())


def check_key_separators(locations: DataFrame) -> DataFrame:
    """Location customer keys that still contain a hyphen."""
    return locations.filter(F.col("cid").contains("-")).select("cid")


def duplicate_sales_lines(sales: DataFrame) -> DataFrame:
    """Sales lines whose nine columns repeat exactly, with the number of copies.

    A count per fingerprint, which needs far less memory than whole lines do, finds
    the lines that may repeat; only those are compared in full.
    """
    fingerprint = F.xxhash64(*SALES_COLUMNS)
    repeated = (sales.groupBy(fingerprint.alias("fingerprint")).agg(F.count(F.lit(1)).alias("lines"))
                .filter(F.col("lines") > 1).select("fingerprint").checkpoint(eager=True))
    candidates = lookup_join(sales, repeated, fingerprint, "fingerprint").filter(F.col("fingerprint").isNotNull())
    return (candidates.groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def products_with_sales(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Raw product versions whose product number occurs in the sales lines.

    The sales side is reduced to its distinct conformed product keys first.
    """
    sold = sales.select(conform_key("sls_prd_key").alias("__k")).distinct()
    return (products.join(sold, conform_key(split_product_number("prd_key")) == F.col("__k"), "left_semi")
            .select("prd_id", "prd_key"))


ORPHAN_TABLES = {
    "product_category": "crm_prd_info", "sales_product": "crm_sales_details",
    "sales_customer": "crm_sales_details", "demographics_customer": "erp_cust_az12",
    "location_customer": "erp_loc_a101",
}
# The silver columns that refer to another table, and what they refer to.
REFERRING = {
    "crm_prd_info": {"product_category": "cat_id"},
    "crm_sales_details": {"sales_product": "sls_prd_key", "sales_customer": "sls_cust_id"},
    "erp_cust_az12": {"demographics_customer": "cid"},
    "erp_loc_a101": {"location_customer": "cid"},
}
REFERRED = {
    "erp_px_cat_g1v2": {"product_category": "id"},
    "crm_prd_info": {"sales_product": "prd_key"},
    "crm_cust_info": {"sales_customer": "cst_id", "demographics_customer": "cst_key", "location_customer": "cst_key"},
}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def relation_values(tables: Mapping[str, DataFrame], columns: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """The values on one side of every relation as (relation, value) with row counts; one scan per table."""
    return _union([
        tables[table].select(F.inline(F.array(*[
            F.struct(F.lit(relation).alias("relation"), F.col(column).cast("string").alias("value"))
            for relation, column in relations.items()])))
        for table, relations in columns.items()]).groupBy("relation", "value").agg(F.count(F.lit(1)).alias("row_count"))


def checked_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every referring silver value of every relation with its row count and whether it is ``matched``.

    Text compares ignoring case and trailing spaces; NULL matches nothing.
    """
    keys = (relation_values(tables, REFERRED).select(F.col("relation").alias("to"), conform_key("value").alias("key"))
            .dropna().distinct())
    refs = relation_values(tables, REFERRING)
    return (refs.join(keys, (F.col("relation") == F.col("to")) & (conform_key("value") == F.col("key")), "left")
            .select("relation", F.col("value").alias("ref_key"), "row_count", F.col("key").isNotNull().alias("matched")))


def orphan_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Referring silver values with no match: products without category, sales without product or
    customer, demographics and locations without CRM customer."""
    return checked_references(tables).filter(~F.col("matched")).drop("matched")


def suggest_orphan_matches(tables: Mapping[str, DataFrame], max_edits: int = 3) -> DataFrame:
    """The existing key that each orphan most likely stands for, to repair mistyped references after review.

    Keys compare ignoring case and trailing spaces.  ``edits`` tells how far the
    nearest key is and ``candidates`` how many keys are as near; only a single one
    is suggested.  Orphans that are NULL or more than ``max_edits`` away from every
    key have no candidates.
    """
    orphans = orphan_references(tables).withColumn("text", conform_key("ref_key")).checkpoint(eager=True)
    keys = relation_values(tables, REFERRED).select(F.col("relation").alias("group"), conform_key("value").alias("text"))
    near = nearest_texts(orphans.withColumnRenamed("relation", "group"), keys, max_edits).withColumnRenamed("group", "relation")
    return orphans.join(near, ["relation", "text"], "left").select(
        "relation", "ref_key", "row_count", "edits", F.coalesce("candidates", F.lit(0).cast("bigint")).alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("nearest")).alias("suggested_key"))


def audit_not_in_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """What each reference check lists when written with ``NOT IN``, beside the orphans there are.

    A NULL among the referred values silences such a check; without any referred
    row it lists everything.
    """
    referred = relation_values(tables, REFERRED).groupBy("relation").agg(
        F.sum("row_count").alias("referred_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("row_count"))), F.lit(0)).alias("referred_nulls"))

    def rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("row_count"))), F.lit(0))

    found = checked_references(tables).groupBy("relation").agg(
        rows(F.lit(True)).alias("all_rows"), rows(~F.col("matched")).alias("orphan_rows"),
        rows(~F.col("matched") & F.col("ref_key").isNotNull()).alias("unmatched_rows"))
    every = referred.sparkSession.createDataFrame([(r,) for r in ORPHAN_TABLES], "relation string")
    listed = (F.when(F.col("referred_rows").isNull(), F.col("all_rows")).when(F.col("referred_nulls") > 0, F.lit(0))
              .otherwise(F.col("unmatched_rows")))
    none = F.lit(0).cast("bigint")
    return (every.join(referred, "relation", "left").join(found, "relation", "left")
            .select("relation", F.coalesce("referred_nulls", none).alias("referred_nulls"),
                    F.coalesce(listed, none).alias("listed_rows"), F.coalesce("orphan_rows", none).alias("orphan_rows")))


def silver_violations(tables: Mapping[str, DataFrame], as_of: _dt.date) -> DataFrame:
    """Every silver row with each check that it fails, sorted by table, check and business key (NULLs first).

    ``record`` shows the whole row as JSON.
    """
    late = (F.col("sls_order_dt") > F.col("sls_ship_dt")) | (F.col("sls_order_dt") > F.col("sls_due_dt"))
    birth = (F.col("bdate") < F.lit(OLDEST_BIRTH_DATE)) | (F.col("bdate") > F.lit(as_of))
    business_keys = {"crm_cust_info": "cst_key", "crm_prd_info": "prd_key", "crm_sales_details": "sls_ord_num",
                     "erp_cust_az12": "cid", "erp_loc_a101": "cid", "erp_px_cat_g1v2": "id"}
    row_checks = {
        "crm_prd_info": {"cost": F.col("prd_cost").isNull() | (F.col("prd_cost") < 0),
                         "date_order": F.col("prd_end_dt") < F.col("prd_start_dt")},
        "crm_sales_details": {"date_order": late, "measures": inconsistent_measures()},
        "erp_cust_az12": {"birth_date": birth},
        "erp_loc_a101": {"separator": F.col("cid").contains("-")},
    }
    listed = None
    for table, business_key in business_keys.items():
        df = tables[table]
        texts = [F.col(f.name) for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        untrimmed = F.array_contains(F.array(*[F.coalesce(c.startswith(" ") | c.endswith(" "), F.lit(False))
                                               for c in texts]), True)
        checks = {"untrimmed": untrimmed} | row_checks.get(table, {})
        record = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("record")
        if unique := {"crm_cust_info": "cst_id", "crm_prd_info": "prd_id"}.get(table):
            repeated = check_primary_key(df, unique).dropna().select(F.col(unique).alias("repeated"))
            df = lookup_join(df, repeated, unique, "repeated")
            checks["key"] = F.col(unique).isNull() | F.col("repeated").isNotNull()
        failed = F.array_compact(F.array(*[F.when(flag, F.lit(name)) for name, flag in checks.items()]))
        rows = df.select(F.lit(table).alias("table_name"), F.explode(failed).alias("check_name"),
                         F.col(business_key).alias("business_key"), record)
        listed = rows if listed is None else listed.unionByName(rows)
    return sort_rows(listed, [F.col("table_name"), F.col("check_name"), F.col("business_key")])


def check_surrogate_keys(star: Star) -> DataFrame:
    """Surrogate keys that repeat within a dimension (none for a correct build)."""
    def dup(df, key, label):
        return (df.groupBy(F.col(key).alias("surrogate_key")).agg(F.count(F.lit(1)).alias("duplicate_count"))
                .filter(F.col("duplicate_count") > 1)
                .select(F.lit(label).alias("dimension"), "surrogate_key", "duplicate_count"))
    return dup(star.dim_customers, "customer_key", "customers").unionByName(
        dup(star.dim_products, "product_key", "products"))


def check_dimension_fanout(star: Star) -> DataFrame:
    """Business keys on more than one dimension row after the lookups were joined."""
    def fan(df, key, label):
        return (df.groupBy(F.col(key).cast("string").alias("business_key"))
                .agg(F.count(F.lit(1)).alias("row_count")).filter(F.col("row_count") > 1)
                .select(F.lit(label).alias("dimension"), "business_key", "row_count"))
    return fan(star.dim_customers, "customer_id", "customers").unionByName(
        fan(star.dim_products, "product_number", "products"))


FACT_COLUMNS = ["order_number", "product_key", "customer_key", "order_date", "shipping_date",
                "due_date", "sales", "quantity", "price"]


def check_fact_orphans(star: Star) -> DataFrame:
    """Fact rows whose product or customer key has no dimension row (NULL keys included).

    Beyond the broadcast limit only the distinct fact keys meet the dimension.
    If all of them are there, the orphans are the facts without a key; else
    those without a match are looked up from the fact rows.
    """
    def orphan(key, dim, label):
        keys, fact = dim.select(key), star.fact_sales
        if _small(dim, star):
            rows = fact.join(F.broadcast(keys), key, "left_anti")
        else:
            unmatched = (fact.select(key).dropna().distinct().join(keys, key, "left_anti")
                         .withColumnRenamed(key, "unmatched").checkpoint(eager=True))
            rows = (star.facts_without(key) if unmatched.isEmpty() else lookup_join(fact, unmatched, key, "unmatched")
                    .filter(F.col(key).isNull() | F.col("unmatched").isNotNull()))
        return rows.select(F.lit(label).alias("dimension"), *FACT_COLUMNS)
    return orphan("product_key", star.dim_products, "products").unionByName(
        orphan("customer_key", star.dim_customers, "customers"))


def _small(dim: DataFrame, star: Star) -> bool:
    rows = star.product_rows if dim is star.dim_products else star.customer_rows
    return rows <= DEFAULT_BROADCAST_ROWS


def _per_table(suites: list[str], check: str, counts: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Report rows of a check whose ``violations`` are counted per table or relation in ``column``.

    Several values may share a table; tables without rows report 0.
    """
    expected = counts.sparkSession.createDataFrame(
        [(suite, *pair) for suite in suites for pair in mapping.items()], "suite string, __v string, table_name string")
    return (expected.join(counts, F.col("__v") == F.col(column), "left").groupBy("suite", "table_name")
            .agg(F.coalesce(F.sum("violations"), F.lit(0)).cast("bigint").alias("violations"))
            .select("suite", "table_name", F.lit(check).alias("check_name"), "violations"))


def _rows_per(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("violations"))


def _one_scan(suite: str, table: str, df: DataFrame, row_checks: Mapping[str, Column],
              value_checks: Mapping[str, list[tuple[Column, Column]]]) -> DataFrame:
    """Several checks of one table in a single scan, one report row each.

    ``row_checks`` count the rows they flag, ``value_checks`` the distinct values
    of pairs (flag, value).  Only flagged values leave the scan.
    """
    def item(check: str, flag: Column, value: Column) -> Column:
        return F.when(flag, F.struct(F.lit(check).alias("check_name"), value.cast("string").alias("value")))

    items = [item(check, flag, F.lit(None)) for check, flag in row_checks.items()]
    items += [item(check, flag, value) for check, pairs in value_checks.items() for flag, value in pairs]
    found = (df.select(F.inline(F.array_compact(F.array(*items)))).groupBy("check_name", "value")
             .agg(F.count(F.lit(1)).alias("rows")))
    counted = F.sum(F.when(F.col("check_name").isin(list(row_checks)), F.col("rows")).otherwise(F.lit(1)))
    expected = df.sparkSession.createDataFrame([(c,) for c in [*row_checks, *value_checks]], "check_name string")
    return (expected.join(found.groupBy("check_name").agg(counted.alias("violations")), "check_name", "left")
            .select(F.lit(suite).alias("suite"), F.lit(table).alias("table_name"), "check_name",
                    F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")))


def layer_checks(suite: str, tables: Mapping[str, DataFrame], as_of: _dt.date) -> list[DataFrame]:
    """The checks of the bronze or silver suite as report rows, without those between tables.

    All checks of a table share one scan, but for repeated ids.
    """
    late = (F.col("sls_order_dt") > F.col("sls_ship_dt")) | (F.col("sls_order_dt") > F.col("sls_due_dt"))
    bad_birth = (F.col("bdate") < F.lit(OLDEST_BIRTH_DATE)) | (F.col("bdate") > F.lit(as_of))
    row_checks = {
        "crm_prd_info": {"check_product_costs": (F.col("prd_cost") < 0) | F.col("prd_cost").isNull(),
                         "check_product_date_order": F.col("prd_end_dt") < F.col("prd_start_dt")},
        "crm_sales_details": {"check_sales_date_order": late},
    }
    value_checks = {
        "crm_sales_details": {"check_sales_measures": [
            (inconsistent_measures(), F.struct("sls_sales", "sls_quantity", "sls_price"))]},
        "erp_cust_az12": {"check_birth_dates": [(bad_birth, F.col("bdate"))]},
    }
    if suite == "bronze":
        value_checks["crm_sales_details"]["check_int_dates"] = [
            (invalid_int_date(c), F.struct(F.lit(c), F.nullif(F.col(c), F.lit(0))))
            for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")]
    else:
        row_checks["erp_loc_a101"] = {"check_key_separators": F.col("cid").contains("-")}
    rows = []
    for table, df in tables.items():
        texts = [F.col(f.name) for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        untrimmed = [(c != F.trim(c), F.struct(F.lit(i), c)) for i, c in enumerate(texts)]
        rows.append(_one_scan(suite, table, df, row_checks.get(table, {}),
                              value_checks.get(table, {}) | {"check_untrimmed_text": untrimmed}))
    for table, check, repeated in (
            ("crm_cust_info", "check_customer_id_keys", check_customer_id_keys(tables["crm_cust_info"])),
            ("crm_prd_info", "check_product_id_keys", check_product_id_keys(tables["crm_prd_info"]))):
        rows.append(_per_table([suite], check, _rows_per(repeated.select(F.lit(table).alias("table")), "table"),
                               "table", {table: table}))
    return rows


def fact_orphan_counts(star: Star) -> DataFrame:
    """How many fact rows lack a row in each dimension; both dimensions in one pass over the fact."""
    keys = {"customers": ("customer_key", star.dim_customers), "products": ("product_key", star.dim_products)}
    refs = (star.fact_sales.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("dimension"), F.col(key).alias("key")) for name, (key, _) in keys.items()])))
        .groupBy("dimension", "key").agg(F.count(F.lit(1)).alias("violations")))
    known = _union([dim.select(F.lit(name).alias("dimension"), F.col(key).alias("key")) for name, (key, dim) in keys.items()])
    return refs.join(known, ["dimension", "key"], "left_anti").groupBy("dimension").agg(F.sum("violations").alias("violations"))


def gold_checks(star: Star) -> list[DataFrame]:
    dims = {"customers": "dim_customers", "products": "dim_products"}
    return [_per_table(["gold"], check, counts, "dimension", dims) for check, counts in (
        ("check_surrogate_keys", _rows_per(check_surrogate_keys(star), "dimension")),
        ("check_dimension_fanout", _rows_per(check_dimension_fanout(star), "dimension")),
        ("check_fact_orphans", fact_orphan_counts(star)))]


def quality_report(bronze: Mapping[str, DataFrame], silver: Mapping[str, DataFrame], star: Star,
                   as_of: _dt.date) -> DataFrame:
    """One row per (suite, table, check): violations and whether the check passed.

    References are checked on the conformed silver keys and stand in both suites.
    """
    orphans = _rows_per(orphan_references(silver), "relation")
    report = _union([*layer_checks("bronze", bronze, as_of), *layer_checks("silver", silver, as_of),
                     _per_table(["bronze", "silver"], "orphan_references", orphans, "relation", ORPHAN_TABLES),
                     *gold_checks(star)])
    return report.select("suite", "table_name", "check_name", "violations",
                         (F.col("violations") == 0).alias("passed"))
