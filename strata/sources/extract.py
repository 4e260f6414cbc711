"""Parsing of text sales extracts: comma-separated lines with nine positional fields.

A line is well formed when, after dropping one carriage return at its end,
it splits on every comma into exactly nine fields and fields 3 to 9 are
each empty or an optional minus sign followed by digits that fit the
field's type (field 3 ``bigint``, fields 4 to 9 ``int``).  Quotes are
ordinary characters and text keeps its padding.  Every data line lands in
exactly one of two outputs: typed rows, or the quarantine with a reason
('field_count' or 'bad_number') and the first offending field.

All of it is column expressions over the line (``split``, ``rlike``,
``try_cast``), evaluated inside the scan's stage: no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Positional fields of a sales line and their types.
SALES_FIELDS = [
    ("sls_ord_num", "string"), ("sls_prd_key", "string"), ("sls_cust_id", "bigint"),
    ("sls_order_dt", "int"), ("sls_ship_dt", "int"), ("sls_due_dt", "int"),
    ("sls_sales", "int"), ("sls_quantity", "int"), ("sls_price", "int"),
]
FIELD_COUNT = len(SALES_FIELDS)
INTEGER_TEXT = r"^-?[0-9]+\z"


def _fields(line: Column) -> Column:
    body = F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)
    return F.split(body, ",", -1)


def _field_ok(field: Column, dtype: str) -> Column:
    return (field == F.lit("")) | (field.rlike(INTEGER_TEXT) & field.try_cast(dtype).isNotNull())


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``__fields`` (the split line), ``reason`` and ``field`` (NULL for well-formed lines).

    ``lines`` needs the columns ``line_no`` and ``line``.
    """
    fields = _fields(F.col("line"))
    first_bad = F.coalesce(*[
        F.when(~_field_ok(fields[i], dtype), F.lit(i + 1))
        for i, (_, dtype) in enumerate(SALES_FIELDS) if dtype != "string"])
    wrong_count = F.size(fields) != F.lit(FIELD_COUNT)
    reason = (F.when(wrong_count, F.lit("field_count"))
              .when(first_bad.isNotNull(), F.lit("bad_number")))
    field = F.when(~wrong_count, first_bad).cast("int")
    return lines.select("*", fields.alias("__fields"), reason.alias("reason"), field.alias("field"))


def typed_rows(classified: DataFrame) -> DataFrame:
    """Well-formed lines as typed sales rows with their ``line_no`` (empty field = NULL)."""
    cols = [F.col("line_no")]
    for i, (name, dtype) in enumerate(SALES_FIELDS):
        raw = F.col("__fields")[i]
        value = F.when(raw != F.lit(""), raw if dtype == "string" else raw.cast(dtype))
        cols.append(value.cast(dtype).alias(name))
    return classified.filter(F.col("reason").isNull()).select(*cols)


def quarantined(classified: DataFrame) -> DataFrame:
    """Malformed lines exactly as given, with the reason and the first offending field."""
    return classified.filter(F.col("reason").isNotNull()).select("line_no", "line", "reason", "field")


def data_lines(extract: DataFrame, header_line_no: int | None = None) -> DataFrame:
    """The extract without its header line (the smallest ``line_no`` unless given)."""
    if header_line_no is None:
        header_line_no = extract.agg(F.min("line_no")).first()[0]
    if header_line_no is None:
        return extract
    return extract.filter(F.col("line_no") != F.lit(header_line_no))


def parse_sales_extract(extract: DataFrame, header_line_no: int | None = None) -> DataFrame:
    """Typed sales rows of the well-formed data lines."""
    return typed_rows(classify_lines(data_lines(extract, header_line_no)))


def quarantine_sales_extract(extract: DataFrame, header_line_no: int | None = None) -> DataFrame:
    """The malformed data lines with reason and offending field."""
    return quarantined(classify_lines(data_lines(extract, header_line_no)))
