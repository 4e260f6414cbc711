"""Column-level cleansing and conforming rules.

Every function takes and returns a ``Column`` built from
``pyspark.sql.functions``, so the rules run inside whole-stage codegen.
Text comparisons follow the source system, which ignores letter case and
trailing spaces: codes are normalised with ``trim``/``upper`` before they are
decoded and join keys are compared through :func:`conform_key`.
``F.trim`` removes spaces (U+0020) only; tabs and carriage returns stay.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "n/a"

# Decoding tables of the CRM and ERP codes, as the source rules define them.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
CRM_GENDER = {"F": "Female", "M": "Male"}
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "other Sales", "T": "Touring"}
COUNTRY_CODES = {"DE": "Germany", "US": "United States", "USA": "United States"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def conform_key(c) -> Column:
    """Comparison form of a text key: upper case, trailing spaces removed."""
    return F.upper(F.rtrim(_col(c)))


def trim_text(c) -> Column:
    """Strip spaces from both ends; NULL stays NULL."""
    return F.trim(_col(c))


def decode(c, mapping: Mapping[str, str], default: str = NOT_AVAILABLE) -> Column:
    """Decode a code after trimming and upper-casing it.

    Anything not in ``mapping`` -- NULL and blank included -- gives ``default``.
    """
    norm = F.upper(F.trim(_col(c)))
    expr = None
    for code, label in mapping.items():
        cond = norm == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def decode_marital_status(c) -> Column:
    return decode(c, MARITAL_STATUS)


def decode_gender_code(c) -> Column:
    """CRM gender: only the one-letter codes are known (the word gives n/a)."""
    return decode(c, CRM_GENDER)


def decode_gender_synonyms(c) -> Column:
    """ERP gender: one-letter codes and the spelt-out words."""
    return decode(c, ERP_GENDER)


def decode_product_line(c) -> Column:
    return decode(c, PRODUCT_LINE)


def normalize_country(c) -> Column:
    """Country codes to names; blank or NULL to n/a; other values trimmed as typed."""
    t = F.trim(_col(c))
    expr = F.when(t.isNull() | (t == F.lit("")), F.lit(NOT_AVAILABLE))
    for code, name in COUNTRY_CODES.items():
        expr = expr.when(F.upper(t) == F.lit(code), F.lit(name))
    return expr.otherwise(t)


def split_category_id(c) -> Column:
    """Category id: first five characters of the compound key, '-' to '_'."""
    return F.translate(F.substring(_col(c), 1, 5), "-", "_")


def split_product_number(c) -> Column:
    """Product number: the compound key from character 7 on ('' when shorter)."""
    return F.substr(_col(c), F.lit(7))


def strip_prefix(c, prefix: str = "NAS") -> Column:
    """Remove ``prefix`` once when the value starts with it in any letter case."""
    col = _col(c)
    return F.when(
        F.upper(F.substring(col, 1, len(prefix))) == F.lit(prefix.upper()),
        F.substr(col, F.lit(len(prefix) + 1)),
    ).otherwise(col)


def remove_separator(c, sep: str = "-") -> Column:
    """Remove every occurrence of ``sep``; NULL stays NULL."""
    return F.replace(_col(c), F.lit(sep), F.lit(""))


def default_if_null(c, value=0) -> Column:
    return F.coalesce(_col(c), F.lit(value))


def sentinel_to_null(c, value=0) -> Column:
    return F.nullif(_col(c), F.lit(value))


def timestamp_to_date(c) -> Column:
    return _col(c).cast("date")


def int_to_date(c, strict: bool = False) -> Column:
    """``yyyymmdd`` integer to a date.

    NULL when the value is 0, when its decimal text is not 8 characters long
    (sign included) or when it is no calendar date.  With ``strict`` an
    8-character value that is no calendar date raises an error instead.
    Computed with integer arithmetic and an explicit month-length check rather
    than by parsing text: a positive 8-digit value has a 4-digit year, so
    ``make_date`` only sees valid dates.
    """
    v = _col(c)
    year = F.floor(v / 10000).cast("int")
    month = (F.floor(v / 100) % 100).cast("int")
    day = (v % 100).cast("int")
    month_length = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    valid = ((v >= F.lit(10_000_000)) & (v <= F.lit(99_999_999))
             & (month >= 1) & (month <= 12) & (day >= 1) & (day <= month_length))
    result = F.when(valid, F.make_date(year, month, day))
    if strict:
        eight_long = (v != F.lit(0)) & (F.length(v.cast("string")) == F.lit(8))
        error = F.raise_error(F.concat(F.lit("not a calendar date: "), v.cast("string")))
        result = F.when(eight_long & ~F.coalesce(valid, F.lit(False)), error.cast("date")).otherwise(result)
    return result


def null_future_date(c, as_of: _dt.date) -> Column:
    """A date after ``as_of`` becomes NULL; very old dates stay."""
    return F.when(_col(c) <= F.lit(as_of), _col(c))


def repair_sales(sales, qty, price) -> Column:
    """Sales amount: recompute ``qty * |price|`` when missing, not positive or inconsistent.

    A comparison involving a NULL quantity or price keeps the raw amount.  A
    recomputed amount that doesn't fit the column becomes NULL, so one absurd
    line can't stop a load.
    """
    s, q, p = _col(sales), _col(qty), _col(price)
    recomputed = q.cast("bigint") * F.abs(p.cast("bigint"))
    bad = s.isNull() | (s <= F.lit(0)) | (s != recomputed)
    return F.when(bad, recomputed.try_cast("int")).otherwise(s)


def derive_price(sales, qty, price) -> Column:
    """Unit price: when missing or not positive, raw sales over quantity.

    Integer division truncates toward zero (SQL ``div``); quantity 0 or NULL
    gives NULL.  Reads the raw (unrepaired) sales amount.
    """
    s, q, p = _col(sales), _col(qty), _col(price)
    derived = F.call_function("div", s, F.nullif(q, F.lit(0))).try_cast("int")
    return F.when(p.isNull() | (p <= F.lit(0)), derived).otherwise(p)


def prefer_master(master, fallback, unknown: str = NOT_AVAILABLE) -> Column:
    """Master value unless it is unknown or NULL; then the fallback; then unknown."""
    m = _col(master)
    return F.when(m.isNotNull() & (m != F.lit(unknown)), m).otherwise(
        F.coalesce(_col(fallback), F.lit(unknown)))


def starts_with_pattern(c, pattern: str) -> Column:
    """SQL wildcard match ignoring letter case (``%`` any run, ``_`` one char)."""
    return _col(c).ilike(pattern)
