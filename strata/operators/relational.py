"""Relational operators: projections, filters, lookups, counts.

Thin where Spark already says it all; the value added is in three places:

* text keys compare the way the source system compares them (ignoring case
  and trailing spaces) via :func:`strata.functions.cleanse.conform_key`;
* :func:`anti_join` reports NULL keys as orphans (a ``left_anti`` join), with
  the SQL ``NOT IN`` behaviour available on request;
* :func:`lookup_join` broadcasts a lookup table only behind an explicit check
  of its rows and bytes; beyond it both sides are shuffled on the key and the keys that
  carry a large share of the big side are salted (:func:`salted_left_join`),
  so a hot key is split over many tasks instead of landing in one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.cleanse import conform_key

# Broadcast a lookup only when it has at most this many rows and bytes.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 << 20
# Rows whose number is known are measured only if they could exceed the limit at this width.
WIDE_ROW_BYTES = 1024
# A join key is hot when it carries at least this share of the big side's rows;
# there are at most 1 / HOT_KEY_SHARE such keys, so their list is small by construction.
HOT_KEY_SHARE = 0.001
# Hot keys are spread over this many salts (and their lookup rows copied as often).
DEFAULT_SALTS = 32


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Pick, order and rename columns: ``{source_name: output_name}``."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def filter_current(df: DataFrame, end_col: str) -> DataFrame:
    """Keep open-ended versions (NULL end)."""
    return df.filter(F.col(end_col).isNull())


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.dropna(subset=list(keys))


def filter_in(df: DataFrame, col: str, values: Iterable[str], ignore_case: bool = True) -> DataFrame:
    """Rows whose value is in ``values``; by default compared ignoring case and trailing spaces."""
    values = list(values)
    if ignore_case:
        wanted = [v.rstrip(" ").upper() for v in values]
        return df.filter(conform_key(col).isin(wanted))
    return df.filter(F.col(col).isin(values))


def filter_like(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows matching a SQL wildcard pattern (``%``, ``_``), ignoring case."""
    return df.filter(F.col(col).ilike(pattern))


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, known_rows: int | None = None,
                   max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``max_bytes``; only partial sums are shuffled."""
    if known_rows is not None and (known_rows > max_rows or known_rows * WIDE_ROW_BYTES <= max_bytes):
        return known_rows <= max_rows
    lengths = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema.fields
               if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    size = F.lit(16 * len(df.columns)).cast("bigint")
    for length in lengths:
        size = size + length
    rows, used = df.agg(F.count(F.lit(1)), F.sum(size)).first()
    return rows <= max_rows and (used or 0) <= max_bytes


def maybe_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                    known_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it provably fits (see :func:`fits_broadcast`)."""
    return F.broadcast(df) if fits_broadcast(df, max_rows, known_rows) else df


def hot_keys_of(df: DataFrame, keys: Mapping[str, Column], share: float = HOT_KEY_SHARE) -> dict[str, list]:
    """For each named key expression, the values carrying at least ``share`` of the rows.

    One pass over ``df`` for all keys (``DataFrame.stat.freqItems``).  The
    answer may include a few values below the share -- salting those is merely
    unnecessary -- but never misses one above it, and holds at most
    ``1 / share`` values per key.
    """
    names = list(keys)
    frequent = df.select(*[keys[n].alias(n) for n in names]).stat.freqItems(names, support=share).first()
    return {n: [v for v in frequent[f"{n}_freqItems"] if v is not None] for n in names}


def hot_keys(df: DataFrame, key: Column, share: float = HOT_KEY_SHARE) -> list:
    """Exactly the values of ``key`` carrying at least ``share`` of the rows of ``df``, and more than one."""
    candidates = hot_keys_of(df, {"key": key}, share)["key"]
    if not candidates:
        return []
    # the other rows count together, so that the sum is the number of all rows
    counts = df.groupBy(F.when(key.isin(candidates), key).alias("key")).count().collect()
    rows = sum(r["count"] for r in counts)
    return [r["key"] for r in counts if r["key"] is not None and r["count"] >= max(2, share * rows)]


def salted_left_join(big: DataFrame, lookup: DataFrame, big_key: Column, lookup_key: Column,
                     hot: list, salts: int = DEFAULT_SALTS, lookup_hot: list = (),
                     extra: Column | None = None, salt_by: Sequence[str] | None = None) -> DataFrame:
    """Left join that splits hot keys over ``salts`` tasks; equals the plain left join.

    * Keys hot on the big side (``hot``): their big rows get a salt from a hash
      of the whole row (stable on task retries) or of the columns ``salt_by``,
      which spares earlier shuffles the others, and their lookup rows are
      copied once per salt.
    * Keys hot only on the lookup side (``lookup_hot``, e.g. many copies of one
      key): their lookup rows are salted and their big rows copied instead.
      Such a key always has a match, so an inner join on the salted parts
      keeps left-join semantics.
    Rows without a key are salted too.  All other rows join as usual.  ``extra`` adds a condition to the key
    equality; lookup-side splitting relies on every such key finding a match,
    so it is not used together with ``extra``.
    """
    lookup_only = [] if extra is not None else [k for k in lookup_hot if k not in set(hot)]
    cond = big_key == lookup_key
    if extra is not None:
        cond = cond & extra
    every_salt = F.sequence(F.lit(0), F.lit(salts - 1))
    big_hash = F.pmod(F.xxhash64(*[F.col(c) for c in salt_by or big.columns]), F.lit(salts))
    lookup_hash = F.pmod(F.xxhash64(*[F.col(c) for c in lookup.columns]), F.lit(salts))
    if lookup_only:
        split_big = big_key.isin(lookup_only)
        rest = big.filter(~split_big | big_key.isNull())
        copies = big.filter(split_big).withColumn("__salt", F.explode(every_salt))
        parts = lookup.filter(lookup_key.isin(lookup_only)).withColumn("__lsalt", lookup_hash.cast("int"))
        from_lookup_hot = (copies.join(parts, cond & (F.col("__salt") == F.col("__lsalt")),
                                       "inner").drop("__salt", "__lsalt"))
        lookup = lookup.filter(~lookup_key.isin(lookup_only) | lookup_key.isNull())
    else:
        rest, from_lookup_hot = big, None
    # NULL keys match nothing, so any salt will do: they spread like a hot key.
    spread = big_key.isNull() | big_key.isin(hot) if hot else big_key.isNull()
    left = rest.withColumn("__salt", F.when(spread, big_hash).otherwise(F.lit(0)).cast("int"))
    copied = F.when(lookup_key.isin(hot), every_salt) if hot else F.when(F.lit(False), every_salt)
    right = lookup.withColumn("__lsalt", F.explode(copied.otherwise(F.array(F.lit(0)))))
    joined = (left.join(right, cond & (F.col("__salt") == F.col("__lsalt")), "left")
              .drop("__salt", "__lsalt"))
    return joined if from_lookup_hot is None else joined.unionByName(from_lookup_hot)


def lookup_join(df: DataFrame, lookup: DataFrame, left_key, right_key, *,
                text_key: bool = False,
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                lookup_rows: int | None = None, salts: int = DEFAULT_SALTS,
                hot_share: float = HOT_KEY_SHARE, extra: Column | None = None,
                hot: list | Callable[[], list] | None = None, salt_by: Sequence[str] | None = None) -> DataFrame:
    """Join ``lookup`` onto ``df`` by one key, keeping every ``df`` row (left join).

    ``text_key`` compares the keys ignoring case and trailing spaces.  NULL
    never matches; a repeated lookup key multiplies rows.  The lookup side is
    broadcast when a row count proves it small; otherwise both sides are
    shuffled on the key, with the keys that carry a large share of either
    side salted so no single task receives them whole.  ``hot`` passes the
    big side's hot keys when the caller knows them, or a function that finds
    them, called only if they are needed; streaming inputs, which can't be
    counted up front, need it.  ``extra`` is an additional join
    condition (a validity range, say).  ``salt_by`` names the columns that
    tell the rows of a hot key apart (default: all).
    """
    lk, rk = _c(left_key), _c(right_key)
    if text_key:
        lk, rk = conform_key(lk), conform_key(rk)
    cond = lk == rk if extra is None else (lk == rk) & extra
    if fits_broadcast(lookup, max_broadcast_rows, lookup_rows):
        return df.join(F.broadcast(lookup), cond, "left")
    lookup_hot = hot_keys(lookup, rk, hot_share) if extra is None else []
    if hot is None:
        hot = hot_keys_of(df, {"key": lk}, hot_share)["key"]
    big_hot = hot() if callable(hot) else hot
    return salted_left_join(df, lookup, lk, rk, big_hot, salts, lookup_hot=lookup_hot, extra=extra, salt_by=salt_by)


def semi_join(df: DataFrame, other: DataFrame, left_key, right_key, text_key: bool = False) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``other`` (each row at most once)."""
    lk, rk = _c(left_key), _c(right_key)
    cond = conform_key(lk) == conform_key(rk) if text_key else lk == rk
    return df.join(other, cond, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, left_key, right_key, text_key: bool = False,
              sql_nulls: bool = False) -> DataFrame:
    """Rows of ``df`` whose key has no match in ``other``; NULL keys are orphans.

    With ``sql_nulls`` the result follows SQL ``NOT IN``: nothing is returned
    once ``other`` holds a NULL key, and NULL keys are skipped unless
    ``other`` is empty.
    """
    lk, rk = _c(left_key), _c(right_key)
    if text_key:
        lk, rk = conform_key(lk), conform_key(rk)
    if not sql_nulls:
        return df.join(other, lk == rk, "left_anti")
    rows, nulls = other.agg(F.count(F.lit(1)), F.count_if(rk.isNull())).first()
    if nulls:
        return df.limit(0)
    return df.filter(lk.isNotNull()).join(other, lk == rk, "left_anti") if rows else df


def group_count(df: DataFrame, keys: Sequence[str], min_count: int = 1,
                name: str = "row_count") -> DataFrame:
    """Rows per key (NULL keys form one group), keeping groups with at least ``min_count``."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
              .filter(F.col(name) >= F.lit(min_count)))


def distinct_rows(df: DataFrame, cols: Sequence) -> DataFrame:
    return df.select(*cols).distinct()


def sort_rows(df: DataFrame, cols: Sequence) -> DataFrame:
    """Ascending sort with NULLs first."""
    return df.orderBy(*[_c(c).asc_nulls_first() for c in cols])
