"""Dimensional-modelling operators: latest version, validity ranges, surrogate keys.

* :func:`dedup_latest` keeps one row per business key.  It is a
  ``row_number() == 1`` window, which Spark plans as a partial
  ``WindowGroupLimit`` before the shuffle, so a hot key is cut down to one
  row per input partition before it moves.
* :func:`derive_end_date` closes each version the day before the next one
  starts; :func:`key_sequence` gives lead, lag and version numbers per key and
  splits a key that is too large for one task over several.
* :func:`surrogate_key` numbers all rows 1..N without gaps in a global order
  *without* funnelling the rows through one task: rows are range-partitioned
  by the order, numbered within their partition, and shifted by the running
  row count of the partitions before them.  Only one row per partition -- a
  table whose size is bounded by the partition count -- reaches the driver
  and is broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ColumnLike = Column | str


def _c(c: _ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dedup_latest(df: DataFrame, keys: Sequence[_ColumnLike], latest_by: _ColumnLike,
                 tie_break: Sequence[_ColumnLike] = ()) -> DataFrame:
    """One row per key: the one with the newest ``latest_by``; a NULL value loses.

    ``tie_break`` columns (ascending) decide between rows tied on the newest
    value, so the result does not depend on the input order.  The kept row is
    returned whole.
    """
    order = [_c(latest_by).desc_nulls_last()] + [_c(t).asc_nulls_first() for t in tie_break]
    w = Window.partitionBy(*[_c(k) for k in keys]).orderBy(*order)
    return (df.withColumn("__rank", F.row_number().over(w))
              .filter(F.col("__rank") == 1)
              .drop("__rank"))


def derive_end_date(df: DataFrame, keys: Sequence[_ColumnLike], start: _ColumnLike,
                    name: str = "end_date", tie_break: Sequence[_ColumnLike] = (),
                    max_group_rows: int | None = None) -> DataFrame:
    """Add ``name``: the day before the next version of the same key starts (NULL for the last).

    Versions are the rows sharing ``keys`` ordered by ``start`` (ties broken by
    ``tie_break``).  Keys too large for one task are split (see :func:`key_sequence`).
    """
    key = F.struct(*[_c(k) for k in keys]) if len(keys) > 1 else _c(keys[0])
    order = [_c(start).asc_nulls_first(), *[_c(t).asc_nulls_first() for t in tie_break]]
    tagged = df.withColumn("__start", _c(start))
    limits = {} if max_group_rows is None else {"max_group_rows": max_group_rows}
    seq = key_sequence(tagged, key, order, lead_cols=["__start"], **limits)
    return (seq.withColumn(name, F.date_sub(F.col("next___start").cast("date"), 1))
            .drop("__start", "next___start"))


def surrogate_key(df: DataFrame, order_by: Sequence[Column], name: str,
                  num_partitions: int | None = None) -> DataFrame:
    """Number all rows 1..N without gaps in the order ``order_by`` (see :func:`number_rows`)."""
    return number_rows(df, order_by, name, num_partitions)[0]


def number_rows(df: DataFrame, order_by: Sequence[Column], name: str,
                num_partitions: int | None = None) -> tuple[DataFrame, int]:
    """Number all rows 1..N without gaps in the order ``order_by``.

    Gives the same numbering as ``row_number()`` over a global window, but
    the global window would move every row into a single task.  Here:

    1. range-partition by the order and sort inside each partition;
    2. record each row's partition and its position inside it
       (``monotonically_increasing_id`` counts consecutively inside a
       partition), then checkpoint so the numbering is computed once and
       survives executor loss;
    3. count rows per partition -- one small row per partition, the only
       thing that reaches the driver -- and turn the counts into running
       offsets;
    4. key = offset of the partition + position inside it + 1; the offsets
       (one row per partition) are broadcast, so no second shuffle.

    ``order_by`` must give a total order for a reproducible result; rows that
    tie take consecutive numbers in an unspecified order.  The session needs a
    ``spark.checkpoint.dir``.  Returns the keyed frame (``name`` first) and
    its row count, which the per-partition counts give for free.
    """
    # A row id as the last sort column lets the range partitioner split a
    # group of identical rows, which would otherwise land in one partition.
    tagged = df.select("*", F.monotonically_increasing_id().alias("__uid"))
    order = [*order_by, F.col("__uid").asc()]
    ranged = (tagged.repartitionByRange(num_partitions, *order) if num_partitions
              else tagged.repartitionByRange(*order))
    indexed = (ranged.sortWithinPartitions(*order)
               .select("*", F.spark_partition_id().alias("__part"),
                       F.monotonically_increasing_id().alias("__pos"))
               .checkpoint(eager=True))
    counts = sorted(
        (r["__part"], r["__rows"], r["__first"])
        for r in indexed.groupBy("__part").agg(
            F.count(F.lit(1)).alias("__rows"), F.min("__pos").alias("__first")).collect())
    # shift[p] = rows in partitions before p, minus the first position id of p
    shift, running = [], 0
    for part, rows, first in counts:
        shift.append((part, running - first))
        running += rows
    shifts = df.sparkSession.createDataFrame(shift, "__part int, __shift bigint")
    keyed = indexed.join(F.broadcast(shifts), "__part")
    key = (F.col("__pos") + F.col("__shift") + F.lit(1)).cast("bigint")
    return keyed.select(key.alias(name), *[F.col(c) for c in df.columns]), running


# Largest key group a single task may hold when computing per-key sequences.
MAX_GROUP_ROWS = 1_000_000


def largest_group(df: DataFrame, key: Column) -> int:
    """Rows in the largest group of ``key`` (0 for an empty frame); one partial aggregation."""
    top = (df.groupBy(key.alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
           .agg(F.max("__n")).first()[0])
    return int(top or 0)


def key_sequence(df: DataFrame, key: Column, order: Sequence[Column], *,
                 lead_cols: Sequence[str] = (), lag_cols: Sequence[str] = (),
                 number: str | None = None, max_group_rows: int = MAX_GROUP_ROWS,
                 num_partitions: int | None = None) -> DataFrame:
    """Per-key sequence columns: ``next_<c>`` (lead), ``prev_<c>`` (lag) and a 1-based ``number``.

    Rows sharing ``key`` (NULL keys form one group) are ordered by ``order``;
    ties take an unspecified order.  When no key holds more than
    ``max_group_rows`` rows this is a plain window per key.  Otherwise one hot
    key would land whole in one task, so the rows are range-partitioned by
    (key, order) -- a hot key then spans several partitions -- and the
    sequence is computed inside each partition and stitched across partition
    edges from one small row per partition edge.
    """
    if largest_group(df, key) <= max_group_rows:
        return _window_sequence(df, key, order, lead_cols, lag_cols, number)
    return _ranged_sequence(df, key, order, lead_cols, lag_cols, number, num_partitions)


def _window_sequence(df, key, order, lead_cols, lag_cols, number):
    w = Window.partitionBy(key).orderBy(*order)
    extra = [F.lead(c).over(w).alias(f"next_{c}") for c in lead_cols]
    extra += [F.lag(c).over(w).alias(f"prev_{c}") for c in lag_cols]
    if number:
        extra.append(F.row_number().over(w).alias(number))
    return df.select("*", *extra)


def _ranged_sequence(df, key, order, lead_cols, lag_cols, number, num_partitions):
    base = df.columns
    src = df.select("*", key.alias("__key"), F.monotonically_increasing_id().alias("__uid"))
    sort = [F.col("__key").asc_nulls_first(), *order, F.col("__uid").asc()]
    ranged = src.repartitionByRange(num_partitions, *sort) if num_partitions else src.repartitionByRange(*sort)
    indexed = (ranged.sortWithinPartitions(*sort)
               .select("*", F.spark_partition_id().alias("__part"),
                       F.monotonically_increasing_id().alias("__pos"))
               .checkpoint(eager=True))
    types = {f.name: f.dataType for f in indexed.schema.fields}
    carried = list(dict.fromkeys([*lead_cols, *lag_cols]))

    # first and last row of every partition, and how many rows its first and last key hold there
    bounds = indexed.groupBy("__part").agg(F.min("__pos").alias("__lo"), F.max("__pos").alias("__hi"),
                                           F.count(F.lit(1)).alias("__rows"))
    edges = (indexed.join(F.broadcast(bounds), "__part")
             .filter((F.col("__pos") == F.col("__lo")) | (F.col("__pos") == F.col("__hi")))
             .select("__part", "__pos", "__lo", "__hi", "__rows", "__key", *carried).collect())
    first = {r["__part"]: r for r in edges if r["__pos"] == r["__lo"]}
    last = {r["__part"]: r for r in edges if r["__pos"] == r["__hi"]}
    edge_keys = F.broadcast(indexed.sparkSession.createDataFrame(
        [(p, first[p]["__key"], last[p]["__key"]) for p in first],
        f"__part int, __fk {types['__key'].simpleString()}, __lk {types['__key'].simpleString()}"))
    runs = {r["__part"]: r for r in indexed.join(edge_keys, "__part").groupBy("__part").agg(
        F.count_if(F.col("__key").eqNullSafe(F.col("__fk"))).alias("__first_run"),
        F.count_if(F.col("__key").eqNullSafe(F.col("__lk"))).alias("__last_run")).collect()}

    # walk the partitions in order: carry the last key's values and its running row count
    parts = sorted(first)
    offset, prev_row, next_row = {}, {}, {}
    carry = None
    for i, p in enumerate(parts):
        if carry is not None and carry[0] == first[p]["__key"]:
            offset[p], prev_row[p] = carry[2], carry[1]
        else:
            offset[p], prev_row[p] = 0, None
        one_key = first[p]["__key"] == last[p]["__key"]
        run = offset[p] + runs[p]["__first_run"] if one_key else runs[p]["__last_run"]
        carry = (last[p]["__key"], last[p], run)
        next_row[p] = first[parts[i + 1]] if i + 1 < len(parts) else None

    # one row per partition: the neighbouring edge rows and the first key's offset
    key_type = types["__key"].simpleString()
    edge_cols = ["__part int", f"__first_key {key_type}", "__offset bigint",
                 f"__next_key {key_type}", f"__prev_key {key_type}"]
    edge_cols += [f"__next_{i} {types[c].simpleString()}" for i, c in enumerate(lead_cols)]
    edge_cols += [f"__prev_{i} {types[c].simpleString()}" for i, c in enumerate(lag_cols)]
    edge_rows = []
    for p in parts:
        nxt, prv = next_row[p], prev_row[p]
        edge_rows.append((p, first[p]["__key"], offset[p],
                          None if nxt is None else nxt["__key"], None if prv is None else prv["__key"],
                          *[None if nxt is None else nxt[c] for c in lead_cols],
                          *[None if prv is None else prv[c] for c in lag_cols]))
    edge_table = indexed.sparkSession.createDataFrame(edge_rows, ", ".join(edge_cols))
    stitched = indexed.join(F.broadcast(edge_table), "__part")

    w = Window.partitionBy("__part").orderBy("__pos")
    key_col = F.col("__key")
    extra = []
    for i, c in enumerate(lead_cols):
        inside = F.when(F.lead("__key").over(w).eqNullSafe(key_col), F.lead(c).over(w))
        across = F.when(F.col("__next_key").eqNullSafe(key_col), F.col(f"__next_{i}"))
        extra.append(F.when(F.lead("__pos").over(w).isNull(), across).otherwise(inside).alias(f"next_{c}"))
    for i, c in enumerate(lag_cols):
        inside = F.when(F.lag("__key").over(w).eqNullSafe(key_col), F.lag(c).over(w))
        across = F.when(F.col("__prev_key").eqNullSafe(key_col), F.col(f"__prev_{i}"))
        extra.append(F.when(F.lag("__pos").over(w).isNull(), across).otherwise(inside).alias(f"prev_{c}"))
    if number:
        within = F.row_number().over(Window.partitionBy("__part", "__key").orderBy("__pos"))
        shift = F.when(key_col.eqNullSafe(F.col("__first_key")), F.col("__offset")).otherwise(F.lit(0))
        extra.append((within + shift).cast("int").alias(number))
    return stitched.select(*base, *extra)
