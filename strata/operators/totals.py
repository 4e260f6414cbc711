"""Running totals over an ordered column, computed by many tasks at once.

A window over everything moves all rows into one task.  :func:`totals_before`
range-partitions the distinct values instead, adds up within each partition, and
shifts each partition by what the ones before it hold.  Only one row per
partition reaches the driver.  Equal values share one total, so ranks and
cumulative shares treat ties alike and don't depend on the row order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def totals_before(df: DataFrame, order: str, measures: Mapping[str, Column], descending: bool = False) -> DataFrame:
    """Per distinct value of ``order``: the totals of all rows whose value is strictly smaller.

    With ``descending`` those of all rows whose value is strictly larger.
    ``measures`` maps result columns to aggregates that can be added up, such as
    counts and sums.  NULL counts as the smallest value.
    """
    direction = F.col(order).desc() if descending else F.col(order).asc()
    names = list(measures)
    # checkpointed, so that every later step sees the same partitions
    ranged = (df.groupBy(order).agg(*[F.coalesce(total.cast("bigint"), F.lit(0)).alias(name) for name, total in measures.items()])
              .repartitionByRange(direction).select("*", F.spark_partition_id().alias("__part")).checkpoint(eager=True))
    parts = ranged.groupBy("__part").agg(*[F.sum(name).alias(name) for name in names]).orderBy("__part").collect()
    offsets, so_far = [], [0] * len(names)
    for part in parts:
        offsets.append((part["__part"], *so_far))
        so_far = [total + part[name] for total, name in zip(so_far, names)]
    shifts = df.sparkSession.createDataFrame(
        offsets, ", ".join(["__part int", *(f"__shift_{i} bigint" for i in range(len(names)))]))
    earlier = Window.partitionBy("__part").orderBy(direction).rowsBetween(Window.unboundedPreceding, -1)
    return ranged.join(F.broadcast(shifts), "__part").select(order, *[
        (F.coalesce(F.sum(name).over(earlier), F.lit(0)) + F.col(f"__shift_{i}")).alias(name) for i, name in enumerate(names)])
