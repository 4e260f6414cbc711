"""Mixing sources to target weights by hash thresholds, without sorting documents.

Every source has a target size.  A document is taken as many whole times as its
source fits into the target.  For the rest of the target, those documents are
taken whose hash lies below the source's threshold.  To find it, sizes are
summed by source and hash bucket; the bucket in which the running sum passes
the target is split into finer buckets twice more.  Thresholds are nested: a
larger target keeps all documents of a smaller one.

Null and empty texts have size 0 and are taken as any other.  A null source is
a source of its own, ordered last.  Repeated rows share a hash and are taken
together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.texts import read_table, stored
from strata.operators.relational import lookup_join

WORD = r"[^\x20\x09-\x0D]+"
DIGIT_BITS, DIGITS = 10, 3


def mix_columns(id_col: str, text_col: str, source_col: str) -> list[Column]:
    """A document's source key (never null), size in words and hash."""
    return [F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("source_key"),
            F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.shiftrightunsigned(F.xxhash64(id_col, text_col), 64 - DIGIT_BITS * DIGITS).alias("hash")]


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, limit: float) -> DataFrame:
    """Targets by weight for ``sizes`` (source_key, source_size), one row per source.

    Together they have ``total_share`` of all sizes.  No target is above
    ``limit`` times its source; what that leaves over is shared by weight
    among the others.
    """
    everything = Window.partitionBy()
    number = F.row_number().over(Window.orderBy(F.col("source_key") == "", "source_key")) - 1
    weighted = (sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), number % len(weights)))
                .withColumn("most", limit * F.col("source_size")))
    # Sources reach their limit in this order as the words per unit of weight rise.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "source_key")
    full = F.sum("most").over(by_limit) - F.col("most")
    level = (F.sum("source_size").over(everything) * total_share - full) / F.sum("weight").over(
        by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (weighted.withColumn("level", level)
            .select("source_key", "source_size", F.least(
                "most", F.greatest(F.max("level").over(everything), F.lit(0.0)) * F.col("weight")).alias("target")))


def mix_thresholds(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5,
                   limit: float = 2.0) -> DataFrame:
    """Per source: its size and target, how often all its documents are taken, and the hash threshold.

    ``sized`` has the columns of :func:`mix_columns`.
    """
    state = source_targets(sized.groupBy("source_key").agg(F.sum("size").alias("source_size")), weights, total_share,
                           limit)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = stored(state.withColumn("whole", whole.cast("int"))
                   .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
                   .withColumn("threshold", F.lit(0).cast("long")), "mix")
    for digit in range(DIGITS):
        below = DIGIT_BITS * (DIGITS - 1 - digit)
        bounds = state.select(F.col("source_key").alias("key"), "rest", "threshold")
        edge = F.shiftrightunsigned("hash", below + DIGIT_BITS) == F.col("threshold")
        # the bucket that holds the threshold is the last one that starts within the target
        running = Window.partitionBy("key").orderBy("bucket")
        buckets = (lookup_join(sized, bounds, "source_key", "key").where(edge)
                   .groupBy("key", F.shiftrightunsigned("hash", below).alias("bucket"))
                   .agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
                   .withColumn("before", F.sum("words").over(running) - F.col("words"))
                   .where(F.col("before") <= F.col("rest"))
                   .groupBy("key").agg(F.max_by(F.struct("bucket", "words", "before"), "bucket").alias("b")))
        state = stored(state.join(buckets, F.col("source_key") == F.col("key"), "left")
                       .withColumns({"rest": F.col("rest") - F.col("b.before"), "threshold": F.col("b.bucket"),
                                     "words": F.col("b.words")}).drop("key", "b"), "mix")
    # the last bucket is taken if that comes closer to the target
    nearer = (F.abs(F.col("rest") - F.col("words")) < F.col("rest")).cast("long")
    return state.select("source_key", "source_size", "target", "whole", (F.col("threshold") + nearer).alias("threshold"))


def with_copies(sized: DataFrame, thresholds: DataFrame) -> DataFrame:
    """``sized`` (columns of :func:`mix_columns` and any others) with its source's targets and ``copies`` to take."""
    bounds = thresholds.withColumnRenamed("source_key", "mix_key")
    return (lookup_join(sized, bounds, "source_key", "mix_key")
            .withColumn("copies", F.col("whole") + (F.col("hash") < F.col("threshold")).cast("int")))


def mix_sources(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                **targets) -> DataFrame:
    """The mix itself: ``documents`` with each row as often as it is taken."""
    # a struct keeps the documents' own columns apart from those added here
    sized = documents.select(F.struct(*documents.columns).alias("document"),
                             *mix_columns(id_col, text_col, source_col))
    slim = stored(sized.drop("document"), "sizes")
    return (with_copies(sized, mix_thresholds(slim, **targets))
            .select(F.explode(F.array_repeat("document", F.col("copies"))).alias("document")).select("document.*"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document."""
    sized = stored(read_table(spark, folder, "documents").select("doc_id", *mix_columns("doc_id", "text", "source")),
                   "sizes")
    return (with_copies(sized, mix_thresholds(sized))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))
