"""Build training data from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

``STAGES`` lists the steps in order.  Each takes the session, the documents its
predecessor kept and the folder of tables (for ``labels`` and ``benchmark``).
All but the last return documents with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontamination, near_duplicates, quality_classifier, source_mix, token_records
from strata.llm.texts import read_table, stored
from strata.operators.relational import lookup_join


def keep_good(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Leave out the documents that the quality classifier scores below 0.7.

    Empty texts are scored too, null ones as empty; repeated rows score alike.
    """
    metadata = [c for c in ("n_chars",) if c in documents.columns]
    model = quality_classifier.fit_quality(documents, read_table(spark, folder, "labels"), metadata=metadata)
    return documents.where(quality_classifier.quality_score(model, metadata=metadata) >= 0.7)


def drop_near_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its runs of five words.

    Null and empty texts and rows without an id stay.  Repeated rows are one
    document: they stay or go together.
    """
    groups = near_duplicates.near_duplicate_groups(documents)
    copies = stored(groups.where("id != group").select(F.col("id").alias("__copy")).distinct(), "copies")
    return (lookup_join(documents, copies, "doc_id", "__copy", max_broadcast_rows=1_000_000)
            .where("__copy is null").drop("__copy"))


def drop_contaminated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Leave out the documents that hold ten consecutive words of the benchmark.

    Shorter items can be common words, which clean documents hold as well, so
    they don't count.  Null and empty texts stay.
    """
    found = decontamination.benchmark_overlap(read_table(spark, folder, "benchmark"), least_words=decontamination.PHRASE_WORDS)
    return documents.where(F.size(found["items"]) == 0)


def mix(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Take documents by source, some of them twice, to reach the target weights.

    Rows without a source are a source of their own; empty texts weigh nothing.
    """
    return source_mix.mix_sources(documents)


def write_tokens(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Write token records; return where each document lies and its checksum.

    Null and empty texts have a record with the end id alone; every repeated row has its own.
    """
    # the workers still hold memory from the stages before
    return token_records.token_summary(documents, words_held=250_000)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("mix sources", mix),
    ("write tokens", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``, storing the result of each.

    An empty table gives no rows.
    """
    documents = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
