"""Quality rules: fixed limits on text statistics, then an isolation forest for odd documents.

The forest splits the rule statistics at random places; a document that few
splits set apart from the others is an outlier.  As the method has it, each tree
draws its splits from a few rows; how many documents lie behind each path, and
how short a path counts as an outlier, comes from all labelled documents, so that
good ones stay.

Null and empty texts have no words and fail the word minimum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.texts import (CONTINUATION, WHITE_SPACE, drawn, known_labels, read_table, removed_length, stored,
                              text_bytes, text_function)

SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PUNCTUATION = b"!\"'(),-./:;=?@[]^_`{}~"
WINDOW = 5
TREES = 100
# Rows from which one tree draws its splits.
TREE_ROWS = 256
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals",
              "n_punctuation")


def repeated_words(words: list[bytes]) -> int:
    """Words inside any window of five that occurs at least twice in the text."""
    if len(words) <= WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.uint64, len(words))
    if len(numbers) == len(words):
        return 0
    windows = len(words) - WINDOW + 1
    keys = np.zeros(windows, np.uint64)
    for k in range(WINDOW):
        # an odd multiplier mixes the word number into all 64 bits of the window's key
        keys = (keys ^ ids[k:k + windows]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(windows, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(twice)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def rule_statistics(text: bytes) -> tuple[int, ...]:
    """The values of :data:`STATISTICS` for one text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text) - removed_length(text, WHITE_SPACE + CONTINUATION),
            removed_length(text, SYMBOLS), len(lines) - len(set(lines)), repeated_words(words),
            removed_length(text, CAPITALS), removed_length(text, PUNCTUATION))


def forest_inputs(statistics: np.ndarray) -> np.ndarray:
    """Rates per word, comparable between texts of any length, from columns in the order of :data:`STATISTICS`."""
    words = np.maximum(statistics[:, :1], 1)
    return np.log1p(20 * statistics[:, 1:] / words)


def expected_path(rows: float) -> float:
    """Mean path length of an unsuccessful search in a binary tree of ``rows`` values."""
    return 0.0 if rows < 2 else 2 * (np.log(rows - 1) + 0.5772156649) - 2 * (rows - 1) / rows


class IsolationForest:
    """Random splits over samples of rows; short paths mean outliers."""

    def __init__(self, rows: np.ndarray, trees: int = TREES, sample: int = TREE_ROWS, seed: int = 7):
        random = np.random.default_rng(seed)
        self.sample = min(sample, len(rows))
        self.depth = max(1, int(np.ceil(np.log2(max(self.sample, 2)))))
        size = 2 ** (self.depth + 1)
        # node n has children 2n and 2n+1; feature -1 marks a leaf holding its path length
        self.feature = np.full((trees, size), -1)
        self.value = np.zeros((trees, size))
        for tree in range(trees):
            chosen = rows[random.choice(len(rows), self.sample, replace=False)]
            self._grow(tree, 1, 0, chosen, random)

    def _grow(self, tree: int, node: int, depth: int, rows: np.ndarray, random) -> None:
        low, high = (rows.min(axis=0), rows.max(axis=0)) if len(rows) else (np.zeros(1), np.zeros(1))
        splittable = np.flatnonzero(high > low)
        if depth == self.depth or not len(splittable):
            self.value[tree, node] = depth + expected_path(len(rows))
            return
        feature = random.choice(splittable)
        split = random.uniform(low[feature], high[feature])
        self.feature[tree, node], self.value[tree, node] = feature, split
        left = rows[:, feature] <= split
        self._grow(tree, 2 * node, depth + 1, rows[left], random)
        self._grow(tree, 2 * node + 1, depth + 1, rows[~left], random)

    def leaves(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, the leaf that every row falls into."""
        index = np.arange(len(rows))
        for feature, value in zip(self.feature, self.value):
            node = np.ones(len(rows), np.int64)
            for _ in range(self.depth):
                split = feature[node]
                inner = split >= 0
                right = rows[index, np.maximum(split, 0)] > value[node]
                node = np.where(inner, 2 * node + right, node)
            yield node

    def count(self, rows: np.ndarray) -> np.ndarray:
        """How many of ``rows`` fall into each leaf, per tree."""
        return np.array([np.bincount(node, minlength=self.value.shape[1]) for node in self.leaves(rows)])

    def weigh(self, counts: np.ndarray, rows: int) -> None:
        """Set the leaves' path lengths from how many of ``rows`` documents fall into each."""
        for tree, node in zip(*np.nonzero(counts)):
            self.value[tree, node] = int(node).bit_length() - 1 + expected_path(counts[tree, node] * self.sample / rows)

    def outlierness(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1 per row; an ordinary row has about 0.5 or less."""
        total = sum(value[node] for value, node in zip(self.value, self.leaves(rows)))
        return 2.0 ** (-total / len(self.feature) / max(expected_path(self.sample), 1e-9))


def fit_rules(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              label_col: str = "quality", good_loss: float = 0.01) -> tuple[IsolationForest | None, float]:
    """Fit the forest and its limit to all labelled documents.

    The limit is the score that at most ``good_loss`` of the good documents
    (label 1) exceed.  Without good documents there is no forest.
    """
    measured = documents.select(id_col, statistics_of(text_bytes(text_col)).alias("s")).select(id_col, "s.*")
    rows = stored(measured.filter(F.col("n_words") >= 10).join(known_labels(labels, id_col, label_col), id_col), "rule-statistics")
    total, good = rows.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1)).first()
    if not good:
        return None, 1.0
    splitting = rows.where(drawn(id_col, TREES * TREE_ROWS, total)).orderBy(id_col).select(*STATISTICS).toPandas()
    forest = IsolationForest(forest_inputs(splitting.to_numpy(float)), TREES, TREE_ROWS)

    def leaf_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(forest.value.shape, np.int64)
        for batch in batches:
            counts += forest.count(forest_inputs(np.column_stack(batch.columns)))
        leaf = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(leaf), pa.array(counts.ravel()[leaf])], ["leaf", "n"])

    counts = np.zeros(forest.value.size)
    for leaf, n in rows.select(*STATISTICS).mapInArrow(leaf_counts, "leaf long, n long").groupBy("leaf").sum("n").collect():
        counts[leaf] = n
    forest.weigh(counts.reshape(forest.value.shape), total)
    return forest, rows.where("label = 1").agg(F.percentile_approx(outlierness_of(forest), 1 - good_loss)).first()[0]


def outlierness_of(forest: IsolationForest | None) -> Column:
    """The forest's score from the columns of :data:`STATISTICS`; 0 without a forest."""
    def outlierness(statistics: pa.Array) -> pa.Array:
        rows = np.column_stack([field.to_numpy(zero_copy_only=False) for field in statistics.flatten()])
        return pa.array(np.zeros(len(rows)) if forest is None else forest.outlierness(forest_inputs(rows)))

    return F.arrow_udf(outlierness, "double")(F.struct(*STATISTICS))


STATISTIC_TYPES = ", ".join(f"{name} long" for name in STATISTICS)
statistics_of = text_function(STATISTIC_TYPES, [pa.int64()] * len(STATISTICS), lambda: rule_statistics)


def apply_rules(documents: DataFrame, forest: IsolationForest | None, limit: float,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, its statistics, ``base_failed``, ``outlierness`` and ``kept``."""
    measured = documents.select(id_col, statistics_of(text_bytes(text_col)).alias("s")).select(id_col, "s.*")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (measured.withColumn("base_failed", failed)
            .withColumn("outlierness", outlierness_of(forest))
            .withColumn("kept", ~F.col("base_failed") & (F.col("outlierness") <= limit)))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics and the verdict for every document."""
    documents = read_table(spark, folder, "documents")
    forest, limit = fit_rules(documents, read_table(spark, folder, "labels"))
    return apply_rules(documents, forest, limit)
