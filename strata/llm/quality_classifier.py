"""Quality classifier: a factorisation machine over hashed words, text structure and metadata.

Every pair of features has an interaction, the product of two short factor
vectors.  Their sum needs no loop over pairs: it is half the difference between
the square of the summed factors and the sum of their squares.

An input row has the distinct lower-case words of the whole text, hashed into
:data:`WORD_BUCKETS`, and one bin per structure statistic or metadata column.
Null and empty texts have no words; their statistics alone decide.  A null
metadata value has a bin of its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.texts import (Memo, read_table, remainder_is, removed_length, sampled_labels, text_bytes,
                              text_function)

WORD_BUCKETS = 1 << 14
BINS = 16
# Documents scored at a time, which bounds the memory that their factors take.
BLOCK = 256
SYMBOLS = b"#*$%&<>@^_~"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def structure(text: bytes, words: list[bytes], distinct: int) -> list[float]:
    """Statistics of a text's shape, as counts (in logs) and as rates per word."""
    n = max(len(words), 1)
    lines = [line for line in text.split(b"\n") if line.strip()]
    counts = [removed_length(text, SYMBOLS), text.count(b"|"), text.count(b"!"), removed_length(text, CAPITALS),
              removed_length(text, b"0123456789"), removed_length(text, b".,;:"),
              sum(map(eq, words, words[1:])), len(lines) - len(set(lines))]
    return [np.log1p(len(words)), len(text) / n, distinct / n, len(lines) / n,
            *np.log1p(counts), *(count / n for count in counts)]


def text_features():
    """Start a task: word buckets, then structure statistics and metadata, per text."""
    bucket = Memo(lambda word: zlib.crc32(word) % WORD_BUCKETS)

    def features(text: bytes, metadata: list[float | None]) -> tuple[list[int], list[float]]:
        words = text.lower().split()
        distinct = set(words)
        return (list({bucket[word] for word in distinct}),
                structure(text, words, len(distinct)) + [np.nan if v is None else v for v in metadata])

    return features


features_of = text_function("words array<int>, numbers array<double>",
                            [pa.list_(pa.int32()), pa.list_(pa.float64())], text_features)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows of ``values`` between consecutive ``offsets``."""
    total = np.vstack([np.zeros((1, values.shape[1])), np.cumsum(values, axis=0)])
    return total[offsets[1:]] - total[offsets[:-1]]


@dataclass
class FactorisationMachine:
    """Bias, one weight and one factor vector per feature, and the edges that bin the statistics."""

    edges: list[np.ndarray]
    weights: np.ndarray
    factors: np.ndarray
    bias: float = 0.0

    def encode(self, words: list[np.ndarray], numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Feature numbers, their values and where each document's features end."""
        bins = np.column_stack([
            np.where(np.isnan(column), BINS, np.searchsorted(edges, column)) + WORD_BUCKETS + k * (BINS + 1)
            for k, (edges, column) in enumerate(zip(self.edges, numbers.T))])
        index = np.concatenate([part for row in zip(words, bins) for part in row]).astype(np.int64)
        sizes = np.array([len(w) for w in words])
        # a document's words weigh one together, as does each of its statistics
        value = np.concatenate([np.concatenate([np.full(n, n ** -0.5 if n else 0.0), np.ones(bins.shape[1])])
                                for n in sizes])
        return index, value, np.concatenate([[0], np.cumsum(sizes + bins.shape[1])])

    def raw(self, index: np.ndarray, value: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score before the logistic function and the summed factors, per document."""
        scaled = self.factors[index] * value[:, None]
        parts = sums(np.column_stack([self.weights[index] * value, (scaled ** 2).sum(axis=1), scaled]), offsets)
        return self.bias + parts[:, 0] + ((parts[:, 2:] ** 2).sum(axis=1) - parts[:, 1]) / 2, parts[:, 2:]

    def score(self, words: list[np.ndarray], numbers: np.ndarray) -> np.ndarray:
        """The likelihood of a good document, 0 to 1."""
        return 1 / (1 + np.exp(-np.clip(self.raw(*self.encode(words, numbers))[0], -30, 30)))


def train(words: list[np.ndarray], numbers: np.ndarray, labels: np.ndarray, rank: int = 4, epochs: int = 12,
          batch: int = 128, rate: float = 0.05, decay: float = 1e-5, seed: int = 3) -> FactorisationMachine:
    """Fit by stochastic gradient descent with per-feature step sizes; both classes weigh the same.

    The bias is then shifted back to the classes' true shares.
    """
    random = np.random.default_rng(seed)
    edges = [np.unique(np.nanquantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) if np.isfinite(column).any()
             else np.array([]) for column in numbers.T]
    size = WORD_BUCKETS + len(edges) * (BINS + 1)
    model = FactorisationMachine(edges, np.zeros(size), random.normal(0, 0.02, (size, rank)))
    good = labels.mean()
    balance = np.where(labels == 1, 0.5 / good, 0.5 / (1 - good))
    steps = np.full((size, rank + 1), 1e-6)
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            index, value, offsets = model.encode([words[i] for i in chosen], numbers[chosen])
            raw, summed = model.raw(index, value, offsets)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen]) * balance[chosen] / len(chosen)
            row = np.repeat(np.arange(len(chosen)), np.diff(offsets))
            push = error[row] * value
            gradient = np.column_stack([push, push[:, None] * (summed[row] - model.factors[index] * value[:, None])])
            gradient = np.column_stack([np.bincount(index, column, size) for column in gradient.T])
            touched = np.unique(index)
            gradient = gradient[touched] + decay * np.column_stack([model.weights[touched], model.factors[touched]])
            steps[touched] += gradient ** 2
            move = rate * gradient / np.sqrt(steps[touched])
            model.weights[touched] -= move[:, 0]
            model.factors[touched] -= move[:, 1:]
            model.bias -= rate * error.sum()
    model.bias += float(np.log(good / (1 - good)))
    return model


def metadata_array(metadata: Sequence[str]) -> Column:
    return F.array(*[F.col(c).cast("double") for c in metadata]).cast("array<double>")


def fit_quality(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", metadata: Sequence[str] = (),
                max_rows: int = 10_000) -> FactorisationMachine | float:
    """Learn from about ``max_rows`` labelled documents at most.

    Without documents of both classes there is nothing to tell apart; the
    result is then the share of good ones (0.5 if none is labelled).
    """
    known = sampled_labels(labels, id_col, label_col, max_rows)
    rows = (documents.join(F.broadcast(known.withColumnsRenamed({id_col: "known_id", "label": "known_label"})),
                           F.col(id_col) == F.col("known_id"))
            .select("known_label", features_of(text_bytes(text_col), metadata_array(metadata)).alias("f"))
            .select("known_label", "f.*").toArrow())
    label = rows["known_label"].to_numpy().astype(float)
    if len(np.unique(label)) < 2:
        return float(label.mean()) if len(label) else 0.5
    return train([np.asarray(w.values) for w in rows["words"]], np.array(rows["numbers"].to_pylist(), float), label)


def quality_score(model: FactorisationMachine | float, text_col: str = "text",
                  metadata: Sequence[str] = ()) -> Column:
    """The likelihood (0 to 1) that a text is good, as a column over ``documents``."""

    def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        features = text_features()
        for texts, more in batches:
            scores = [np.zeros(0)]
            for start in range(0, len(texts), BLOCK):
                rows = [features(text.as_py(), values.as_py())
                        for text, values in zip(texts[start:start + BLOCK], more[start:start + BLOCK])]
                scores.append(np.full(len(rows), model) if isinstance(model, float) else model.score(
                    [np.array(words, np.int64) for words, _ in rows], np.array([n for _, n in rows], float)))
            yield pa.array(np.concatenate(scores))

    return F.arrow_udf(score, "double")(text_bytes(text_col), metadata_array(metadata))


def document_quality(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Quality score of every document; a quarter of the ids is held out from learning."""
    documents = read_table(spark, folder, "documents")
    held_out = remainder_is("doc_id", 4, 2)
    model = fit_quality(documents, read_table(spark, folder, "labels").where(~held_out), metadata=["n_chars"])
    return (documents.select("doc_id", quality_score(model, metadata=["n_chars"]).alias("score"))
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
