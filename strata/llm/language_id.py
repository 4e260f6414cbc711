"""Language identification from averaged embeddings of hashed subwords.

A word's subwords are its runs of two to four bytes, the spaces around it included.  A text is the
average of the embeddings of all its subwords, and a linear softmax over it
gives a probability per language.  Both are fitted by stochastic gradient
descent.  A temperature calibrates the probabilities on documents set aside,
which also fix the probability below which a prediction is not ``accepted``.

Null texts and texts without any letter are ``und``, with score 0, as is every
text if no labelled document exists.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.quality_classifier import sums
from strata.llm.texts import drawn, read_table, remainder_is, text_bytes, text_function

BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
SPACE = 32
CHUNK_BYTES = 1 << 20
UNDETERMINED = "und"


def subword_counts(text: bytes) -> np.ndarray:
    """How often each bucket of subwords occurs in a text."""
    data = np.frombuffer(b" " + b" ".join(text.lower().split()) + b" ", np.uint8)
    total = np.zeros(BUCKETS)
    for start in range(0, len(data) - 1, CHUNK_BYTES):
        part = data[start:start + CHUNK_BYTES + 3]
        letters, inside = part.astype(np.uint32), part != SPACE
        two = letters[:-1] | letters[1:] << np.uint32(8)
        three = two[:-1] | letters[2:] << np.uint32(16)
        four = three[:-1] | letters[3:] << np.uint32(24)
        # a space may start or end a subword, not lie within one
        grams = np.concatenate([two[:CHUNK_BYTES], three[:CHUNK_BYTES][inside[1:-1][:CHUNK_BYTES]],
                                four[:CHUNK_BYTES][(inside[1:-2] & inside[2:-1])[:CHUNK_BYTES]]])
        total += np.bincount(grams * np.uint32(2654435761) >> np.uint32(32 - BUCKET_BITS), minlength=BUCKETS)
    return total


def text_subwords():
    def count(text: bytes) -> tuple[np.ndarray, np.ndarray]:
        total = subword_counts(text)
        found = np.flatnonzero(total)
        return found, total[found]

    return count


subwords_of = text_function("buckets array<int>, counts array<double>",
                            [pa.list_(pa.int32()), pa.list_(pa.float64())], text_subwords)


@dataclass
class LanguageModel:
    languages: list[str]
    logits: np.ndarray  # per subword bucket and language; their average scores a text
    bias: np.ndarray
    threshold: float


def softmax(logits: np.ndarray) -> np.ndarray:
    shifted = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return shifted / shifted.sum(axis=-1, keepdims=True)


def train(buckets: list[np.ndarray], counts: list[np.ndarray], languages: np.ndarray, width: int = 8,
          epochs: int = 5, batch: int = 64, rate: float = 0.2, precision: float = 0.99,
          seed: int = 5) -> LanguageModel:
    """Fit on four fifths of the documents and calibrate on the rest."""
    random = np.random.default_rng(seed)
    names, truth = np.unique(languages, return_inverse=True)
    embeddings = random.normal(0, 0.1, (BUCKETS, width))
    output, bias = random.normal(0, 0.1, (width, len(names))), np.zeros(len(names))
    order = random.permutation(len(truth))
    aside, learn = np.split(order, [len(order) // 5])
    steps, output_steps = np.full((BUCKETS, width), 1e-6), np.full(output.shape, 1e-6)

    def gather(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        index = np.concatenate([buckets[i] for i in chosen])
        value = np.concatenate([counts[i] / counts[i].sum() for i in chosen])
        return index, value, np.concatenate([[0], np.cumsum([len(buckets[i]) for i in chosen])])

    for _ in range(epochs):
        random.shuffle(learn)
        for start in range(0, len(learn), batch):
            chosen = learn[start:start + batch]
            index, value, offsets = gather(chosen)
            mean = sums(embeddings[index] * value[:, None], offsets)
            error = softmax(mean @ output + bias)
            error[np.arange(len(chosen)), truth[chosen]] -= 1
            error /= len(chosen)
            back = np.repeat(error @ output.T, np.diff(offsets), axis=0) * value[:, None]
            gradient = np.column_stack([np.bincount(index, column, BUCKETS) for column in back.T])
            steps += gradient ** 2
            embeddings -= rate * gradient / np.sqrt(steps)
            gradient = mean.T @ error
            output_steps += gradient ** 2
            output -= rate * gradient / np.sqrt(output_steps)
            bias -= rate * error.sum(axis=0)

    logits = embeddings @ output
    if not len(aside):
        return LanguageModel(names.tolist(), logits, bias, 0.0)
    index, value, offsets = gather(aside)
    raw = sums(logits[index] * value[:, None], offsets) + bias
    rows = np.arange(len(aside))
    heat = min(np.geomspace(0.1, 10, 41),
               key=lambda t: -np.log(softmax(raw / t)[rows, truth[aside]] + 1e-12).sum())
    best = softmax(raw / heat)
    right, top = best.argmax(axis=1) == truth[aside], best.max(axis=1)
    ranked = np.argsort(-top)
    precise = np.flatnonzero(np.cumsum(right[ranked]) / np.arange(1, len(ranked) + 1) >= precision)
    threshold = float(top[ranked[precise[-1]]]) if len(precise) else 1.0
    return LanguageModel(names.tolist(), logits / heat, bias / heat, threshold)


def fit_languages(documents: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  max_rows: int = 2_000) -> LanguageModel | None:
    """Learn from about ``max_rows`` different texts that have a letter, as many of each language.

    Copies of a text count once.  Should there be more than ``max_rows`` languages,
    the most frequent ones are learned.
    """
    known = (documents.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
             .select(F.col(lang_col).alias("known_lang"), F.col(text_col).alias("text")))
    languages = (known.groupBy("known_lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("texts"))
                 .orderBy(F.desc("texts"), "known_lang").limit(max_rows).collect())
    chosen = F.lit(False)
    for language in languages:
        taken = drawn("text", max_rows // len(languages), language["texts"])
        chosen = F.when(F.col("known_lang") == language["known_lang"], taken).otherwise(chosen)
    rows = (known.where(chosen).groupBy("known_lang", F.xxhash64("text")).agg(F.first("text").alias("text"))
            .select("known_lang", subwords_of(text_bytes("text")).alias("s"))
            .select("known_lang", "s.*").toArrow())
    if not rows.num_rows:
        return None
    return train([np.asarray(v.values) for v in rows["buckets"]], [np.asarray(v.values) for v in rows["counts"]],
                 np.array(rows["known_lang"].to_pylist()))


def language_of(model: LanguageModel | None, text_col: str = "text") -> Column:
    """A struct per text: ``lang_pred``, its probability ``score`` and whether it is ``accepted``."""

    def start():
        if model is None:
            return lambda text: (UNDETERMINED, 0.0, False)

        def predict(text: bytes) -> tuple[str, float, bool]:
            if not any(map(str.isalpha, text.decode("utf-8", "replace"))):
                return UNDETERMINED, 0.0, False
            counts = subword_counts(text)
            chances = softmax(counts @ model.logits / counts.sum() + model.bias)
            best = int(chances.argmax())
            return model.languages[best], float(chances[best]), bool(chances[best] >= model.threshold)

        return predict

    return text_function("lang_pred string, score double, accepted boolean",
                         [pa.string(), pa.float64(), pa.bool_()], start)(text_bytes(text_col))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out from learning."""
    documents = read_table(spark, folder, "documents")
    held_out = remainder_is("doc_id", 4, 2)
    model = fit_languages(documents.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), language_of(model).alias("l"))
            .select("doc_id", "held_out", "l.*"))
