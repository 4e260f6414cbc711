"""Language-model scores from all ways to cut a text into subwords.

The model draws words one after the other until an end.  It draws a word either
whole or as subwords: one that starts a word, then others until the word ends.
A word's probability is the sum over all segmentations that spell it, added up
by a forward recursion in log space.

Subwords are those of an existing vocabulary; whole words are all those of the
training texts.  The vocabulary's own scores give the first weights.  Expectation
maximisation over every distinct training word then gives each subword its
expected share of all segmentations.  Every word passes on :data:`DISCOUNT` of
its count to the subwords that spell it, so that they are weighted for words yet
unseen, and keeps the rest as a whole word.

Beside it stands a plain unigram model of whole words with add-one smoothing.
Every distinct word is scored once.  Scores of frequent words, whose number is
bounded, go to the tasks that read the texts; those of all others are joined.

Null and empty texts consist of the end alone.  Without training documents all
counts are 0 and the first weights stay.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.texts import read_table, remainder_is, stored, text_bytes, text_function

WORD_START = "▁"
LISTED_WORDS = 200_000
# Distinct words counted in a task before their counts are passed on.
COUNTED_WORDS = 200_000
DISCOUNT = 0.75
# Letters in a table of words.
TABLE_CELLS = 100_000
LOG10 = math.log(10)


def log_sum(terms: np.ndarray) -> np.ndarray:
    """Logarithm of the summed exponentials over the first axis."""
    top = terms.max(axis=0)
    safe = np.where(np.isfinite(top), top, 0.0)
    with np.errstate(divide="ignore"):
        return np.log(np.exp(terms - safe).sum(axis=0)) + safe


def next_hash(hashes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Hashes of strings that go on by one letter."""
    mixed = (hashes ^ letters) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ mixed >> np.uint64(31)


def letter_table(words: list[str]) -> np.ndarray:
    """Code points, one row per word, filled up with 0."""
    width = max(map(len, words))
    text = "".join(word.ljust(width, "\0") for word in words)
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).reshape(len(words), width).astype(np.uint64)


def by_length(words: list[str]) -> Iterator[np.ndarray]:
    """Positions of words in groups of similar length whose tables stay small."""
    lengths = np.array([len(word) for word in words])
    order, start = np.argsort(lengths, kind="stable"), 0
    while start < len(order):
        end = min(len(order), start + TABLE_CELLS)
        while end > start + 1 and (end - start) * lengths[order[end - 1]] > TABLE_CELLS:
            end = start + (end - start) // 2
        yield order[start:end]
        start = end


@dataclass
class Lattice:
    """Natural-log weights, first of subwords, bytes (for characters that no subword covers) and the end of a word.

    Then those of a whole word for each time it was counted, of a word drawn as subwords and of the text's end.
    """

    pieces: list[str]
    weights: np.ndarray
    byte_weights: np.ndarray
    word_end: float
    whole: float = 0.0
    spelled: float = 0.0
    end: float = 0.0

    def __post_init__(self):
        self.longest = max(map(len, self.pieces))
        hashes = np.zeros(len(self.pieces), np.uint64)
        for column in letter_table(self.pieces).T:
            hashes = np.where(column > 0, next_hash(hashes, column), hashes)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]

    def edges(self, letters: np.ndarray, lengths: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each length from 1: weight and number of the subword that starts at each position, -inf and -1 if none."""
        out, hashes = [], np.zeros(letters.shape, np.uint64)
        for length in range(1, min(self.longest, letters.shape[1]) + 1):
            hashes = next_hash(hashes[:, :letters.shape[1] - length + 1], letters[:, length - 1:])
            place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            number = np.where(self.hashes[place] == hashes, self.order[place], -1)
            weight = np.where(number >= 0, self.weights[number], -np.inf)
            if length == 1:
                bare = (number < 0) & (np.arange(letters.shape[1]) < lengths[:, None])
                for letter in np.unique(letters[bare]):
                    found = bare & (letters == letter)
                    weight[found] = self.byte_weights[list(chr(letter).encode("utf-8", "replace"))].sum()
            out.append((weight, number))
        return out

    @staticmethod
    def forward(edges: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Log probability of all segmentations of each word's prefixes."""
        total = np.full((len(edges[0][0]), edges[0][0].shape[1] + 1), -np.inf)
        total[:, 0] = 0
        for end in range(1, total.shape[1]):
            total[:, end] = log_sum(np.stack([total[:, end - n - 1] + edges[n][0][:, end - n - 1]
                                              for n in range(min(end, len(edges)))]))
        return total

    def score(self, words: list[bytes]) -> np.ndarray:
        """Natural-log probability of each word drawn as subwords."""
        texts = [WORD_START + word.decode("utf-8", "replace") for word in words]
        spelled = np.zeros(len(words))
        for group in by_length(texts):
            lengths = np.array([len(texts[i]) for i in group])
            total = self.forward(self.edges(letter_table([texts[i] for i in group]), lengths))
            spelled[group] = total[np.arange(len(group)), lengths]
        return spelled + self.spelled + self.word_end

    def expected(self, words: list[bytes], times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each subword and each byte is expected if the words occur so many ``times``, drawn as subwords."""
        texts = [WORD_START + word.decode("utf-8", "replace") for word in words]
        counts, byte_counts = np.zeros(len(self.pieces)), np.zeros(256)
        for group in by_length(texts):
            lengths, letters = np.array([len(texts[i]) for i in group]), letter_table([texts[i] for i in group])
            edges = self.edges(letters, lengths)
            before = self.forward(edges)
            after = np.where(np.arange(letters.shape[1] + 1) == lengths[:, None], 0.0, -np.inf)
            for start in range(letters.shape[1] - 1, -1, -1):
                onward = log_sum(np.stack([edges[n][0][:, start] + after[:, start + n + 1]
                                           for n in range(min(letters.shape[1] - start, len(edges)))]))
                after[:, start] = np.where(start < lengths, onward, after[:, start])
            for n, (weight, number) in enumerate(edges):
                share = times[group][:, None] * np.exp(before[:, :weight.shape[1]] + weight + after[:, n + 1:] - after[:, :1])
                found = number >= 0
                counts += np.bincount(number[found], share[found], len(counts))
                if n == 0:
                    for row, at in zip(*np.nonzero(~found & (share > 0))):
                        np.add.at(byte_counts, list(chr(letters[row, at]).encode("utf-8", "replace")), share[row, at])
        return counts, byte_counts


def vocabulary_scores(model_file: str) -> dict[str, float]:
    """The pieces of a SentencePiece file with their scores, special and byte pieces left out."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}


def normalised(pieces: list[str], counts: np.ndarray, byte_counts: np.ndarray, words: float) -> Lattice:
    """Turn the counts of subwords in ``words`` words into log shares, apart for those that start a word."""
    starting = np.array([piece.startswith(WORD_START) for piece in pieces])
    others = counts[~starting].sum() + byte_counts.sum() + words
    return Lattice(pieces, np.log(counts / np.where(starting, counts[starting].sum(), others)),
                   np.log(byte_counts / others), math.log(words / others))


def first_weights(scores: dict[str, float]) -> Lattice:
    """Weights that fall with the rank of a piece's score."""
    order = sorted(scores, key=scores.get, reverse=True)
    return normalised(order, 1 / (np.arange(len(order)) + 10), np.full(256, 1e-5), 1.0)


def count_words(documents: DataFrame, text_col: str) -> DataFrame:
    """(``word``, ``n``) over all texts, A-Z in lower case."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[bytes] = Counter()

        def flushed() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays([pa.array(list(words), pa.binary()), pa.array(list(words.values()), pa.int64())],
                                              ["word", "n"])
            words.clear()
            return rows

        for batch in batches:
            for text in batch["text"]:
                words.update(text.as_py().lower().split())
                if len(words) > COUNTED_WORDS:
                    yield flushed()
        yield flushed()

    return (documents.select(text_bytes(text_col).alias("text")).mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def fitted(lattice: Lattice, counts: DataFrame, words: int, distinct: int, ends: int, steps: int = 2) -> Lattice:
    """Fit subwords to the ``distinct`` words of ``counts``; ``words`` is their sum and ``ends`` the number of texts."""
    spelled = DISCOUNT * max(distinct, 1)
    for _ in range(steps):
        lattice = normalised(lattice.pieces, *expected_counts(lattice, counts), spelled)
    total = math.log(words + ends)
    return replace(lattice, whole=-total, spelled=math.log(spelled) - total, end=math.log(ends) - total)


def expected_counts(lattice: Lattice, counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each subword and each byte is expected in the words passed on to subwords."""
    size = len(lattice.pieces)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 256)
        for batch in batches:
            words = batch["word"].to_pylist()
            total += np.concatenate(lattice.expected(words, np.full(len(words), DISCOUNT))) if words else 0.0
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["number", "n"])

    shares = (counts.mapInArrow(expect, "number long, n double").groupBy("number")
              .agg(F.sum("n").alias("n")).toArrow())  # one row per subword or byte at most
    total = np.full(size + 256, 0.02)  # for words yet unseen
    total[shares["number"].to_numpy()] += shares["n"].to_numpy()
    return total[:size], total[size:]


def word_scores(words: DataFrame, lattice: Lattice) -> DataFrame:
    """``words`` (``word``, ``n``) with their log10 probability, whole or as subwords, as ``score``."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, n = np.zeros(0), batch["n"].to_numpy()
            if len(batch):
                whole = np.where(n > 0, np.log(np.maximum(n, 1) - DISCOUNT) + lattice.whole, -np.inf)
                scores = np.logaddexp(lattice.score(batch["word"].to_pylist()), whole) / LOG10
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.array(scores)], ["word", "n", "score"])

    return words.select("word", "n").mapInArrow(score, "word binary, n long, score double")


def text_sums(documents: DataFrame, frequent: pa.Table, id_col: str, text_col: str) -> DataFrame:
    """Sums over the ``frequent`` words of each text; the others are listed in ``rare`` with their number."""
    def start():
        place = {word: i for i, word in enumerate(frequent["word"].to_pylist())}
        n = frequent["n"].to_numpy()
        # the last value, 0, stands for words that are not in the table
        bases, known, scores = (np.append(column, 0) for column in (np.log10(n + 1), n > 0, frequent["score"].to_numpy()))

        def sums(text: bytes) -> tuple:
            words = text.lower().split()
            places = np.fromiter(map(place.get, words, repeat(-1)), np.int64, len(words))
            rare = Counter(words[i] for i in np.flatnonzero(places < 0))
            return (len(words) + 1, int(known[places].sum()), float(bases[places].sum()), float(scores[places].sum()),
                    list(rare.items()))

        return sums

    sums = text_function("n_tokens long, known long, base double, score double, rare map<binary,long>",
                         [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.map_(pa.binary(), pa.int64())], start)
    return documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                            sums(text_bytes(text_col)).alias("s")).select("row", "id", "s.*")


def score_texts(documents: DataFrame, training: DataFrame, model_file: str, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``n_tokens`` (words and the end), ``n_known`` (of them in ``training``),
    ``train_tokens``, ``base_score`` (whole words) and ``score`` (subword lattice), both log10 probabilities."""
    counts = stored(count_words(training, text_col), "word-counts")
    ends = training.count()
    # words by size class of their count, four classes to a doubling
    size_class = F.floor(4 * F.log2("n"))
    classes = counts.groupBy(size_class.alias("c")).agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("n")).collect()
    total = sum(row["n"] for row in classes) + ends
    distinct = sum(row["words"] for row in classes) + (ends > 0)
    listed, least = 0, math.inf
    for row in sorted(classes, key=lambda row: -row["c"]):
        if (listed := listed + row["words"]) > LISTED_WORDS:
            break
        least = row["c"]
    is_frequent = size_class >= F.lit(float(least))
    lattice = first_weights(vocabulary_scores(model_file))
    if ends:
        lattice = fitted(lattice, counts, total - ends, distinct - 1, ends)

    frequent = word_scores(counts.where(is_frequent), lattice).toArrow()
    rows = stored(text_sums(documents, frequent, id_col, text_col), "sums")
    rare = stored(rows.select("row", F.explode("rare").alias("word", "times")), "rare-words")
    scored = word_scores(rare.select("word").distinct().join(counts, "word", "left").fillna(0, ["n"]), lattice)
    more = (rare.join(scored, "word").groupBy("row")
            .agg(F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_base"),
                 F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("more_known"),
                 F.sum(F.col("times") * F.col("score")).alias("more_score")))

    def whole(part: str) -> Column:
        return F.col(part) + F.coalesce(f"more_{part}", F.lit(0))

    n_tokens = F.col("n_tokens")
    return rows.drop("rare").join(more, "row", "left").select(
        "id", "n_tokens", (whole("known") + int(ends > 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (whole("base") + math.log10(ends + 1) - n_tokens * math.log10(total + distinct + 1)).alias("base_score"),
        (whole("score") + lattice.end / LOG10).alias("score"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a seventh of the ids is held out from learning."""
    documents = read_table(spark, folder, "documents")
    held_out = remainder_is("doc_id", 7, 2)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return (score_texts(documents, documents.where(~held_out), vocabulary).withColumnRenamed("id", "doc_id")
            .select("doc_id", remainder_is("doc_id", 7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                    "base_score", "score"))
