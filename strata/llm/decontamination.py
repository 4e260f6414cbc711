"""Find benchmark phrases in documents with an FM-index per shard of texts.

A benchmark item is cut into phrases of ten consecutive words; a shorter item is
one phrase.  A task indexes its texts shard by shard and searches every phrase
backwards, word by word, in all texts of the shard at once.

The index numbers the words that occur in phrases; every other word ends a run,
as does the end of a text.  Runs shorter than the shortest phrase can't hold one
and are left out, so that a shard's index is small.  It has

* the suffix order of the runs, by doubling the compared length,
* the words before each suffix in a wavelet matrix, which counts how often a
  word occurs up to any row in one step per bit of its number,
* the text position of every 16th suffix and of each run's start, from which
  the positions of all occurrences follow.

Words are runs of digits, letters (A-Z in lower case) and all characters beyond
ASCII.  Null and empty texts have none; null and empty items have no phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.texts import read_table, text_bytes

PHRASE_WORDS = 10
SHARD_WORDS = 1_000_000
BLOCK_WORDS = 1_000_000
SAMPLE = 16
# Lower case for A-Z and a space for any other ASCII character that is no digit or letter.
TO_WORDS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def phrase_words(text: bytes) -> list[bytes]:
    return text.translate(TO_WORDS).split()


class WaveletMatrix:
    """Counts a symbol's occurrences before any position of a sequence."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = []
        for bit in range(int(largest).bit_length() - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            before = np.concatenate([[0], np.cumsum(ones, dtype=np.int32)])
            self.levels.append((bit, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        starts = np.zeros_like(ends)
        for bit, before, zeros in self.levels:
            one = (symbols >> bit & 1).astype(bool)
            starts = np.where(one, zeros + before[starts], starts - before[starts])
            ends = np.where(one, zeros + before[ends], ends - before[ends])
        return ends - starts


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order.  Zeros are all different, the earlier the smaller."""
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, ends.sum() + symbols).astype(np.int64)
    step = 1
    while True:
        after = np.zeros_like(rank)
        after[:-step] = rank[step:] + 1
        keys = rank * (len(symbols) + int(rank.max()) + 2) + after
        order = np.argsort(keys, kind="stable")
        new = np.concatenate([[0], np.cumsum(keys[order][1:] != keys[order][:-1])])
        rank[order] = new
        if new[-1] == len(symbols) - 1:
            return order
        step = min(2 * step, len(symbols) - 1)


class PhraseIndex:
    """An FM-index over ``symbols`` (0 ends a run; the last one is 0)."""

    def __init__(self, symbols: np.ndarray, largest: int):
        order = suffix_order(symbols)
        self.before = symbols[order - 1]
        self.ranks = WaveletMatrix(self.before, largest)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=largest + 1))])
        self.sampled = (order % SAMPLE == 0) | (self.before == 0)
        self.samples = order[self.sampled]
        self.sample_number = np.cumsum(self.sampled) - 1
        self.size = len(symbols)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges of the suffixes that start with each phrase (a row, padded with 0 in front)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for word in phrases.T[::-1]:
            low = np.where(word, self.first[word] + self.ranks.rank(word, low), low)
            high = np.where(word, self.first[word] + self.ranks.rank(word, high), high)
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, found by stepping back to a sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(open_rows := np.flatnonzero(~self.sampled[rows])):
            word = self.before[rows[open_rows]]
            rows[open_rows] = self.first[word] + self.ranks.rank(word, rows[open_rows])
            steps[open_rows] += 1
        return self.samples[self.sample_number[rows]] + steps


class Phrases:
    """The phrases of some benchmark items and the items that each belongs to."""

    def __init__(self, items: list[tuple[str, list[bytes]]], length: int = PHRASE_WORDS):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, words in items:
            ids = [self.numbers.setdefault(word, len(self.numbers) + 1) for word in words]
            for start in range(max(1, len(ids) - length + 1)):
                owners.setdefault(tuple(ids[start:start + length]), set()).add(item)
        self.items = list(owners.values())
        self.lengths = np.array([len(phrase) for phrase in owners])
        self.table = np.array([(0,) * (length - len(phrase)) + phrase for phrase in owners], np.int64)

    def occurrences(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``words`` (numbered, 0 for others) where phrases start, and which phrases."""
        inside = np.concatenate([[0], words > 0, [0]]).astype(np.int8)
        starts, ends = np.flatnonzero(np.diff(inside) == 1), np.flatnonzero(np.diff(inside) == -1)
        long = ends - starts >= self.lengths.min()
        sizes = (ends - starts)[long] + 1  # each run with the 0 that ends it
        if not len(sizes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        places = np.arange(sizes.sum()) + np.repeat(starts[long] - np.cumsum(sizes) + sizes, sizes)
        index = PhraseIndex(np.append(words, 0)[places], len(self.numbers))
        low, high = index.search(self.table)
        counts = np.maximum(high - low, 0)
        phrases = np.repeat(np.arange(len(counts)), counts)
        rows = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + low[phrases]
        return places[index.locate(rows)], phrases


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, those that touch or overlap joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


FOUND = "n_words long, spans array<struct<start:long,end:long>>, items array<string>"
FOUND_TYPES = [pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.list_(pa.string())]


def search_texts(phrases: Phrases, text: Column, earlier: Column) -> Column:
    """What :data:`FOUND` describes for each text, added to what ``earlier`` blocks of phrases found."""

    def find(texts: list[list[int]], earlier: list[dict | None]) -> Iterator[tuple]:
        lengths = np.array([len(words) for words in texts])
        begins = np.cumsum(lengths + 1) - lengths - 1  # a 0 ends each text
        words = np.zeros(int((lengths + 1).sum()), np.int64)
        for begin, ids in zip(begins, texts):
            words[begin:begin + len(ids)] = ids
        found = [([], set()) for _ in texts]
        positions, numbers = phrases.occurrences(words)
        owners = np.searchsorted(begins, positions, side="right") - 1
        for owner, start, number in zip(owners.tolist(), (positions - begins[owners]).tolist(), numbers.tolist()):
            found[owner][0].append((start, start + int(phrases.lengths[number])))
            found[owner][1].update(phrases.items[number])
        for n, (spans, items), old in zip(lengths.tolist(), found, earlier):
            if old:
                spans += [(span["start"], span["end"]) for span in old["spans"]]
                items |= set(old["items"])
            yield n, [{"start": start, "end": end} for start, end in merged(spans)], sorted(items)

    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        number = phrases.numbers.get
        for column, old in batches:
            rows, shard, size, begin = [], [], 0, 0
            for at, text in enumerate(column):
                words = phrase_words(text.as_py())
                shard.append(np.fromiter((number(word, 0) for word in words), np.int64, len(words)))
                size += len(words)
                if size >= SHARD_WORDS or at == len(column) - 1:
                    rows += find(shard, old[begin:at + 1].to_pylist())
                    shard, size, begin = [], 0, at + 1
            yield pa.StructArray.from_arrays(
                [pa.array(field, kind) for field, kind in zip(zip(*rows) if rows else [[]] * 3, FOUND_TYPES)],
                ["n_words", "spans", "items"])

    return F.arrow_udf(search, FOUND)(text, earlier)


def phrase_blocks(benchmark: DataFrame, item_col: str, text_col: str, least_words: int) -> Iterator[Phrases]:
    """The phrases of items with ``least_words`` or more in blocks of bounded size, read one after the other."""
    block, size = [], 0
    for row in benchmark.select(F.col(item_col).cast("string").alias("item"), text_bytes(text_col).alias("text")).toLocalIterator():
        if len(words := phrase_words(bytes(row["text"]))) >= least_words:
            block.append((row["item"] or "", words))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield Phrases(block)
            block, size = [], 0
    if block:
        yield Phrases(block)


def benchmark_overlap(benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", least_words: int = 1) -> Column:
    """A struct per text: its words, the merged spans (in words) that repeat the benchmark and the items found.

    Items of fewer than ``least_words`` words are not sought.
    """
    found = F.lit(None).cast(f"struct<{FOUND.replace(' long', ':long').replace(' array', ':array')}>")
    text = text_bytes(text_col)
    blocks = list(phrase_blocks(benchmark, item_col, "text", least_words)) or [Phrases([("", [b" "])])]  # a word that no text has
    for phrases in blocks:
        found = search_texts(phrases, text, found)
    return found


def document_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats the benchmark, and which items."""
    found = benchmark_overlap(read_table(spark, folder, "benchmark"))
    hit = F.aggregate("f.spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return (read_table(spark, folder, "documents").select("doc_id", found.alias("f"))
            .select("doc_id", "f.n_words", hit.alias("n_hit"), F.size("f.items").cast("long").alias("n_items"),
                    F.sha2(F.concat_ws(",", "f.items"), 256).alias("items_sha256"), (hit > 0).alias("contaminated")))
