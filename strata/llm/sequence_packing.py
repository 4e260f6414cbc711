"""Packs the token ids of documents into as few sequences of a fixed size as it can.

Only documents longer than a sequence are cut.  What matters for packing is how
many pieces there are of each length, and that table has no more rows than a
sequence has tokens, however many documents there are.  :func:`fill` works on it
alone: an index holds all sums of one, two and three lengths at hand, a gap is
closed by a combination that fits exactly, and the combination is repeated as
often as the pieces allow.  What can't be placed so goes into the smallest gap
that holds it.  The pieces are then numbered by length, across all tasks, and each
finds its place from its number.

Null texts count as empty and give a piece with the end id alone; repeated rows
have pieces each; an empty table gives no rows.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.texts import read_table, stored, text_bytes
from strata.operators.dimensional import number_rows

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Byte-level BPE: ``tiktoken`` for plain texts, ``tokenizers`` for those that hold a special token.

    Both read the same vocabulary and give the same ids.
    """

    def __init__(self, vocabulary: str, ranks: bytes):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        pairs = (line.split() for line in ranks.splitlines())
        self.plain = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, special_tokens={},
                                       mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})

    def ids(self, text: str) -> list[int]:
        if any(token in text for token in self.special):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return self.plain.encode_ordinary(text)


def token_pieces(documents: DataFrame, vocabulary_file: str, ranks_file: str, end_id: int, size: int = 1024,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of each text and an end id, in pieces of ``size``; the first piece of several may be shorter.

    Returns ``id``, ``piece`` (from 0), ``start`` (the text's ids before it),
    ``length`` and ``ids`` (little-endian, 4 bytes each).
    """
    with open(vocabulary_file, encoding="utf-8") as vocabulary, open(ranks_file, "rb") as ranks:
        # Python workers keep a broadcast value between tasks, and with it the encoder.
        kept = documents.sparkSession.sparkContext.broadcast({"files": (vocabulary.read(), ranks.read())})
    names = ["id", "piece", "start", "length", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in kept.value:
            kept.value["encoder"] = Encoder(*kept.value["files"])
        ids_of = kept.value["encoder"].ids
        for batch in batches:
            rows = []
            for at, text in enumerate(batch["text"]):
                ids = np.array([*ids_of(text.as_py().decode(errors="replace")), end_id], "<u4")
                ends = range((len(ids) - 1) % size + 1, len(ids) + 1, size)
                rows += [(at, piece, max(end - size, 0), end - max(end - size, 0), ids[max(end - size, 0):end].tobytes())
                         for piece, end in enumerate(ends)]
            if rows:
                at, *columns = zip(*rows)
                types = [pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(at)), *map(pa.array, columns, types)], names)

    return (documents.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
            .mapInArrow(cut, f"id {documents.schema[id_col].dataType.simpleString()}, piece int, start long, length long, "
                             "ids binary"))


@dataclass
class Sequences:
    """``count`` sequences filled alike: lengths in order, each with how often it follows itself."""

    count: int
    gap: int
    lengths: list[tuple[int, int]] = field(default_factory=list)


def exact_complement(gap: int, left: np.ndarray, index: list[np.ndarray]) -> list[int] | None:
    """Up to three lengths at hand that add up to ``gap``, the longest first; None if there are none.

    ``left`` counts the pieces of each length; ``index`` tells which sums of one,
    two and three lengths exist.
    """
    def at_hand(lengths: list[int]) -> bool:
        return all(left[n] >= lengths.count(n) for n in lengths)

    def closed(gap: int, pieces: int) -> Iterator[list[int]]:
        if pieces == 1:
            yield [gap]
            return
        # the rest must be a sum of the other pieces
        longest = np.arange(gap - 1, 0, -1)
        for n in longest[(left[longest] > 0) & index[pieces - 2][gap - longest]]:
            for others in closed(gap - int(n), pieces - 1):
                yield [int(n), *others]

    if not gap:
        return []
    for pieces in (1, 2, 3):
        if index[pieces - 1][gap]:
            found = next(filter(at_hand, closed(gap, pieces)), None)
            if found:
                return found
    return None


def sums(left: np.ndarray) -> list[np.ndarray]:
    """Which lengths are sums of one, two and three lengths at hand."""
    one = left > 0
    two = np.convolve(one, one.astype(float))[:len(left)] > 0.5
    return [one, two, np.convolve(two, one.astype(float))[:len(left)] > 0.5]


def fill(counts: dict[int, int], size: int) -> list[Sequences]:
    """Pack ``counts`` pieces of each length into sequences of ``size``.

    Closing gaps early uses up short pieces that later gaps need, so several
    bounds for which pieces may close gaps are tried; the fewest sequences win.
    """
    plans = [complete_exactly(counts, size), *(close_gaps(counts, size, size // part) for part in (4, 8, 16, 32))]
    return min(plans, key=lambda plan: sum(filled.count for filled in plan))


def _left(counts: dict[int, int], size: int) -> np.ndarray:
    left = np.zeros(size + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    return left


def _take(filled: Sequences, pieces: list[int], left: np.ndarray) -> Sequences:
    """Add ``pieces`` to as many of the sequences as there are pieces for."""
    copies = {n: pieces.count(n) for n in pieces}
    times = min(filled.count, *(int(left[n]) // k for n, k in copies.items()))
    for n, k in copies.items():
        left[n] -= times * k
    return Sequences(times, filled.gap - sum(pieces), [*filled.lengths, *copies.items()])


def complete_exactly(counts: dict[int, int], size: int) -> list[Sequences]:
    """Complete each length, the longest first, with pieces that fit exactly, then place the others."""
    left, done = _left(counts, size), []
    for length in range(size, 0, -1):
        while left[length]:
            others = left.copy()
            others[length] -= 1
            found = exact_complement(size - length, others, sums(left))
            if found is None:
                break
            done.append(_take(Sequences(int(left[length]), size), [length, *found], left))
    return done + best_fit({int(n): int(left[n]) for n in left.nonzero()[0]}, size, [])


def close_gaps(counts: dict[int, int], size: int, short: int) -> list[Sequences]:
    """Place the long pieces, close their gaps exactly with pieces up to ``short``, then place the others."""
    begun = best_fit({n: count for n, count in counts.items() if n > short}, size, [])
    left, closed, unclosed = _left({n: count for n, count in counts.items() if n <= short}, size), [], []
    index = sums(left)
    for filled in sorted(begun, key=lambda s: s.gap):
        while filled.count and (found := exact_complement(filled.gap, left, index)):
            closed.append(_take(filled, found, left))
            filled = Sequences(filled.count - closed[-1].count, filled.gap, filled.lengths)
            if not left[found].all():
                index = sums(left)
        if filled.count:
            unclosed.append(filled)
    return closed + best_fit({int(n): int(left[n]) for n in left.nonzero()[0]}, size, unclosed)


def best_fit(counts: dict[int, int], size: int, begun: list[Sequences]) -> list[Sequences]:
    """Longest pieces first, each into the smallest gap of the ``begun`` sequences that holds it."""
    begun = list(begun)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            fitting = min((s for s in begun if s.gap >= length), key=lambda s: s.gap, default=None)
            if fitting is None:
                fitting = Sequences(left, size)
            else:
                begun.remove(fitting)
            copies = min(fitting.gap // length, left)
            times = min(fitting.count, left // copies)
            begun.append(Sequences(times, fitting.gap - length * copies, [*fitting.lengths, (length, copies)]))
            left -= times * copies
            if fitting.lengths and times < fitting.count:
                begun.append(Sequences(fitting.count - times, fitting.gap, fitting.lengths))
    return begun


def pack(pieces: DataFrame, size: int = 1024) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there, by its ``length`` (1 to ``size``).

    All columns stay.  Store costly ``pieces`` first, as they are read twice.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    below = dict(zip(sorted(counts), np.cumsum([0, *(counts[n] for n in sorted(counts))]).tolist()))
    # Runs of pieces that are placed alike: first number, copies in a row, first sequence, offset, length.
    runs, sequences = [], 0
    for filled in fill(counts, size):
        offset = 0
        for length, copies in filled.lengths:
            runs.append((below[length], copies, sequences, offset, length))
            below[length] += filled.count * copies
            offset += length * copies
        sequences += filled.count
    places = np.array(sorted(runs), np.int64).reshape(-1, 5).T

    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for numbers in batches:
            number = numbers.to_numpy(zero_copy_only=False) - 1
            first, copies, sequence, offset, length = places[:, np.searchsorted(places[0], number, "right") - 1]
            row, copy = np.divmod(number - first, copies)
            yield pa.StructArray.from_arrays([pa.array(sequence + row), pa.array(offset + copy * length)],
                                             ["sequence_id", "offset"])

    numbered, _ = number_rows(pieces, [F.col("length")], "number")
    placed = numbered.withColumn("place", F.arrow_udf(place, "sequence_id long, offset long")("number"))
    return placed.select(*pieces.columns, "place.*")


def training_sequences(packed: DataFrame) -> DataFrame:
    """Join the ``ids`` of packed pieces: one row per ``sequence_id``, of at most one sequence's size."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda joined, part: F.concat(joined, part["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents, each ended by id 2, into sequences of 1,024 tokens; say where each piece lies."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    pieces = token_pieces(read_table(spark, folder, "documents"), os.path.join(tokenizers, "byte_bpe_50k.json"),
                          os.path.join(tokenizers, "byte_bpe_50k.tiktoken"), end_id=2)
    # only the checksums of the ids move on
    described = pieces.select(F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(stored(described, "token-pieces"))
