"""Groups spelling variants: words that one inserted, deleted or replaced character turns into each other.

Two words are near when their common beginning and common end together reach
the longer word's length less one.  Words are laid out as padded matrices of code
points and compared block against block.

Only words that can be near meet in a block.  The one edit falls into some
stretch of two characters, and outside it both words agree; so each word joins
one block per stretch, keyed by the characters outside.  A pair is counted in
the block of the first stretch that fits.  Blocks of many words are split into
tiles, and every two tiles meet.

Null and empty texts have no words; repeated rows count again; other columns are
ignored; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.texts import stored, text_bytes
from strata.operators.relational import lookup_join

# Characters of a word besides a-z: the accented letters of Latin-1 and the signs between them.
ACCENTED = "À-ÿ"
# The characters that a block leaves open.
STRETCH = 2
TILE_WORDS = 512
# Distinct words that a task holds before it passes its counts on.
WORDS_HELD = 200_000
# Lookups of at most so many rows are sent to all tasks.
BROADCAST_ROWS = 100_000
BLOCK = ["longer", "part", "outside", "low_tile", "high_tile"]


def count_words(documents: DataFrame, text_col: str = "text", least_length: int = 6) -> DataFrame:
    """How often each run of at least ``least_length`` letters occurs; A-Z count as a-z."""
    runs = re.compile(f"[a-z{ACCENTED}]{{{least_length},}}")

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(runs.findall(text.as_py().lower().decode(errors="replace")))
                if len(held) > WORDS_HELD:
                    yield pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())})
                    held.clear()
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

    return (documents.select(text_bytes(text_col).alias("text")).mapInArrow(counts, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _in_blocks(words: DataFrame) -> DataFrame:
    """Each word once for every block, and every pair of tiles, that it belongs to."""
    stretches = F.ceil((F.col("longer") - 1) / STRETCH).cast("int")
    after = F.greatest(F.col("longer") - 1 - STRETCH * (F.col("part") + 1), F.lit(0))
    keyed = (words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longer"))
             .select("*", F.explode(F.sequence(F.lit(0), stretches - 1)).alias("part"))
             .select("*", F.xxhash64(F.substr("word", F.lit(1), STRETCH * F.col("part")), F.right("word", after)).alias("outside")))
    block = F.struct("longer", "part", "outside")
    large = keyed.groupBy(block.alias("block")).agg(F.count("*").alias("words")).where(F.col("words") > TILE_WORDS)
    tiles = F.ceil(F.coalesce("words", F.lit(1)) / TILE_WORDS)
    return (lookup_join(keyed, large, block, "block", max_broadcast_rows=BROADCAST_ROWS)
            .select("*", F.pmod(F.xxhash64("word"), tiles).cast("int").alias("tile"),
                    F.explode(F.sequence(F.lit(0), tiles.cast("int") - 1)).alias("other"))
            .select("longer", "part", "outside", F.least("tile", "other").alias("low_tile"),
                    F.greatest("tile", "other").alias("high_tile"), "tile", "word", "n"))


def _code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' lengths and code points, padded with zeros: one matrix aligned left, one right."""
    lengths = np.fromiter(map(len, words), int, len(words))
    width = int(lengths.max())
    left = np.array(words, f"<U{width}").view("<u4").reshape(len(words), width)
    right = np.array([word.rjust(width, "\0") for word in words], f"<U{width}").view("<u4").reshape(len(words), width)
    return lengths, left, right


def _agreeing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many columns from the left each row of ``a`` equals that of ``b``."""
    differs = np.ones((len(a), a.shape[1] + 1), bool)
    differs[:, :-1] = a != b
    return differs.argmax(axis=1)


def near_pairs(words: list[str], block: np.ndarray, tile: np.ndarray, split: np.ndarray, longer: np.ndarray,
               part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the near pairs within blocks; rows of one block lie together.

    In a ``split`` block, which holds two tiles, only words of different tiles meet.
    """
    lengths, left, right = _code_points(words)
    first, second = [], []
    rows = np.arange(len(words))
    for distance in range(1, len(words)):
        # each block against itself, moved by a further row
        rows = rows[rows < len(words) - distance]
        rows = rows[block[rows] == block[rows + distance]]
        if not len(rows):
            break
        a = rows[(np.maximum(lengths[rows], lengths[rows + distance]) == longer[rows])
                 & ~(split[rows] & (tile[rows] == tile[rows + distance]))]
        b = a + distance
        shorter = np.minimum(lengths[a], lengths[b])
        start = np.minimum(_agreeing(left[a], left[b]), shorter)
        end = np.minimum(_agreeing(right[a, ::-1], right[b, ::-1]), shorter)
        earliest = np.maximum(longer[a] - 1 - end, 0)
        near = (start + end >= longer[a] - 1) & (np.maximum(earliest - 1, 0) // STRETCH == part[a])
        first.append(a[near])
        second.append(b[near])
    return np.concatenate([*first, rows[:0]]), np.concatenate([*second, rows[:0]])


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word and batch: how many near words it has, and the most frequent of them."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        # the last block may go on in the next batch
        last = _block_numbers(table)
        whole = int(np.searchsorted(last, last[-1]))
        rest = table.slice(whole)
        yield from _linked(table.slice(0, whole))
    if rest is not None:
        yield from _linked(rest)


def _block_numbers(table: pa.Table) -> np.ndarray:
    keys = np.stack([table[name].to_numpy() for name in BLOCK])
    return np.concatenate([[0], np.cumsum((keys[:, 1:] != keys[:, :-1]).any(axis=0))])


def _linked(table: pa.Table) -> Iterator[pa.RecordBatch]:
    if len(table) < 2:
        return
    column = {name: table[name].to_numpy() for name in ["n", "tile", *BLOCK] if name != "outside"}
    words = table["word"].to_pylist()
    a, b = near_pairs(words, _block_numbers(table), column["tile"], column["low_tile"] != column["high_tile"],
                      column["longer"], column["part"])
    if not len(a):
        return
    _, rank = np.unique(np.array(words), return_inverse=True)
    word, near = np.concatenate([a, b]), np.concatenate([b, a])
    order = np.lexsort((rank[near], -column["n"][near], rank[word]))
    word, near = word[order], near[order]
    _, start, count = np.unique(rank[word], return_index=True, return_counts=True)
    yield pa.RecordBatch.from_arrays(
        [pa.array([words[i] for i in word[start]]), pa.array(count, pa.int64()), pa.array(column["n"][near[start]], pa.int64()),
         pa.array([words[i] for i in near[start]])], ["word", "n_near", "form_n", "form"])


def group_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Find for each ``word`` with its count ``n`` the form that it most likely stands for.

    ``words`` holds distinct words of two characters at least.  ``form`` is the
    near word of largest count, if that is at least ``times`` the word's own (ties:
    the first in code-point order), else null; ``root`` follows the forms to the last.
    ``n_near`` counts the near words, ``form_n`` is the form's count.
    """
    links = (_in_blocks(words).repartition(*BLOCK).sortWithinPartitions(*BLOCK)
             .mapInArrow(_links, "word string, n_near long, form_n long, form string"))
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form")))
    near = (words.unionByName(links, allowMissingColumns=True).groupBy("word")
            .agg(F.max("n").alias("n"), F.coalesce(F.sum("n_near"), F.lit(0)).alias("n_near"), best.alias("best")))
    frequent = -F.col("best.less") >= times * F.col("n")
    near = stored(near.select("word", "n", "n_near", F.when(frequent, F.col("best.form")).alias("form"),
                              F.when(frequent, -F.col("best.less")).alias("form_n")), "near-words")
    roots = _roots(near.where("form is not null").select("word", F.col("form").alias("root")))
    return (near.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def _roots(steps: DataFrame) -> DataFrame:
    """Follow each word's steps to the last; every round doubles how far they reach.

    Counts grow along the steps, so there are no circles.
    """
    while True:
        onward = steps.select(F.col("word").alias("at"), F.col("root").alias("further"))
        joined = lookup_join(steps, onward, "root", "at", max_broadcast_rows=BROADCAST_ROWS)
        reached = stored(joined.select("word", F.coalesce("further", "root").alias("root"),
                                       F.col("further").isNotNull().alias("moved")), "roots")
        steps = reached.select("word", "root")
        if reached.where("moved").isEmpty():
            return steps


def variants(documents: DataFrame, text_col: str = "text", least_length: int = 6, least_count: int = 5,
             times: int = 5) -> DataFrame:
    """Group the words of all texts that have at least ``least_length`` characters and occur ``least_count`` times."""
    words = stored(count_words(documents, text_col, least_length).where(F.col("n") >= least_count), "words")
    return group_variants(words, times)
