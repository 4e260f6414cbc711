"""Reading tables, splitting texts into words and keeping results, shared by the text operators.

Texts reach Python as UTF-8 bytes.  ``bytes.split()`` splits at exactly the
six ASCII white-space characters and ``bytes.lower()`` changes only A-Z, so
words come out the same as from the pattern ``[^\\x20\\x09-\\x0D]+``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import scratch_path

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Bytes that continue a UTF-8 character; all others start one.
CONTINUATION = bytes(range(0x80, 0xC0))
ROWS_AT_ONCE = 200


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage: later steps reread the files when an executor is lost.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remainder_is(id_col: str, divisor: int, value: int) -> Column:
    """Whether crc32 of the id as text leaves ``value``; false for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % divisor == value, F.lit(False))


def drawn(column: str, wanted: int, rows: int) -> Column:
    """Whether a row is among about ``wanted`` of ``rows``, by the column's hash; works at any size."""
    share = min(1.0, wanted / max(rows, 1))
    return F.xxhash64(column) <= F.lit(min(int(share * 2.0 ** 64) - 2 ** 63, 2 ** 63 - 1))


def known_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """One ``label`` per id: the smallest, should ids repeat.  Null ids and labels are left out."""
    return (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
            .groupBy(id_col).agg(F.min(label_col).alias("label")))


def sampled_labels(labels: DataFrame, id_col: str, label_col: str, max_rows: int) -> DataFrame:
    """One label per id (the smallest, should ids repeat), for about ``max_rows`` ids at most.

    Ids are chosen by hash.  Null ids and labels are left out.
    """
    known = known_labels(labels, id_col, label_col)
    return known.where(drawn(id_col, max_rows, known.count()))


def text_bytes(column: str = "text") -> Column:
    """The text as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def text_function(schema: str, types: list[pa.DataType], start: Callable[[], Callable]) -> Callable[..., Column]:
    """A column function over texts that returns a struct of ``schema``.

    ``start`` runs once per task and returns a function from one text (bytes)
    and the values of any further columns to a tuple with one value per field.
    """
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        function = start()
        empty = pa.StructArray.from_arrays([pa.array([], kind) for kind in types], names)
        for columns in batches:
            parts = [empty]
            # a few rows at a time: Python objects take more memory than Arrow's arrays
            for at in range(0, len(columns[0]), ROWS_AT_ONCE):
                texts, *rest = (column[at:at + ROWS_AT_ONCE] for column in columns)
                rows = [function(text.as_py(), *more) for text, *more in zip(texts, *(c.to_pylist() for c in rest))]
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(field, kind) for field, kind in zip(zip(*rows), types)], names))
            yield pa.concat_arrays(parts)
        # the worker lives on and shares its memory with those of other steps
        pa.default_memory_pool().release_unused()

    # one column arrives as bare arrays, several as tuples
    def run_one(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return run((batch,) for batch in batches)

    def call(text: Column, *more: Column) -> Column:
        return F.arrow_udf(run if more else run_one, schema)(text, *more)

    return call


def removed_length(text: bytes, characters: bytes) -> int:
    """How many bytes of ``text`` are among ``characters``."""
    return len(text) - len(text.translate(None, characters))


class Memo(dict):
    """Computes a value per word and remembers it; once full it still answers but stores no more."""

    def __init__(self, compute: Callable, capacity: int = 300_000):
        super().__init__()
        self.compute, self.capacity = compute, capacity

    def __missing__(self, word: bytes):
        value = self.compute(word)
        if len(self) < self.capacity:
            self[word] = value
        return value
