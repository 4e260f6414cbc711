"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

A record is::

    length    8 bytes, little-endian, of the ids in bytes
    checksum  4 bytes, of the length
    ids       2 bytes each (4 for vocabularies of over 65,536), little-endian
    checksum  4 bytes, of the ids

Checksums are CRC-32, rotated and shifted by a constant so that data which
itself holds checksums can't pass for a frame.  Records lie in ascending id
order across the files ``tokens-00000.bin`` and on.  The Parquet table ``index``
has the file, offset and length of every record.

Null and empty texts give a record with the end id alone; rows with a null id
come first; repeated rows have a record each.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.shared_files import Reader, new_file
from strata.llm.texts import Memo, read_table, text_bytes
from strata.session import scratch_path

# Bytes of a record before and after its ids.
HEAD, TAIL = 12, 4
FULL_STOP_OR_COMMA = (b".", b",")
WORDS_HELD = 500_000
# Special tokens look like <|endoftext|>.
SPECIAL_START = b"<|"


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return b"".join([length, struct.pack("<I", masked_checksum(length)), data, struct.pack("<I", masked_checksum(data))])


def unframed(record: bytes) -> bytes:
    """The data of one record; raises ``ValueError`` if a checksum or length is wrong."""
    data = record[HEAD:-TAIL]
    if record != framed(data):
        raise ValueError("damaged record")
    return data


class WordEncoder(Memo):
    """Ids of a lower-case word, packed; the tokenizer never joins text across white space."""

    def __init__(self, tokenizer, packing: str, capacity: int):
        super().__init__(self.encode, capacity)
        self.tokenizer, self.packing = tokenizer, packing

    def encode(self, word: bytes) -> bytes:
        # a full stop or comma after a letter is a token of its own
        if word[-1:] in FULL_STOP_OR_COMMA and word[-2:-1].isalpha():
            return self[word[:-1]] + self[word[-1:]]
        return self.packed_ids(word)

    def packed_ids(self, text: bytes) -> bytes:
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, self.packing).tobytes()

    def text_ids(self, text: bytes) -> bytes:
        # special tokens count only as they are written, so such a text isn't changed or cut
        if SPECIAL_START in text:
            return self.packed_ids(text)
        return b"".join(map(self.__getitem__, text.lower().split()))


def write_tokens(documents: DataFrame, tokenizer_file: str, end_id: int, folder: str, id_col: str = "doc_id",
                 text_col: str = "text", words_held: int = WORDS_HELD) -> DataFrame:
    """Write all texts as token records below ``folder`` and return the index.

    For a tokenizer that drops white space and case, as word-level BPE does.  Each
    worker remembers the ids of ``words_held`` words: more take memory, fewer time.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = file.read()
    packing = "<u2" if Tokenizer.from_str(vocabulary).get_vocab_size() <= 1 << 16 else "<u4"
    # Python workers keep a broadcast value between tasks, and with it the words encoded so far.
    kept = documents.sparkSession.sparkContext.broadcast({"vocabulary": vocabulary})
    end = np.array([end_id], packing).tobytes()
    width = len(end)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = kept.value
        if "encoder" not in state:
            state["encoder"] = WordEncoder(Tokenizer.from_str(state["vocabulary"]), packing, words_held)
        ids_of = state["encoder"].text_ids
        part = TaskContext.get().partitionId()
        first = next(batches, None)
        if first is None:
            return
        path, offset, before = f"{folder}/tokens-{part:05d}.bin", 0, 0
        rows = []
        with new_file(path) as stream:
            while first is not None:
                lengths, counts = [], []
                for text in first["text"]:
                    ids = ids_of(text.as_py()) + end
                    record = framed(ids)
                    stream.write(record)
                    lengths.append(len(record))
                    counts.append(len(ids) // width)
                ends, seen = np.cumsum(lengths), np.cumsum(counts)
                rows.append(pa.RecordBatch.from_arrays(
                    [first["id"], pa.array([part] * len(lengths), pa.int32()), pa.array([path] * len(lengths)),
                     pa.array(offset + ends - lengths), pa.array(lengths, pa.int64()), pa.array(before + seen - counts),
                     pa.array([width] * len(lengths), pa.int32())],
                    ["id", "part", "file", "offset", "length", "ids_before", "width"]))
                offset, before = offset + int(ends[-1]), before + int(seen[-1])
                first = next(batches, None)
        pa.default_memory_pool().release_unused()
        yield from rows

    kind = documents.schema[id_col].dataType.simpleString()
    # The text's hash spreads an id with very many rows over several partitions.
    ordered = (documents.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
               .withColumn("tie", F.xxhash64("text"))
               .repartitionByRange(F.col("id").asc_nulls_first(), "tie")
               .sortWithinPartitions(F.col("id").asc_nulls_first(), "tie").select("id", "text"))
    ordered.mapInArrow(write, f"id {kind}, part int, file string, offset long, length long, ids_before long, "
                              "width int").write.parquet(f"{folder}/index")
    return documents.sparkSession.read.parquet(f"{folder}/index")


def read_tokens(index: DataFrame) -> DataFrame:
    """The index rows with their ids read back: ``start`` counts the ids of all records before."""
    files = index.groupBy("part").agg(F.max(F.col("ids_before") + (F.col("length") - HEAD - TAIL) / F.col("width")).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).cast("long").alias("ids_in_files_before"))

    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = Reader()
        for batch in batches:
            yield pa.array([np.frombuffer(unframed(reader.read(row["file"], row["offset"], row["length"])),
                                          f"<u{row['width']}").astype("<u4").tobytes() for row in batch.to_pylist()],
                           pa.binary())
        reader.close()

    # one row per file
    return (index.join(F.broadcast(files), "part")
            .select("id", (F.col("ids_before") + F.col("ids_in_files_before")).alias("start"),
                    F.arrow_udf(read, "binary")(F.struct("file", "offset", "length", "width")).alias("ids")))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents, ending each with id 1, and describe what the files then hold."""
    return token_summary(read_table(spark, folder, "documents"))


def token_summary(documents: DataFrame, words_held: int = WORDS_HELD) -> DataFrame:
    """Write ``documents`` as token records and read them back: position, length and checksum of each."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    index = write_tokens(documents, vocabulary, 1, scratch_path(documents.sparkSession, "tokens"), words_held=words_held)
    return read_tokens(index).select(F.col("id").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                                     F.crc32("ids").alias("ids_crc32"))
