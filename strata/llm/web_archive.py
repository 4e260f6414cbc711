"""Web archives (WARC): from one gzip stream per file to one gzip member per record, with an offset index.

A crawler's archive is often a single gzip stream, of which no record can be
read without inflating all before it.  :func:`split_members` inflates such a
file once and rewrites each record as a member of its own; the Parquet table
``index`` then locates every record.

:func:`write_archives` produces archives from a table of pages.  Of pages with
equal payloads of at least ``min_revisit`` bytes, the one with the largest id is
a ``response`` record and the others are ``revisit`` records that refer to it
and leave the payload out; rows that share this largest id are all responses.
A null page counts as empty.  A null id never is the one referred to.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shared_files import Reader, located, new_file
from strata.llm.texts import read_table, stored
from strata.operators.relational import lookup_join
from strata.session import now, scratch_path

GZIP = 31  # zlib's number for its largest window with a gzip header
# Archives are inflated by this much at a time: a few bytes can hold very long texts.
PART_BYTES = 1 << 22
BLANK_LINE = b"\r\n\r\n"
READ_BYTES = 1 << 20


def record_id(page_id, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def page_record(page_id, url: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One record: WARC header, HTTP header and, unless it refers to another, the payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    block += BLANK_LINE + (payload if refers_to is None else b"")
    sha1 = base64.b32encode(bytes.fromhex(digest)).decode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {record_id(page_id, digest)}", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{sha1}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if url is not None:
        # a line break in an address would start another field
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: {record_id(refers_to, digest)}"]
    return "\r\n".join(head).encode() + BLANK_LINE + block + BLANK_LINE


def fields(head: bytes) -> dict[str, str]:
    """The named fields of a WARC or HTTP header; names in lower case."""
    pairs = (line.split(":", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, value in pairs}


def inflated_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """The records of a gzipped archive, of one member or many, holding one record at a time."""
    inflater, data, wanted = zlib.decompressobj(GZIP), bytearray(), 0
    for chunk in chunks:
        part = b""
        # a full part may have more behind it, even when its input is used up
        while chunk or len(part) == PART_BYTES:
            part = inflater.decompress(chunk, PART_BYTES)
            data += part
            chunk = inflater.unconsumed_tail
            if inflater.eof:
                chunk, inflater = inflater.unused_data, zlib.decompressobj(GZIP)
            while len(data) >= wanted:
                if not wanted:
                    end = data.find(BLANK_LINE)
                    if end < 0:
                        break
                    wanted = end + 2 * len(BLANK_LINE) + int(fields(bytes(data[:end]))["content-length"])
                    continue
                yield bytes(data[:wanted])
                del data[:wanted]
                wanted = 0
    if data:
        raise ValueError("the archive ends within a record")


def write_archives(pages: DataFrame, folder: str, date: str, min_revisit: int = 1000) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives of one gzip stream each; return their paths."""
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", html.alias("payload"), F.sha1(html).alias("digest"))
    repeated = stored(pages.where(F.length("payload") >= min_revisit).groupBy("digest")
                      .agg(F.max("page_id").alias("latest"), F.count(F.lit(1)).alias("n"))
                      .where("n > 1").select(F.col("digest").alias("repeated"), "latest"), "repeated-pages")
    linked = (lookup_join(pages, repeated, "digest", "repeated", max_broadcast_rows=100_000)
              .withColumn("refers_to", F.when(~F.col("latest").eqNullSafe(F.col("page_id")), F.col("latest"))))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        path = f"{folder}/crawl-{TaskContext.get().partitionId():05d}.warc.gz"
        deflater = zlib.compressobj(1, wbits=GZIP)  # read once and dropped, so speed counts
        with new_file(path) as stream:
            while first is not None:
                for page_id, url, payload, digest, refers_to in zip(*first.columns):
                    stream.write(deflater.compress(page_record(
                        page_id.as_py(), url.as_py(), payload.as_py(), digest.as_py(), refers_to.as_py(), date)))
                first = next(batches, None)
            stream.write(deflater.flush())
        yield pa.RecordBatch.from_arrays([pa.array([path])], ["file"])

    return stored(linked.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(write, "file string"),
                  "archives")


def split_members(archives: DataFrame, folder: str, drop: bool = False) -> DataFrame:
    """Rewrite each of the ``archives`` (column ``file``) below ``folder``; return the offset index.

    ``drop`` removes each archive after the index is complete.  Use it only for
    archives that the same job has made.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch["file"].to_pylist():
                system, name = located(source)
                target, offset, rows = f"{folder}/{name.rsplit('/', 1)[1]}", 0, []
                with system.open_input_file(name) as file, new_file(target) as stream:
                    for record in inflated_records(iter(lambda: file.read(READ_BYTES), b"")):
                        deflater = zlib.compressobj(wbits=GZIP)
                        member = deflater.compress(record) + deflater.flush()
                        stream.write(member)
                        head = fields(record[:record.find(BLANK_LINE)])
                        rows.append((head["warc-record-id"], head["warc-type"], target, offset, len(member)))
                        offset += len(member)
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)],
                                                 ["record_id", "record_type", "file", "offset", "length"])

    files = archives.select("file").repartition(max(1, archives.count()), "file")
    files.mapInArrow(rewrite, "record_id string, record_type string, file string, offset long, length long") \
        .write.parquet(f"{folder}/index")
    if drop:
        for row in archives.toLocalIterator():
            system, name = located(row["file"])
            system.delete_file(name)
    return archives.sparkSession.read.parquet(f"{folder}/index")


def read_pages(index: DataFrame) -> DataFrame:
    """Read every record by its place in the index: whose page it is, its payload's size and digest, its kind.

    A response's digest is worked out from its payload and must agree with its header.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader()
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                head, http, payload = zlib.decompress(
                    reader.read(row["file"], row["offset"], row["length"]), GZIP).split(BLANK_LINE, 2)
                about, size = fields(head), int(fields(http)["content-length"])
                digest = base64.b32decode(about["warc-payload-digest"].removeprefix("sha1:")).hex()
                kind = about["warc-type"]
                if kind == "response" and digest != hashlib.sha1(payload[:size]).hexdigest():
                    raise ValueError(f"damaged record {about['warc-record-id']}")
                rows.append((about["warc-record-id"].split(":")[2] or None, size, digest, kind,
                             about["warc-refers-to"].split(":")[2] if kind == "revisit" else None))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, type) for column, type in
                 zip(zip(*rows), (pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()))],
                ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
        reader.close()

    return index.select("file", "offset", "length").mapInArrow(
        read, "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, give each record its own gzip member and describe what the archives hold."""
    target = scratch_path(spark, "archive")
    archives = write_archives(read_table(spark, folder, "pages"), f"{target}/streams", now().strftime("%Y-%m-%dT%H:%M:%SZ"))
    return read_pages(split_members(archives, target, drop=True)).withColumns(
        {c: F.col(c).cast("long") for c in ("page_id", "refers_to")})
