"""Web pages in WARC archives, written and read as a table of chunks.

A payload travels as rows of (record, chunk number, bytes), so no task ever
holds a whole oversized record: the writer appends chunk after chunk to a
compressed archive, the reader yields chunks with the digest of the payload up
to there.  Payloads that occurred before are stored as revisit records, which
have headers only.

Archives lie in a folder that all executors reach; pyarrow opens local paths
and the object stores and file systems that it knows.
"""

from __future__ import annotations

import base64
import hashlib
import re
import string
import uuid
import zlib
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 1 << 16
ARCHIVE_BYTES = 256 << 20
ROW_URI = "urn:row:"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MANIFEST = "archive string, records long, stored_bytes long"
CHUNKS = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, "
    "stated_digest string, chunk int, data binary, digest string, is_last boolean"
)


def plan_records(
    pages: DataFrame, min_revisit_bytes: int = 0, id_col: str = "page_id", url_col: str = "url",
    payload_col: str = "html",
) -> DataFrame:
    """One row per page: id, url, payload, payload_bytes, sha1, first_id.

    `first_id` is the smallest id with the same payload where the page is to be
    a revisit of it, whose payload is then dropped; it is null for responses:
    the smallest id itself, and payloads under `min_revisit_bytes`.  A null
    payload is empty.  Rows that repeat the smallest id are responses too, as are
    all rows of a payload that has null ids only."""
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    records = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha1(payload).alias("sha1"),
    )
    # Only payloads that occur twice or more are joined back.
    firsts = (
        records.where(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("sha1").agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    revisit = F.when(~F.col("id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    joined = records.join(firsts, "sha1", "left").withColumn("first_id", revisit)
    return joined.withColumn("payload", F.when(F.col("first_id").isNull(), F.col("payload")).otherwise(F.lit(b"")))


def chunk_table(records: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """`records` with `payload` cut into rows of at most `chunk` bytes, numbered
    from 0 in `chunk` and in order; an empty payload is one empty chunk."""
    last = F.greatest(F.lit(0), F.ceil(F.octet_length("payload") / chunk).cast("int") - 1)
    numbered = records.withColumn("chunk", F.explode(F.sequence(F.lit(0), last))).withColumn("is_last", F.col("chunk") == last)
    return numbered.withColumn("payload", F.substring("payload", F.col("chunk") * chunk + 1, F.lit(chunk)))


class _ArchiveWriter:
    """Appends records to archives in `folder`, each record a gzip member."""

    def __init__(self, folder: str, written_at: str):
        self.files, self.root = fs.FileSystem.from_uri(folder)
        self.written_at, self.out, self.done = written_at, None, []

    def start(self, row: dict) -> None:
        if self.out and self.out.tell() >= ARCHIVE_BYTES:
            self.close()
        if not self.out:  # a retried task writes new names; only a finished one's are listed
            self.name, self.records = f"{uuid.uuid4().hex}.warc.gz", 0
            self.out = self.files.open_output_stream(f"{self.root}/{self.name}", compression=None)
        http = (
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['payload_bytes']}\r\n\r\n"
        ).encode()
        revisit = row["first_id"] is not None
        url = quote(row["url"] or "about:blank", safe=string.punctuation)
        fields = [
            "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <{ROW_URI}{'' if row['id'] is None else row['id']}>",
            f"WARC-Date: {self.written_at}", f"WARC-Target-URI: {url}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(row['sha1'])).decode()}",
            *([f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <{ROW_URI}{row['first_id']}>"] if revisit else []),
            "Content-Type: application/http;msgtype=response",
            f"Content-Length: {len(http) + (0 if revisit else row['payload_bytes'])}",
        ]
        self.member = zlib.compressobj(6, zlib.DEFLATED, 31)
        self.add("\r\n".join(fields).encode() + b"\r\n\r\n" + http)
        self.records += 1

    def add(self, data: bytes) -> None:
        self.out.write(self.member.compress(data))

    def end(self) -> None:
        self.add(b"\r\n\r\n")
        self.out.write(self.member.flush())

    def close(self) -> None:
        if self.out:
            self.done.append((self.name, self.records, self.out.tell()))
            self.out.close()
            self.out = None


def write_archives(records: DataFrame, folder: str, written_at: str) -> DataFrame:
    """Write the planned `records` to archives in `folder`, a new folder on
    shared storage, and return the manifest of their names.

    The manifest is itself stored, in `folder`/manifest, so archives are written
    once.  Archives of failed task attempts may remain but are not listed."""

    def write(batches):
        writer = _ArchiveWriter(folder, written_at)
        for batch in batches:
            for row in batch.to_pylist():
                if row["chunk"] == 0:
                    writer.start(row)
                writer.add(row["payload"])
                if row["is_last"]:
                    writer.end()
        writer.close()
        names, records, sizes = zip(*writer.done) if writer.done else [()] * 3
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array(records, pa.int64()), pa.array(sizes, pa.int64())],
            ["archive", "records", "stored_bytes"],
        )

    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    chunks = chunk_table(records).select("id", "url", "payload", "payload_bytes", "sha1", "first_id", "chunk", "is_last")
    chunks.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return records.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _headers(stream) -> dict[str, str]:
    found = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def read_records(stream, chunk: int = CHUNK):
    """Chunk rows (see `CHUNKS`) of the records in an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue  # the blank lines after a record
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts with {line[:40]!r}")
        head = _headers(stream)
        left = int(head["content-length"])
        status = stream.readline()
        http = _headers(stream)
        # Header lines are read whole, so their length is the rest of what they say.
        kind, stated = head["warc-type"], int(http["content-length"])
        left = stated if kind == "response" else 0
        digest, number = hashlib.sha1(), 0
        row_id = re.sub(r"[<>]", "", head["warc-record-id"])
        refers = re.sub(r"[<>]", "", head.get("warc-refers-to", "")) or None
        if not status.startswith(b"HTTP/"):
            raise ValueError(f"{row_id} holds no HTTP response")
        while True:
            data = stream.read(min(chunk, left))
            if left and not data:
                raise ValueError(f"{row_id} ends {left} bytes early")
            left -= len(data)
            digest.update(data)
            yield (
                row_id, kind, head["warc-target-uri"], refers, stated,
                head["warc-payload-digest"].removeprefix("sha1:"), number, data,
                base64.b32encode(digest.digest()).decode(), left == 0,
            )
            number += 1
            if not left:
                break


def read_archives(manifest: DataFrame, folder: str, keep_data: bool = True) -> DataFrame:
    """Chunk rows of all archives in a manifest.

    `digest` is the base-32 SHA-1 of the payload up to and with the chunk, so on
    the last chunk that of the whole payload; for a revisit, which stores none,
    see `stated_digest`.  Without `keep_data`, payloads are read and digested but
    only last chunks are returned, with null data."""
    schema = pa.schema([
        ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
        ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("stated_digest", pa.string()),
        ("chunk", pa.int32()), ("data", pa.binary()), ("digest", pa.string()), ("is_last", pa.bool_()),
    ])

    def table(rows):
        columns = zip(*rows) if rows else [()] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def read(batches):
        files, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                rows = []
                with files.open_input_stream(f"{root}/{name}", compression="gzip", buffer_size=CHUNK) as raw:
                    for row in read_records(_Lines(raw)):
                        if keep_data or row[-1]:
                            rows.append(row if keep_data else (*row[:7], None, *row[8:]))
                        if len(rows) >= 1000:
                            yield table(rows)
                            rows = []
                yield table(rows)

    # A given number of partitions is kept, where Spark would merge the few small rows.
    archives = manifest.select("archive").repartition(max(1, manifest.count()))
    return archives.mapInArrow(read, CHUNKS)


class _Lines:
    """Lines and exact numbers of bytes from a stream that only reads ahead."""

    def __init__(self, raw):
        self.raw, self.held = raw, b""

    def _more(self) -> bool:
        data = self.raw.read(CHUNK)
        self.held += data
        return bool(data)

    def readline(self) -> bytes:
        while (at := self.held.find(b"\n")) < 0 and self._more():
            pass
        at = at + 1 or len(self.held)
        line, self.held = self.held[:at], self.held[at:]
        return line

    def read(self, size: int) -> bytes:
        while len(self.held) < size and self._more():
            pass
        data, self.held = self.held[:size], self.held[size:]
        return data
