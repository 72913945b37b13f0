"""Write pages as WARC archives, the same files whatever the cluster, and read them.

Pages are cut into id ranges of equal payload bytes (exact counts, see
``cuts``), so the same pages give the same files.  One task writes one range:
it compresses record by record and starts a new file when the last is full.
Of pages with equal payloads the first is stored; the others are revisit
records that refer to it.

A task writes under a temporary name of its own attempt.  The manifest, a
Parquet table, then names the files of the attempts that count, and only
those are renamed.  A repeated or lost task thus never adds or damages a file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.cuts import Goal, find_cuts, range_number
from quarry.llm.storage import store

LAST = (1 << 63) - 1  # pages without an id come last


def record_digest(payload: bytes) -> str:
    """SHA-1 of a payload as WARC writes it, in base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header_text(value: str) -> str:
    """A header value on one line: control characters and blanks are %-escaped."""
    return "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in value)


def warc_record(
    page: int | None, copy: int, url: str | None, payload: bytes, original: int | None, revisit: bool, date: str
) -> bytes:
    """One record.  A revisit keeps the HTTP headers and digest but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page is None else page}:{copy}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{record_digest(payload)}",
        f"WARC-Block-Digest: sha1:{record_digest(block)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append(f"WARC-Target-URI: {_header_text(url)}")
    if revisit:
        lines.append(f"WARC-Refers-To: <urn:page:{'' if original is None else original}:0>")
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _copies(keys: DataFrame) -> DataFrame:
    """Pages whose payload another page of a smaller id has: ``id, digest, original``."""
    first = keys.groupBy("digest").agg(F.min("id").alias("original"), F.count("*").alias("n"))
    first = store(first.where("n > 1").drop("n"), "warc-originals")
    return keys.join(first, "digest").where(~F.col("id").eqNullSafe(F.col("original")))


def write_warc(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    range_bytes: int = 32 << 20,
    file_bytes: int = 16 << 20,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Archive ``pages`` under ``folder`` and return the manifest: ``name, records, bytes``.

    Null payloads are archived as empty ones; pages without a URL get no
    target URI.  Of equal payloads, the page of the smallest id is the
    response; rows that repeat its id too are revisits of it.  An empty table
    gives no files.  ``date`` stands in every record, as pages carry none.
    """
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.sha1(payload).alias("digest"), F.col(url_col).alias("url"), payload.alias("payload")
    )
    keys = store(rows.select("id", "digest", F.octet_length("payload").cast("long").alias("size")), "warc-keys")
    key = F.coalesce("id", F.lit(LAST))
    total = keys.agg(F.sum("size")).first()[0] or 0
    ranges = -(-total // range_bytes) or 1
    goals = [Goal(i / ranges, 0.01 / ranges) for i in range(1, ranges)]
    cuts, _ = find_cuts(keys.select(key.alias("a"), F.lit(0).cast("long").alias("b"), "size"), goals)
    marks = _copies(keys).select("id", "digest", F.lit(True).alias("mark"), "original")
    both = rows.withColumn("mark", F.lit(False)).unionByName(marks, allowMissingColumns=True)
    placed = (
        both.withColumn("range", range_number(key, F.lit(0).cast("long"), cuts))
        .repartitionById(len(cuts) + 1, "range")
        .sortWithinPartitions(key, "digest", F.desc("mark"), "url")
    )

    archives = f"{folder}/archives"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store_fs, base = fs.FileSystem.from_uri(archives)
        attempt, out, number = uuid.uuid4().hex, None, 0
        done: list[tuple[str, str, int, int]] = []
        before, original, copy, marked = None, None, 0, None
        store_fs.create_dir(f"{base}/_temporary/{attempt}")
        for batch in batches:
            for row in range(len(batch)):
                page, digest, url, payload, is_mark, first, part = (c[row].as_py() for c in batch.columns)
                if is_mark:
                    marked, original = (page, digest), first
                    continue
                copy = copy + 1 if before and before[0] == page else 0
                if marked != (page, digest):
                    original = page
                revisit = marked == (page, digest) or before == (page, digest)
                before = page, digest
                if out is None:
                    temporary = f"_temporary/{attempt}/{number}.warc.gz"
                    out, records, size = store_fs.open_output_stream(f"{base}/{temporary}", compression=None), 0, 0
                member = gzip.compress(warc_record(page, copy, url, payload, original, revisit, date), 6, mtime=0)
                out.write(member)
                records, size = records + 1, size + len(member)
                if size >= file_bytes:
                    out.close()
                    done.append((temporary, f"pages-{part:06d}-{number:04d}.warc.gz", records, size))
                    out, number = None, number + 1
        if out is not None:
            out.close()
            done.append((temporary, f"pages-{part:06d}-{number:04d}.warc.gz", records, size))
        if done:
            columns = [pa.array(c) for c in zip(*done)]
            yield pa.RecordBatch.from_arrays(columns, names=["temporary", "name", "records", "bytes"])

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store_fs, base = fs.FileSystem.from_uri(archives)
        for batch in batches:
            for old, new in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                try:
                    store_fs.move(f"{base}/{old}", f"{base}/{new}")
                except OSError:  # an earlier attempt of this task has moved it
                    if store_fs.get_file_info(f"{base}/{new}").type != fs.FileType.File:
                        raise
            yield batch

    schema = "temporary string, name string, records long, bytes long"
    manifest = store(placed.mapInArrow(write, schema), "warc-manifest")
    manifest.mapInArrow(rename, schema).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(schema).parquet(f"{folder}/manifest").drop("temporary")


def parse_warc(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the block of each record of a gzip-compressed archive."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(archive)), 1 << 16)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))
        stream.read(4)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives that ``write_warc`` put into ``folder``.

    Columns: ``page_id`` and ``refers_to`` (from the record ids; null if they
    hold none), ``record_type``, ``url``, ``payload`` (null for revisits),
    ``payload_bytes`` and ``payload_digest`` (of the full payload, for revisits
    as well).  A payload that does not match its digest stops the job.
    """

    def page(record_id: str | None) -> int | None:
        number = (record_id or "").removeprefix("<urn:page:").partition(":")[0]
        return int(number) if number else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows, held = [], 0
                for headers, block in parse_warc(archive.as_py()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(http.rpartition(b"Content-Length: ")[2])
                    digest = headers["warc-payload-digest"].removeprefix("sha1:")
                    response = headers["warc-type"] == "response"
                    if response and (len(payload) != size or record_digest(payload) != digest):
                        raise ValueError(f"damaged payload in record {headers['warc-record-id']}")
                    rows.append(
                        (
                            page(headers["warc-record-id"]),
                            headers["warc-type"],
                            page(headers.get("warc-refers-to")),
                            headers.get("warc-target-uri"),
                            payload if response else None,
                            size,
                            digest,
                        )
                    )
                    held += len(payload)
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema=arrow)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema=arrow)

    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string()]
    names = ["page_id", "record_type", "refers_to", "url", "payload", "payload_bytes", "payload_digest"]
    arrow = pa.schema(list(zip(names, types)))
    schema = (
        "page_id long, record_type string, refers_to long, url string, payload binary, "
        "payload_bytes long, payload_digest string"
    )
    if spark.read.parquet(f"{folder}/manifest").isEmpty():
        return spark.createDataFrame([], schema)
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(f"{folder}/archives").select("content")
    return archives.mapInArrow(read, schema)
