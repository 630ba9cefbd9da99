"""Content-addressed web archive in WARC files.

``write_archive`` stores one WARC record per page. A payload of at least ``MIN_SHARED`` bytes
is stored once, in the response record of the page with the smallest id; pages with an equal
payload (equal SHA-256) get a revisit record that holds only headers and names the response.
``read_records`` parses the files, recomputes every digest and fails on a mismatch;
``restore_pages`` joins revisits with the stored payloads and returns the original pages.

A WARC record ends with two line ends, so records are written by Spark's text writer with
that as its separator; records are parsed by their Content-Length, never by the separator.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import checkpoint_dir
from strata.sources.tables import read_table

MIN_SHARED = 100
RECORDS_PER_FILE = 5000
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, "
    "payload_bytes long, header string, payload binary"
)


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is NULL."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))


def records(pages: DataFrame, captured: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """The WARC record of each page as text, without the closing line ends.

    Needs columns page_id, url and html; others are ignored. A NULL html is an empty payload.
    Pages without an id come last in the choice of the response; among rows that repeat an
    id, one is the response and the others revisit it.
    """
    p = pages.select(
        "page_id",
        F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
        F.monotonically_increasing_id().alias("row"),
    ).withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    # Short payloads are never shared: their key is the row itself.
    shared = F.octet_length("html") >= MIN_SHARED
    rank = F.struct(F.col("page_id").isNull().alias("late"), "page_id", "row")
    first = p.filter(shared).groupBy("digest").agg(F.min(rank).alias("first"), F.count("*").alias("n"))
    first = first.filter("n > 1").drop("n")
    p = p.join(first, "digest", "left")
    revisit = shared & F.col("first").isNotNull() & (F.col("first.row") != F.col("row"))
    block = F.when(revisit, F.lit(HTTP_HEAD)).otherwise(F.concat(F.lit(HTTP_HEAD), F.col("html")))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", _urn(F.col("page_id"))),
        _header("WARC-Date", F.lit(captured)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _header("WARC-Refers-To", F.when(revisit, _urn(F.col("first.page_id")))),
        _header("WARC-Profile", F.when(revisit, F.lit(PROFILE))),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    return p.select(F.concat(head, block).alias("value"))


def write_archive(pages: DataFrame, path: str) -> str:
    """Writes the pages as gzip-compressed WARC files into the new folder ``path``."""
    (
        records(pages)
        .write.option("lineSep", "\r\n\r\n")
        .option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(path)
    )
    return path


def _chunks(data: bytes):
    """Decompressed pieces of a gzip file, so that only a record is held at a time."""
    inflate, step = zlib.decompressobj(31), 1 << 20
    while data:
        piece = inflate.decompress(data, step)
        data = inflate.unconsumed_tail
        if not data and inflate.eof and inflate.unused_data:
            data, inflate = inflate.unused_data, zlib.decompressobj(31)
        yield piece
    yield inflate.flush()


def parse_file(data: bytes):
    """Yields (header text, block) of each record in a gzip-compressed WARC file."""
    buffer, pieces = b"", _chunks(data)

    def fill(size: int) -> bool:
        nonlocal buffer
        parts, held = [buffer], len(buffer)
        while held < size:
            piece = next(pieces, None)
            if piece is None:
                break
            parts.append(piece)
            held += len(piece)
        buffer = b"".join(parts)
        return held >= size

    while True:
        while (end := buffer.find(b"\r\n\r\n")) < 0:
            if not fill(len(buffer) + 1):
                if buffer.strip():
                    raise ValueError("the archive ends inside a record header")
                return
        header = buffer[:end].decode("utf-8")
        size = int(next(x for x in header.split("\r\n") if x.startswith("Content-Length:"))[15:])
        if not fill(end + 4 + size + 4):
            raise ValueError("the archive ends inside a record")
        yield header, buffer[end + 4 : end + 4 + size]
        buffer = buffer[end + 8 + size :]


def _page(urn: str | None) -> int | None:
    value = (urn or "<urn:page:none>")[10:-1]
    return None if value == "none" else int(value)


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of an archive with its exact header and, on request, its payload.

    The digest and length of stored payloads are measured from the bytes read, and a digest
    that differs from the header's is an error; revisits have no payload of their own.
    """
    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
        ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
        ("header", pa.string()), ("payload", pa.binary()),
    ])

    def parse(batches):
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for header, block in parse_file(content.as_py()):
                    h = dict(x.split(": ", 1) for x in header.split("\r\n")[1:])
                    kind, digest = h["WARC-Type"], h["WARC-Payload-Digest"].removeprefix("sha256:")
                    body = block[block.index(b"\r\n\r\n") + 4 :]
                    if kind == "response" and hashlib.sha256(body).hexdigest() != digest:
                        raise ValueError(f"payload of {h['WARC-Record-ID']} does not match its digest")
                    stored = kind == "response"
                    rows.append((
                        _page(h["WARC-Record-ID"]), h.get("WARC-Target-URI"), kind, _page(h.get("WARC-Refers-To")),
                        digest, len(body) if stored else None, header, body if stored and payloads else None,
                    ))
                    held += len(body)
                    if held > 1 << 24:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(parse, RECORDS)


def restore_pages(archive: DataFrame) -> DataFrame:
    """The archive's records with every revisit given the payload it refers to.

    The stored side of the join has one row per digest, so a payload shared by very many
    pages is matched from many tasks.
    """
    own = archive.filter("record_type = 'response'")
    stored = own.filter(F.col("payload_bytes") >= MIN_SHARED).select(
        "payload_digest", F.col("payload_bytes").alias("n"), F.col("payload").alias("body")
    )
    revisits = archive.filter("record_type = 'revisit'").join(stored, "payload_digest", "left")
    revisits = revisits.withColumn("payload_bytes", F.col("n")).withColumn("payload", F.col("body"))
    return own.unionByName(revisits.drop("n", "body"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archives the pages table in the checkpoint folder, reads it back and lists each page's record."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/archives/{uuid.uuid4().hex}"
    write_archive(read_table(spark, source_dir, "pages"), path)
    return restore_pages(read_records(spark, path, payloads=False)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
