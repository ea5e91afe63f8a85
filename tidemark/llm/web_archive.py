"""Web pages as WARC archives, and the captures put together again from their records.

Every page is written as three records: the response (or, where another page has the
same payload, a revisit that refers to that page's response), the request, and metadata.
The last two name the first in WARC-Concurrent-To, and captures are read back by joining
the records on that name.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import saved

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NAMES = uuid.UUID("5f0f4c1e-8c1c-4d6b-9d3e-2b8a3c1f7a55")
RECORD = ("capture string, kind string, target string, page_id long, payload binary, payload_bytes long, "
          "payload_digest string, refers_to string, revisits long")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_name(page_id: int | None, sha1: str, kind: str = "response") -> str:
    """The same name whenever a page is written again."""
    return f"<urn:uuid:{uuid.uuid5(NAMES, f'{page_id} {sha1} {kind}')}>"


def record(headers: dict[str, str | None], block: bytes) -> bytes:
    """One compressed record. Headers without a value are left out."""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items() if v is not None), f"Content-Length: {len(block)}"]
    pack = zlib.compressobj(1, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def page_records(page_id: int | None, url: str | None, html: str | None, sha1: str, response_of: int | None, date: str) -> bytes:
    """The records of one page; ``response_of`` is the page whose response it revisits, if any."""
    payload = (html or "").encode()
    name, target = record_name(page_id, sha1), url and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    common = {"WARC-Date": date, "WARC-Target-URI": target}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    first = {"WARC-Type": "response", "WARC-Record-ID": name, **common, "WARC-Payload-Digest": f"sha1:{digest(payload)}",
             "Content-Type": "application/http; msgtype=response"}
    if response_of is not None:
        first |= {"WARC-Type": "revisit", "WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": record_name(response_of, sha1)}
        payload = b""
    try:
        parts = urlsplit(target or "")
        ask = f"GET {parts.path or '/'}{'?' * bool(parts.query)}{parts.query} HTTP/1.1\r\nHost: {parts.netloc}\r\n\r\n"
    except ValueError:  # not a web address
        ask = "GET / HTTP/1.1\r\n\r\n"
    about = "".join(f"{k}: {v}\r\n" for k, v in (("page-id", page_id), ("revisits-page", response_of)) if v is not None).encode()
    beside = {"WARC-Concurrent-To": name, **common}
    return (record(first, http + payload)
            + record({"WARC-Type": "request", "WARC-Record-ID": record_name(page_id, sha1, "request"), **beside,
                      "Content-Type": "application/http; msgtype=request"}, ask.encode())
            + record({"WARC-Type": "metadata", "WARC-Record-ID": record_name(page_id, sha1, "metadata"), **beside,
                      "Content-Type": "application/warc-fields"}, about))


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as compressed WARC files into the new shared ``folder``.

    Of pages with equal payloads, the one with the largest id holds the response. A null
    html is an empty payload, and pages without an id come last for the response. Rows
    that repeat an id and its payload are one capture. ``date`` is written as the time
    of capture. The table ``files`` lists the archives that count: a task that is run
    again writes under a new name.
    """
    own = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("sha1"))
    largest = own.groupBy("sha1").agg(F.max("page_id").alias("response_of"), F.count("*").alias("pages"))
    shared = saved(largest.where("pages > 1 and response_of is not null").drop("pages"), f"{folder}/shared")
    rows = own.join(shared, "sha1", "left").select(
        "page_id", "url", "html", "sha1", F.expr("if(page_id <=> response_of, null, response_of)").alias("response_of"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name, count = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for row in zip(*(column.to_pylist() for column in batch.columns)):
                    out.write(page_records(*row, date))
                    count += 1
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([count])], names=["file", "pages"])

    rows.mapInArrow(write, "file string, pages long").write.parquet(f"{folder}/files")


def read_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, by lower-case name, and block of every record."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := archive.readline()) not in (b"\r\n", b""):
            key, _, value = line.decode().partition(":")
            headers[key.lower()] = value.strip()
        yield headers, archive.read(int(headers["content-length"]))


def describe(headers: dict[str, str], block: bytes) -> tuple:
    """A record as a row of RECORD. The payload of a revisit is known by its length and digest only."""
    kind, page_id, revisits, payload, size, hashed = headers["warc-type"], None, None, None, None, None
    if kind in ("response", "revisit"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size, hashed = len(payload), digest(payload)
        if kind == "revisit":
            size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
            payload, hashed = None, headers["warc-payload-digest"].removeprefix("sha1:")
    elif kind == "metadata":
        about = {k: int(v) for k, v in re.findall(rb"(?m)^([\w-]+): (-?\d+)\r$", block)}
        page_id, revisits = about.get(b"page-id"), about.get(b"revisits-page")
    elif kind == "request":
        payload = block
    return (headers.get("warc-concurrent-to", headers["warc-record-id"]), kind, headers.get("warc-target-uri"), page_id,
            payload, size, hashed, headers.get("warc-refers-to"), revisits)


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each capture in the archives of ``folder``.

    ``capture`` is the name of its response or revisit. Its metadata gives ``page_id``
    and, for a revisit, the page whose response it ``revisits``. ``request`` and
    ``response`` are nested; the response's ``kind`` tells a response from a revisit.
    """
    files = spark.read.parquet(f"{folder}/files")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(raw) as archive:
                    rows, size = [], 0
                    for headers, block in read_records(archive):
                        rows.append(describe(headers, block))
                        size += len(block)
                        if size > 8 << 20:
                            yield as_batch(rows)
                            rows, size = [], 0
                    yield as_batch(rows)

    records = files.select("file").repartition(max(1, files.count())).mapInArrow(read, RECORD)
    of = lambda column, *kinds: F.first(F.when(F.col("kind").isin(*kinds), F.col(column)), ignorenulls=True)
    return records.groupBy("capture").agg(
        of("page_id", "metadata").alias("page_id"), of("revisits", "metadata").alias("revisits"),
        F.struct(of("target", "request").alias("target"), of("payload", "request").alias("message")).alias("request"),
        F.struct(*(of(c, "response", "revisit").alias(c) for c in ("kind", "payload", "payload_bytes", "payload_digest", "refers_to"))).alias("response"))


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[f.split()[0] for f in RECORD.split(", ")])
