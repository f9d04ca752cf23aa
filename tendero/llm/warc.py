"""WARC archives of captured pages, written and read by Spark tasks.

A capture is a transaction of three records: the request, the response (or a
revisit, if an earlier capture holds the same payload) and metadata. Request and
metadata name the response in WARC-Concurrent-To, through which the records are
joined again after reading.

Records are compressed one by one, as the format recommends. Spark's text
writer puts them into files: each row is a record's gzip member, and the line
separator is the member that holds the two line ends after every record.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from base64 import b32encode
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.session import stored

RECORD_END = b"\r\n\r\n"
#: More records than this start a new file, so that a reader's task stays small.
RECORDS_PER_FILE = 15_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("record_id string, type string, concurrent_to string, refers_to string, uri string, "
           "payload_digest string, payload_bytes long, fields map<string,string>, payload binary")


def member(data: bytes) -> bytes:
    return gzip.compress(data, compresslevel=6, mtime=0)


def record_id(page: int, kind: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind}/{page}').urn}>"


def record(kind: str, identifier: str, block: bytes, date: str, **headers: str | None) -> bytes:
    """A record without the line ends after it; headers' underscores become hyphens."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {identifier}", f"WARC-Date: {date}",
             *(f"{name.replace('_', '-')}: {value}" for name, value in headers.items() if value),
             f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + RECORD_END + block


def capture_records(page: int, url: str | None, payload: bytes, refers_to: int | None,
                    date: str) -> Iterator[bytes]:
    """The three records of one capture."""
    response = record_id(page, "response")
    uri = "".join((url or "about:blank").split())
    parts = urlsplit(uri) if "://" in uri else urlsplit("//")
    digest = "sha1:" + b32encode(hashlib.sha1(payload).digest()).decode()
    request = f"GET {parts.path or '/'} HTTP/1.1\r\nHost: {parts.netloc}\r\n\r\n".encode()
    head = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    yield record("request", record_id(page, "request"), request, date, WARC_Target_URI=uri,
                 WARC_Concurrent_To=response, Content_Type="application/http;msgtype=request")
    first = refers_to is None
    yield record("response" if first else "revisit", response, head + payload if first else head, date,
                 WARC_Target_URI=uri, WARC_Payload_Digest=digest,
                 WARC_Profile=None if first else REVISIT_PROFILE,
                 WARC_Refers_To=None if first else record_id(refers_to, "response"),
                 Content_Type="application/http;msgtype=response")
    about = f"page-id: {page}\r\n" + ("" if first else f"first-page-id: {refers_to}\r\n")
    yield record("metadata", record_id(page, "metadata"), about.encode(), date, WARC_Target_URI=uri,
                 WARC_Concurrent_To=response, Content_Type="application/warc-fields")


def write_warc(pages: DataFrame, folder: str, date: str, least_bytes: int = 0) -> None:
    """Archive pages (`page_id`, `url`, `payload` binary) in a new folder.

    Of pages with equal payloads of at least `least_bytes`, the one with the
    smallest id is a response and the others revisit it. Null payloads and URLs
    are empty. `date` is the capture time that records give.
    """
    pages = pages.select("page_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"))
    digests = stored(pages.where(F.octet_length("payload") >= least_bytes)
                     .select("page_id", F.sha1("payload").alias("digest")), "digests")
    shared = stored(digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"),
                                                  F.max("page_id").alias("last"))
                    .where("refers_to < last").drop("last"), "shared-payloads")
    revisits = digests.join(shared, "digest").where("page_id > refers_to").select(
        "page_id", "refers_to").distinct()

    def archive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                rows = batch.iloc[start:start + 200]
                yield pd.DataFrame({"record": [
                    member(written) for page, url, payload, first in rows.itertuples(index=False)
                    for written in capture_records(
                        page, url, bytes(payload), None if pd.isna(first) else int(first), date)]})

    (pages.join(revisits, "page_id", "left").mapInPandas(archive, "record binary")
     .select(F.col("record").cast("string")).write
     .option("maxRecordsPerFile", RECORDS_PER_FILE).option("encoding", "ISO-8859-1")
     .option("lineSep", member(RECORD_END).decode("latin-1")).text(folder))


def header_fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines if b":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse(stream: io.BufferedIOBase, payloads: bool) -> Iterator[dict[str, object]]:
    """The records of an uncompressed archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = header_fields(list(iter(lambda: stream.readline().rstrip(b"\r\n"), b"")))
        block = stream.read(int(headers["content-length"]))
        kind, payload, fields = headers["warc-type"], None, {}
        digest, size = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None, None
        if kind in ("response", "revisit"):
            head, _, payload = block.partition(RECORD_END)
            fields = header_fields(head.splitlines()[1:])
            if kind == "response":
                digest, size = b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
            else:
                size = int(fields["content-length"])
        elif kind == "metadata":
            fields = header_fields(block.splitlines())
        yield {"record_id": headers["warc-record-id"], "type": kind,
               "concurrent_to": headers.get("warc-concurrent-to"),
               "refers_to": headers.get("warc-refers-to"), "uri": headers.get("warc-target-uri"),
               "payload_digest": digest, "payload_bytes": size, "fields": fields,
               "payload": payload if payloads and kind == "response" else None}


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of a folder's archives, with digests of what was read.

    Without `payloads` that column is null, for plans that need no content.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [part.split()[0] for part in RECORDS.split(", ")]
        for batch in batches:
            for content in batch["content"]:
                rows: list[dict[str, object]] = []
                for found in parse(gzip.GzipFile(fileobj=io.BytesIO(content)), payloads):
                    rows.append(found)
                    if len(rows) == 500:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
                yield pd.DataFrame(rows, columns=columns)

    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
            .select("content").mapInPandas(read, RECORDS))


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its `response`, `request` and `metadata` records.

    Request and metadata are null where an archive lacks them. Records that
    repeat an identifier are one.
    """
    def of(kinds: str, name: str, key: str) -> DataFrame:
        return (records.where(f"type IN ({kinds})").dropDuplicates(["record_id"])
                .select(F.col(key).alias("capture"), F.struct(*records.columns).alias(name)))

    return (of("'response', 'revisit'", "response", "record_id")
            .join(of("'request'", "request", "concurrent_to"), "capture", "left")
            .join(of("'metadata'", "metadata", "concurrent_to"), "capture", "left")
            .drop("capture"))
