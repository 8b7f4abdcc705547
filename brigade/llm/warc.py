"""Web pages as WARC archives, read back through an index.

Each task writes one archive of separately compressed records, and a row for each record with its
file, place, size, URL and payload digest. Readers choose records from that index first; the
chosen byte ranges are then read in order, neighbouring ones together.

Of pages with the same payload one is stored as a ``response`` and the others as ``revisit``
records that name it instead of repeating the payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.llm.shared import create_file, new_folder, read_ranges, stored

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, url string, digest string, file string, place long, size long"
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def _record_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(name: str | None) -> int | None:
    number = (name or "")[len("<urn:page:") : -1]
    return int(number) if number else None


def _head(first: str, fields: dict[str, object]) -> bytes:
    # Control characters would end a field early.
    lines = [first, *(f"{k}: {re.sub(r'[\x00-\x1f\x7f]', lambda m: f'%{ord(m[0]):02X}', str(v))}" for k, v in fields.items() if v is not None)]
    return "\r\n".join([*lines, "", ""]).encode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record: a response with its payload, or a revisit of ``refers_to``."""
    revisit = refers_to is not None
    http = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if revisit else http + payload
    head = _head("WARC/1.1", {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Refers-To": _record_name(refers_to) if revisit else None,
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    })
    return gzip.compress(head + block + b"\r\n\r\n", 6, mtime=0)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse(data: bytes) -> dict:
    """The page that a compressed record holds; a payload unlike its digest raises ValueError."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError("payload does not match its digest")
    return {
        "page_id": _page(fields["WARC-Record-ID"]),
        "record_type": fields["WARC-Type"],
        "refers_to": _page(fields.get("WARC-Refers-To")),
        "payload_bytes": int(_fields(http)["Content-Length"]),
        "payload_digest": digest,
        "payload": None if revisit else payload,
    }


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000) -> DataFrame:
    """Write every page as a record in ``folder``; returns the stored index.

    ``pages`` has ``page_id``, ``url`` and ``html``. Null html is an empty payload and a null URL
    is left out of the record. Of pages with equal payloads of at least ``least_bytes`` bytes,
    the one with the largest ``page_id`` is the response; smaller payloads are always stored.
    Rows that repeat that ``page_id`` are responses too.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    copied = (
        pages.where(F.octet_length("payload") >= least_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response"), F.count("*").alias("pages"))
        .where("pages > 1")
        .select("digest", "response")
    )
    pages = pages.join(stored(copied, folder, "copied"), "digest", "left")
    refers_to = F.when(F.col("page_id").isNull() | (F.col("page_id") != F.col("response")), F.col("response"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out, place = None, None, 0
        for batch in batches:
            sizes = []
            for page_id, url, payload, _, refers in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    name, out = create_file(folder, ".warc.gz")
                data = record(page_id, url, payload, refers, date)
                out.write(data)
                sizes.append(len(data))
            places = [place + before for before in accumulate(sizes[:-1], initial=0)][: len(sizes)]
            place += sum(sizes)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("page_id"),
                    batch.column("url"),
                    batch.column("digest"),
                    pa.array([name] * len(sizes), pa.string()),
                    pa.array(places, pa.int64()),
                    pa.array(sizes, pa.int64()),
                ],
                names=["page_id", "url", "digest", "file", "place", "size"],
            )
        if out:
            out.close()

    rows = pages.select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))
    return stored(rows.mapInArrow(write, INDEX), folder, "index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The pages of the records that ``index`` lists; ``payload`` is null for a revisit."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("page_id", pa.int64()),
            ("url", pa.string()),
            ("record_type", pa.string()),
            ("refers_to", pa.int64()),
            ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()),
            ("payload", pa.binary()),
        ])
        for rows, records in read_ranges(batches, folder):
            pages = [{**parse(data), "url": url} for url, data in zip(rows["url"].to_pylist(), records)]
            yield pa.RecordBatch.from_pylist(pages, schema)

    return index.mapInArrow(read, RECORDS)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record, written to archives and read back."""
    target = new_folder(spark, "warc")
    index = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), target)
    return read_archives(index, target).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
