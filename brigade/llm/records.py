"""Token sequences in length-delimited binary record files, with an index for reads in any order.

A record is::

    length   8 bytes   of the body
    check    4 bytes   masked CRC-32 of the eight bytes before
    body     doc_id (8 bytes), bytes per id (4 bytes: 2 or 4), then the ids
    check    4 bytes   masked CRC-32 of the body

All numbers are little-endian. A checksum is masked, rotated right by 15 bits and increased by
0xA282EAD8, so that files which themselves hold checksums stay safe to check. The index is a
Parquet table beside the files: one row per record with its file, place and size.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from brigade.llm.shared import create_file, new_folder, read_ranges, stored
from brigade.llm.text import text_blocks
from brigade.llm.tokens import encoder, tokenizer_definition

INDEX = "doc_id long, file string, place long, size long, ids_before long, n_ids long"
NO_ID = -(1 << 63)


def masked(data: bytes) -> int:
    check = zlib.crc32(data)
    return ((check >> 15 | check << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray, width: int) -> bytes:
    """One record; an id that does not fit into ``width`` bytes raises ValueError."""
    if len(ids) and int(ids.max()) >> 8 * width:
        raise ValueError(f"id {ids.max()} does not fit into {width} bytes")
    body = struct.pack("<qI", NO_ID if doc_id is None else doc_id, width) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(body))
    return b"".join([length, struct.pack("<I", masked(length)), body, struct.pack("<I", masked(body))])


def unframe(record: bytes) -> tuple[int | None, np.ndarray]:
    """The document and ids of one record; damage raises ValueError."""
    length = record[:8]
    (size,), (check,) = struct.unpack("<Q", length), struct.unpack("<I", record[8:12])
    body = record[12:-4]
    if check != masked(length) or size != len(body) or struct.unpack("<I", record[-4:])[0] != masked(body):
        raise ValueError("damaged record")
    doc_id, width = struct.unpack("<qI", body[:12])
    return None if doc_id == NO_ID else doc_id, np.frombuffer(body, f"<u{width}", offset=12)


def write_sequences(docs: DataFrame, definition: str, folder: str, end: int = 2) -> DataFrame:
    """Encode and write every text in ascending ``doc_id`` order; returns the stored index.

    Each text's ids are followed by ``end``. A null text has no ids of its own; a null ``doc_id``
    comes first; rows that share one are written next to each other. An id takes two bytes if all
    ids of the tokenizer fit, else four. Each task writes one file, in the order of its documents.
    """
    width = 2 if max(end, *Tokenizer.from_str(definition).get_vocab(with_added_tokens=True).values()) < 1 << 16 else 4
    held = docs.sparkSession.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out, place, before = None, None, 0, 0
        for batch in batches:
            for rows, block in text_blocks(batch.column("text")):
                if out is None:
                    name, out = create_file(folder, ".records")
                ids, bounds = encoder(held.value).encode(block, end)
                doc_ids = batch.column("doc_id")[rows]
                records = [frame(d, ids[a:b], width) for d, a, b in zip(doc_ids.to_pylist(), bounds, bounds[1:])]
                out.write(b"".join(records))
                sizes = np.fromiter(map(len, records), np.int64, len(records))
                yield pa.record_batch({
                    "doc_id": doc_ids,
                    "file": pa.array([name] * len(records)),
                    "place": pa.array(place + np.cumsum(sizes) - sizes),
                    "size": pa.array(sizes),
                    "ids_before": pa.array(before + bounds[:-1]),
                    "n_ids": pa.array(np.diff(bounds)),
                })
                place, before = place + int(sizes.sum()), before + len(ids)
        if out:
            out.close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, INDEX), folder, "index")


def read_sequences(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists: its columns and ``ids``, unsigned 32-bit little-endian.

    Neighbouring records are fetched by one read, and every checksum is verified.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, records in read_ranges(batches, folder):
            ids = [unframe(record)[1].astype("<u4").tobytes() for record in records]
            yield from rows.append_column("ids", pa.array(ids, pa.binary())).to_batches()

    return index.mapInArrow(read, index.withColumn("ids", F.lit(b"")).schema)


def with_starts(index: DataFrame, folder: str) -> DataFrame:
    """``index`` with ``start``: the ids of all documents before each one, over all files.

    The running total has one row per file; the files' starts are kept in ``folder``.
    """
    files = index.groupBy("file").agg(F.min("doc_id").alias("first_doc"), F.sum("n_ids").alias("all_ids"))
    earlier = Window.orderBy(F.col("first_doc").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("all_ids").over(earlier), F.lit(0)).alias("file_start"))
    return index.join(stored(files, folder, "starts"), "file").withColumn("start", F.col("file_start") + F.col("ids_before")).drop("file_start")


def document_records(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's token ids, written to record files and read back, as counts and checksums."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = new_folder(spark, "records")
    index = write_sequences(docs, tokenizer_definition(tokenizer), target)
    found = read_sequences(with_starts(index, target), target)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
