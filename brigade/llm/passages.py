"""Removing passages that occur more than once in a corpus.

A passage is a run of ``window`` consecutive words. Every word covered by a passage whose words
also start anywhere else, in the same document or another, is removed.

Two passes find them. The first counts in a count-min sketch: each window is represented by the
smallest hash among its word 8-grams, so neighbouring windows mostly share one representative
and some seven in a hundred positions are counted. Two equal windows have equal representatives
at different positions, so a representative's count is never below the count of its windows.
Each task sends its sketch as the cells it touched, and tasks that each own a range of cells
merge them; the ranges get smaller as ``spark.sql.shuffle.partitions`` grows. The second pass groups exactly those windows whose cells were all hit twice; the
sketch can let a unique window through but never holds back a repeated one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.llm.shared import new_folder, stored
from brigade.llm.text import TextBlock, covered, span_hashes, text_blocks

GRAM = 8
# Cells of a partition's sketch rows; only touched cells are ever stored or sent.
CELL_BITS = 32
# Windows that a task gathers before it sorts and sends them.
GATHERED = 2_000_000


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[: len(values) - span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def representatives(block: TextBlock, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of the block: first word, the word where the representative starts, its hash."""
    n = len(block.starts) - window + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    gram = min(GRAM, window)
    at = np.arange(len(block.starts) - gram + 1)
    hashes = span_hashes(block.word_hashes, at, at + gram)
    bits = np.uint64(max(20, len(at).bit_length()))
    ranked = (hashes >> bits << bits) | at.astype(np.uint64)
    lowest = sliding_minimum(ranked, window - gram + 1)
    first = np.flatnonzero(block.doc_of_word[:n] == block.doc_of_word[window - 1 :])
    chosen = (lowest[first] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return first, chosen, hashes[chosen]


def _cells(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each hash in the two rows of the sketch."""
    return (hashes >> np.uint64(32)).astype(np.uint32), hashes.astype(np.uint32)


def _touched(cells: np.ndarray) -> np.ndarray:
    """Sorted cells; one that was hit more than once appears twice."""
    cells = np.sort(cells)
    return cells[np.r_[True, True, cells[2:] != cells[:-2]][: len(cells)]]


def _partition_sketch(window: int, parts_bits: int):
    shift = np.uint32(CELL_BITS - parts_bits)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[list[np.ndarray]] = [[], []]
        for batch in batches:
            for _, block in text_blocks(batch.column("text")):
                _, chosen, hashes = representatives(block, window)
                new = hashes[np.r_[True, chosen[1:] != chosen[:-1]][: len(chosen)]]
                for row, cells in enumerate(_cells(new)):
                    kept[row].append(cells)
        for row, found in enumerate(kept):
            cells = _touched(np.concatenate(found)) if found else np.zeros(0, np.uint32)
            cuts = np.searchsorted(cells >> shift, np.arange((1 << parts_bits) + 1))
            parts = [p for p in range(1 << parts_bits) if cuts[p] < cuts[p + 1]]
            if parts:
                yield pa.record_batch({
                    "part": pa.array([row << parts_bits | p for p in parts], pa.int32()),
                    "cells": pa.array([cells[cuts[p] : cuts[p + 1]].tobytes() for p in parts], pa.binary()),
                })

    return sketch


def _merge_sketches(parts_bits: int, filter_bits: int):
    """Add up one range of cells and mark those hit twice, folded to ``2**filter_bits`` bits."""
    piece = 1 << (filter_bits - parts_bits)

    def merge(table: pa.Table) -> pa.Table:
        cells = np.sort(np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in table["cells"]]))
        twice = cells[1:][cells[1:] == cells[:-1]]
        marks = np.zeros(piece, bool)
        marks[(twice >> np.uint32(CELL_BITS - filter_bits)) & np.uint32(piece - 1)] = True
        return pa.table({"part": table["part"][:1], "marks": pa.array([np.packbits(marks).tobytes()], pa.binary())})

    return merge


def repeated_cells(texts: DataFrame, window: int, filter_bits: int) -> np.ndarray:
    """The merged sketch: for both rows, a bit for each group of cells with one hit twice."""
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts_bits = min(max(5, partitions.bit_length()), filter_bits - 3)
    merged = (
        texts.mapInArrow(_partition_sketch(window, parts_bits), "part int, cells binary")
        .groupBy("part")
        .applyInArrow(_merge_sketches(parts_bits, filter_bits), "part int, marks binary")
    )
    marks = np.zeros((2 << parts_bits, (1 << (filter_bits - parts_bits)) // 8), np.uint8)
    for part, found in merged.collect():  # 2 * 2**filter_bits bits at any size of the corpus
        marks[part] = np.frombuffer(found, np.uint8)
    return marks.reshape(2, -1)


def _estimated_repeated(marks: np.ndarray, hashes: np.ndarray, filter_bits: int) -> np.ndarray:
    found = np.ones(len(hashes), bool)
    for row, cells in zip(marks, _cells(hashes), strict=True):
        cells = cells >> np.uint32(CELL_BITS - filter_bits)
        found &= (row[cells >> np.uint32(3)] >> (np.uint32(7) - (cells & np.uint32(7))) & 1).astype(bool)
    return found


WINDOW = np.dtype([("anchor", "u8"), ("words", "u8"), ("key", "i8"), ("start", "u4"), ("state", "u1")])
# A task settles windows that repeat within what it has gathered. ALONE: seen once so far; TOLD:
# sent once so that others learn of it; SETTLED: its further copies, which may go to any task.
ALONE, TOLD, SETTLED = 0, 1, 2
PACKED = "bucket int, anchor binary, words binary, key binary, start binary, state binary"


def _order(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal windows together, and which places begin a new window."""
    order = np.lexsort((found["words"], found["anchor"]))
    a, w = found["anchor"][order], found["words"][order]
    return order, np.r_[True, (a[1:] != a[:-1]) | (w[1:] != w[:-1])][: len(order)]


def _pack(found: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Rows for each bucket; column by column, since most columns then compress well.

    Equal windows meet in the bucket of their hash. Their anchor must not choose it: all windows
    around a frequent run of words share that.
    """
    order, new = _order(found)
    run = np.cumsum(new) - 1
    many = np.bincount(run)[run] > 1
    state = np.where(many, np.where(new, TOLD, SETTLED), ALONE)
    found["state"][order] = state
    spread = np.where(found["state"] == SETTLED, found["key"].view("u8") + found["start"] // 64, found["words"])
    bucket = (spread % np.uint64(buckets)).astype(np.int32)
    for name in ("anchor", "words"):
        found[name][found["state"] == SETTLED] = 0  # no longer compared
    order = np.lexsort((found["start"], found["key"], bucket))
    found, bucket = found[order], bucket[order]
    cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True])
    yield pa.record_batch(
        [pa.array(bucket[cuts[:-1]], pa.int32())]
        + [pa.array([found[name][a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()) for name in WINDOW.names],
        names=["bucket", *WINDOW.names],
    )


def _candidates(window: int, filter_bits: int, sketch, buckets: int):
    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, gathered, n = sketch.value, [], 0
        for batch in batches:
            keys = batch.column("row_key").to_numpy(zero_copy_only=False)
            for rows, block in text_blocks(batch.column("text")):
                first, _, hashes = representatives(block, window)
                likely = _estimated_repeated(marks, hashes, filter_bits)
                first = first[likely]
                found = np.zeros(len(first), WINDOW)
                found["anchor"] = hashes[likely]
                found["words"] = span_hashes(block.word_hashes, first, first + window)
                doc = block.doc_of_word[first]
                found["key"] = keys[rows][doc]
                found["start"] = first - block.word_bounds[doc]
                gathered.append(found)
                n += len(found)
                if n >= GATHERED:
                    yield from _pack(np.concatenate(gathered), buckets)
                    gathered, n = [], 0
        if n:
            yield from _pack(np.concatenate(gathered), buckets)

    return candidates


def _repeated_runs(table: pa.Table) -> pa.Table:
    """Exactly repeated windows of one bucket, as runs of neighbouring first words."""
    found = np.zeros(sum(len(x.as_py()) for x in table["state"]), WINDOW)
    for name in WINDOW.names:
        found[name] = np.frombuffer(b"".join(x.as_py() for x in table[name]), WINDOW[name])
    settled = found["state"] == SETTLED
    open_ones = found[~settled]
    order, new = _order(open_ones)
    run = np.cumsum(new) - 1
    repeated = (np.bincount(run) > 1) | (np.bincount(run, open_ones["state"][order] == TOLD) > 0)
    hits = np.concatenate([found[settled], open_ones[order][repeated[run]]]) if len(run) else found[settled]
    hits = hits[np.lexsort((hits["start"], hits["key"]))]
    # Rows that repeat each other share a key, and so their windows.
    hits = hits[np.r_[True, (hits["key"][1:] != hits["key"][:-1]) | (hits["start"][1:] != hits["start"][:-1])][: len(hits)]]
    key, start = hits["key"], hits["start"].astype(np.int64)
    begins = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (start[1:] != start[:-1] + 1)][: len(key)])
    return pa.table({
        "row_key": pa.array(key[begins], pa.int64()),
        "start": pa.array(start[begins], pa.int64()),
        "windows": pa.array(np.diff(np.r_[begins, len(key)]), pa.int64()),
    })


def keep_words(block: TextBlock, kept: np.ndarray) -> pa.StringArray:
    """The kept words of each document, joined by one space."""
    steps = np.zeros(len(block.data) + 1, np.int8)
    chosen = np.flatnonzero(kept)
    doc = block.doc_of_word[chosen]
    followed = np.r_[doc[1:] == doc[:-1], False][: len(doc)]
    steps[block.starts[chosen]] += 1
    np.subtract.at(steps, block.ends[chosen] + followed, 1)
    mask = np.cumsum(steps[:-1], dtype=np.int8) > 0
    data = block.data.copy()
    data[block.ends[chosen[followed]]] = 0x20
    sizes = np.zeros(len(block.data) + 1, np.int64)
    np.cumsum(mask, out=sizes[1:])
    offsets = sizes[block.bounds].astype(np.int32)
    return pa.StringArray.from_buffers(block.n_docs, pa.py_buffer(offsets), pa.py_buffer(data[mask]))


def _remove(window: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column("runs")
            for rows, block in text_blocks(batch.column("text")):
                own = runs[rows]
                doc = np.repeat(np.arange(block.n_docs), pa.compute.list_value_length(own).fill_null(0).to_numpy(zero_copy_only=False))
                flat = own.flatten()
                start = flat.field("start").to_numpy(zero_copy_only=False) + block.word_bounds[doc]
                n = flat.field("windows").to_numpy(zero_copy_only=False)
                first = np.repeat(start - np.r_[0, np.cumsum(n)[:-1]][: len(n)], n) + np.arange(n.sum())
                gone = covered(first.astype(np.int64), window, len(block.starts))
                yield pa.record_batch({
                    "row_id": batch.column("row_id")[rows],
                    "text": keep_words(block, ~gone),
                    "n_words": pa.array(np.diff(block.word_bounds), pa.int64()),
                    "n_removed": pa.array(block.per_doc(gone), pa.int64()),
                })

    return remove


def remove_repeated_passages(docs: DataFrame, window: int = 35, filter_bits: int = 26) -> DataFrame:
    """Each document without the words of passages that also start anywhere else.

    Returns ``doc_id``, ``text`` (the kept words joined by one space), ``n_words`` and
    ``n_removed``. Windows are judged on the input, not on what is left. A null text has no
    words; a document shorter than ``window`` keeps all of its words. Rows that repeat an
    earlier row are copies like any other and lose every window. Other columns are ignored.
    The merged sketch sent to every task has ``2 * 2**filter_bits`` bits.
    """
    spark: SparkSession = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    sketch = spark.sparkContext.broadcast(repeated_cells(texts.select("text"), window, filter_bits))
    runs = (
        texts.select("row_key", "text")
        .mapInArrow(_candidates(window, filter_bits, sketch, buckets), PACKED)
        .groupBy("bucket")
        .applyInArrow(_repeated_runs, "row_key long, start long, windows long")
    )
    runs = runs.groupBy("row_key").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    runs = stored(runs, new_folder(spark, "passages"), "runs")
    return (
        texts.join(runs, "row_key", "left")
        .select(F.col("doc_id").alias("row_id"), "text", "runs")
        .mapInArrow(_remove(window), "row_id long, text string, n_words long, n_removed long")
        .withColumnRenamed("row_id", "doc_id")
    )


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of 35 repeated words are gone, as digests."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = remove_repeated_passages(docs)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
