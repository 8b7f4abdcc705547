"""Near-duplicate documents by SimHash, searched with pivot distance tables.

A fingerprint has 64 bits; documents whose fingerprints differ in at most ``max_bits`` bits are
linked, and linked documents form groups.

The search keeps, for each distinct fingerprint, a table of its Hamming distances to
:data:`PIVOTS` reference fingerprints, taken on each of six segments of the bits. Two
fingerprints that differ in three bits agree on at least three segments, where their distances
to every reference are then equal too; so they meet under one of the twenty choices of three
segments. Of those that meet, a pair is discarded if its distances to any one reference differ
by more than ``max_bits`` (the triangle inequality), and the rest are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.llm.components import component_roots
from brigade.llm.passages import keep_words
from brigade.llm.shared import new_folder, stored
from brigade.llm.text import TextBlock, mix, text_blocks

SHINGLE_SEED = 42
PIVOTS = mix(np.arange(1, 17, dtype=np.uint64))
WEIGHTS = mix(np.arange(101, 101 + len(PIVOTS), dtype=np.uint64)) | np.uint64(1)
AGREEING = 3
# Fingerprints that are compared with each other in one go; a key with more is split.
TOGETHER = 4096
# Rows that a task takes up at a time. Their distance tables take some 800 bytes for each.
GATHERED = 1 << 17


def fingerprints(block: TextBlock, shingle: int) -> np.ndarray:
    """SimHash of each document: a bit is 1 if it is set in over half the shingles' hashes."""
    block = block.lowered()
    text = keep_words(block, np.ones(len(block.starts), bool)).buffers()[2]
    text = text.to_pybytes() if text else b""
    sizes = block.ends - block.starts
    last_word = np.zeros(len(sizes) + 1, bool)
    last_word[block.word_bounds[1:]] = True
    ends = np.cumsum(sizes + 1) - np.cumsum(last_word[1:]) + last_word[1:] - 1
    starts = ends - sizes
    n_words = np.diff(block.word_bounds)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle + 1, 1), 0)
    bounds = np.r_[0, np.cumsum(n_shingles)]
    first = np.repeat(block.word_bounds[:-1] - bounds[:-1], n_shingles) + np.arange(bounds[-1])
    last = np.minimum(first + shingle, np.repeat(block.word_bounds[1:], n_shingles)) - 1
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(text[a:b], SHINGLE_SEED) for a, b in zip(starts[first].tolist(), ends[last].tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    found = np.zeros((block.n_docs, 64), np.uint8)
    some = np.flatnonzero(n_shingles)
    if len(some):
        found[some] = np.add.reduceat(bits, bounds[some], axis=0, dtype=np.int32) * 2 > n_shingles[some, None]
    return np.packbits(found, axis=1).view(">u8").ravel().astype(np.uint64)


def with_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed 64-bit number) of each document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in text_blocks(batch.column("text")):
                found = fingerprints(block, shingle).view(np.int64)
                yield pa.record_batch({"doc_id": batch.column("doc_id")[rows], "fingerprint": pa.array(found)})

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id long, fingerprint long")


def _segments(bits: Sequence[int], n: int) -> np.ndarray:
    """Masks that deal some bits of a fingerprint to ``n`` segments."""
    return np.array([sum(1 << bit for i, bit in enumerate(bits) if i * n // len(bits) == s) for s in range(n)], np.uint64)


def pivot_table(prints: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Distances of each fingerprint to each pivot on each segment: prints x segments x pivots."""
    return np.bitwise_count((prints[:, None, None] ^ PIVOTS) & masks[:, None])


def _keys(prints: np.ndarray, masks: np.ndarray, agreeing: int) -> Iterator[np.ndarray]:
    """For each choice of segments, keys that are equal where all distances on them are."""
    rows = mix((pivot_table(prints, masks) * WEIGHTS).sum(axis=2, dtype=np.uint64))
    for number, chosen in enumerate(combinations(range(len(masks)), agreeing)):
        key = np.full(len(prints), number, np.uint64)
        for segment in chosen:
            key = mix(key + rows[:, segment])
        yield key


def _meeting_keys(max_bits: int):
    masks = _segments(range(64), AGREEING + max_bits)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("fingerprint")
            for choice, key in enumerate(_keys(column.to_numpy().view(np.uint64), masks, AGREEING)):
                number = pa.array(np.full(len(key), choice, np.int32))
                yield pa.record_batch({"key": pa.array(key.view(np.int64)), "choice": number, "fingerprint": column})

    return keys


def _finer_keys(max_bits: int):
    """Keys that also tell apart the bits outside the segments on which a crowded key's rows agree.

    Those bits make twice ``max_bits`` segments, of which near fingerprints share at least half.
    """
    masks = _segments(range(64), AGREEING + max_bits)
    finer = []
    for chosen in combinations(range(len(masks)), AGREEING):
        rest = sum(int(mask) for i, mask in enumerate(masks) if i not in chosen)
        finer.append(_segments([bit for bit in range(64) if rest >> bit & 1], 2 * max_bits))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, choice, prints = (batch.column(name).to_numpy() for name in ("key", "choice", "fingerprint"))
            for number in np.unique(choice):
                own = np.flatnonzero(choice == number)
                for found in _keys(prints[own].view(np.uint64), finer[number], max_bits):
                    found = mix(found + key[own].view(np.uint64))
                    yield pa.record_batch({"key": pa.array(found.view(np.int64)), "fingerprint": pa.array(prints[own])})

    return keys


def whole_keys(batches: Iterator[pa.RecordBatch], least: int = GATHERED) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and fingerprints of rows sorted by key, about ``least`` at a time, no key in two parts."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    n = 0
    for batch in batches:
        held.append((batch.column("key").to_numpy(), batch.column("fingerprint").to_numpy().view(np.uint64)))
        n += batch.num_rows
        if n >= least:
            key, prints = (np.concatenate(x) for x in zip(*held))
            cut = int(np.searchsorted(key, key[-1]))  # the last key may go on in the next batch
            if cut:
                yield key[:cut], prints[:cut]
            held, n = [(key[cut:], prints[cut:])], len(key) - cut
    if n:
        key, prints = (np.concatenate(x) for x in zip(*held))
        yield key, prints


def _linked(max_bits: int):
    masks = _segments(range(64), AGREEING + max_bits)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links that join the fingerprints of each key as all of their links would."""
        for key, prints in whole_keys(batches):
            shared = np.r_[False, key[1:] == key[:-1]]
            shared[:-1] |= shared[1:]
            yield from _links(key[shared], prints[shared], masks, max_bits)

    return linked


def _links(key: np.ndarray, prints: np.ndarray, masks: np.ndarray, max_bits: int) -> Iterator[pa.RecordBatch]:
    distances = pivot_table(prints, masks).sum(axis=1, dtype=np.int8)
    root = np.arange(len(key))
    lag, at = 1, np.arange(len(key))
    while len(at := at[at + lag < len(key)]) and len(at := at[key[at] == key[at + lag]]):
        near = at[root[at] != root[at + lag]]
        near = near[(np.abs(distances[near] - distances[near + lag]) <= max_bits).all(axis=1)]
        near = near[np.bitwise_count(prints[near] ^ prints[near + lag]) <= max_bits]
        if len(near):
            yield pa.record_batch({"a": pa.array(prints[near].view(np.int64)), "b": pa.array(prints[near + lag].view(np.int64))})
            for x, y in zip(near.tolist(), (near + lag).tolist()):
                while root[x] != x:
                    x = root[x]
                while root[y] != y:
                    y = root[y]
                root[max(x, y)] = min(x, y)
            while not np.array_equal(further := root[root], root):
                root = further
        lag += 1


def _crowded(keys: DataFrame) -> DataFrame:
    """Keys with more fingerprints than are compared in one go, and how many blocks those make."""
    counts = keys.groupBy("key").count().where(F.col("count") > TOGETHER)
    return counts.select("key", F.ceil(F.col("count") / TOGETHER).cast("int").alias("blocks"))


def link_fingerprints(prints: DataFrame, folder: str, max_bits: int) -> DataFrame:
    """Links between distinct fingerprints that connect all those within ``max_bits`` bits.

    A crowded key is split by the bits that its fingerprints need not share. What is still crowded
    then differs in some 18 bits at most, so the blocks it is dealt out in are few at any size.
    """
    keys = prints.select("fingerprint").mapInArrow(_meeting_keys(max_bits), "key long, choice int, fingerprint long")
    keys = stored(keys, folder, "keys")
    crowded = stored(_crowded(keys), folder, "crowded")
    meeting = keys.select("key", "fingerprint")
    if not crowded.isEmpty():
        finer = keys.join(crowded, "key", "left_semi").mapInArrow(_finer_keys(max_bits), "key long, fingerprint long")
        finer = stored(finer, folder, "finer")
        # Every two blocks of a key meet under a key of their own.
        own = F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int")
        dealt = (
            finer.join(stored(_crowded(finer), folder, "still-crowded"), "key", "left")
            .withColumn("other", F.explode(F.expr("sequence(0, coalesce(blocks, 1) - 1)")))
            .select(
                F.when(F.col("blocks").isNull(), F.col("key"))
                .otherwise(F.xxhash64("key", F.least(own, "other"), F.greatest(own, "other")))
                .alias("key"),
                "fingerprint",
            )
        )
        meeting = meeting.join(crowded, "key", "left_anti").unionByName(dealt)
    return meeting.repartition("key").sortWithinPartitions("key").mapInArrow(_linked(max_bits), "a long, b long")


def group_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The group of each document: ``doc_id``, ``fingerprint``, ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links reach, the document's own included.
    Words are compared with A-Z in lower case. A text with fewer than ``shingle`` words counts as
    one shingle; one without words, or null, has fingerprint zero and is linked like any other.
    Rows that repeat a ``doc_id`` are kept. Copies share a fingerprint and are never compared
    with each other.
    """
    folder = new_folder(docs.sparkSession, "simhash")
    own = stored(with_fingerprints(docs, shingle), folder, "fingerprints")
    prints = stored(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), folder, "distinct")
    roots = component_roots(link_fingerprints(prints, folder, max_bits), folder)
    prints = prints.join(roots, prints.fingerprint == roots.node, "left").select(
        "fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = prints.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    named = stored(prints.join(groups, "root").select("fingerprint", "component_id"), folder, "groups")
    return own.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, with its fingerprint in hexadecimal."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return group_near_duplicates(docs).withColumn("fingerprint", digits)
