"""Packing documents into training sequences of a fixed length.

What matters to a packing is how many pieces there are of each length, and there are no more
lengths than tokens in a sequence. So the plan is made from those counts alone, whatever the size
of the corpus: one line of it says "this many sequences hold pieces of these lengths".

The plan first fixes sets of pieces that provably belong to some best packing, after Martello and
Toth: a set with the largest piece dominates any other set with that piece if its remaining
members can stand in for theirs. Best fit, longest first, then packs what is left.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brigade.llm.shared import new_folder, stored
from brigade.llm.text import text_blocks
from brigade.llm.tokens import encoder, tokenizer_definition

Pattern = tuple[int, tuple[int, ...]]


def fix_dominating(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Take sets that dominate all others with their largest piece out of ``counts``.

    Alone, if nothing fits beside the piece. With one partner, the longest that fits, if it fills
    the sequence or if no two other pieces fit beside the largest together.
    """
    fixed: list[Pattern] = []

    def take(times: int, *sizes: int) -> None:
        fixed.append((times, sizes))
        for size in sizes:
            counts[size] -= times
            if not counts[size]:
                del counts[size]

    changed = True
    while changed:
        changed = False
        for size in sorted(counts, reverse=True):
            while size in counts:
                room = capacity - size
                others = sorted(k for k in counts if k <= room and (k != size or counts[k] > 1))
                if not others:
                    take(counts[size], size)
                    changed = True
                    break
                partner = others[-1]
                smallest = [s for s in others[:2] for _ in range(min(2, counts[s] - (s == size)))][:2]
                if partner != room and (len(smallest) == 2 and sum(smallest) <= room):
                    break
                take(counts[size] // 2 if partner == size else min(counts[size], counts[partner]), size, partner)
                changed = True
    return fixed


def best_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Longest pieces first, each into the fullest sequence with room for it."""
    rooms: list[int] = []
    open_ones: dict[int, list[Pattern]] = {}

    def put(times: int, sizes: tuple[int, ...], room: int) -> None:
        if room not in open_ones:
            open_ones[room] = []
            insort(rooms, room)
        open_ones[room].append((times, sizes))

    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            at = bisect_left(rooms, size)
            if at < len(rooms):
                room = rooms[at]
                times, sizes = open_ones[room].pop()
                if not open_ones[room]:
                    del open_ones[room], rooms[at]
            else:
                room, times, sizes = capacity, left, ()
            each = min(room // size, left)
            used = min(times, left // each)
            put(used, sizes + (size,) * each, room - each * size)
            if used < times and sizes:
                put(times - used, sizes, room)
            left -= used * each
    return [pattern for patterns in open_ones.values() for pattern in patterns]


def plan(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """How many sequences hold which piece lengths; every piece is used once."""
    counts = {size: n for size, n in counts.items() if n}
    return fix_dominating(counts, capacity) + best_fit(counts, capacity)


def _pieces(definition, length: int, end: int):
    """Each document's pieces, numbered among those of the same length in the task."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(length + 1, np.int64)
        for batch in batches:
            for rows, block in text_blocks(batch.column("text")):
                ids, bounds = encoder(definition.value).encode(block, end)
                total = np.diff(bounds)
                n = -(-total // length)
                first = np.r_[0, np.cumsum(n)]
                doc = np.repeat(np.arange(len(n)), n)
                piece = np.arange(len(doc)) - first[doc]
                head = total - (n - 1) * length
                start = np.where(piece > 0, head[doc] + (piece - 1) * length, 0)
                size = np.where(piece > 0, length, head[doc])
                order = np.argsort(size, kind="stable")
                ordered = size[order]
                place = np.empty_like(size)
                place[order] = np.arange(len(size)) - np.searchsorted(ordered, ordered) + seen[ordered]
                seen += np.bincount(size, minlength=length + 1)
                offsets = np.r_[(bounds[doc] + start), len(ids)].astype(np.int32) * 4
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id")[rows].take(pa.array(doc)),
                    "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(start),
                    "length": pa.array(size),
                    "part": pa.array(np.full(len(doc), part), pa.int32()),
                    "place": pa.array(place),
                    "ids": pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))]),
                })

    return pieces


def _slots(patterns: list[Pattern]) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """For each length, from which piece on which sequences take it, and at which offset."""
    used: dict[int, int] = {}
    slots: dict[int, list[tuple[int, int, int]]] = {}
    sequence = 0
    for times, sizes in patterns:
        offset = 0
        for size in sizes:
            first = used.get(size, 0)
            slots.setdefault(size, []).append((first, sequence, offset))
            used[size] = first + times
            offset += size
        sequence += times
    return list(slots.items())


def pack(docs: DataFrame, definition: str, length: int = 1024, end: int = 2) -> DataFrame:
    """Documents as pieces of at most ``length`` token ids, each with its place in a sequence.

    Returns ``doc_id``, ``piece``, ``start`` (its document's ids before it), ``length``,
    ``sequence_id``, ``offset`` and ``ids`` (unsigned 32-bit little-endian). Each document's ids
    end with ``end``, so a null or empty text is one id. Only documents longer than a sequence
    are cut; their first piece may be shorter than the others. Repeated rows are packed each by
    itself. Sequences have no gaps; any room left is at their end.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "packing")
    held = spark.sparkContext.broadcast(definition)
    schema = "doc_id long, piece int, start long, length long, part int, place long, ids binary"
    pieces = stored(docs.select("doc_id", "text").mapInArrow(_pieces(held, length, end), schema), folder, "pieces")
    counts = stored(pieces.groupBy("part", "length").count(), folder, "counts")
    patterns = plan({size: n for size, n in counts.groupBy("length").agg(F.sum("count")).collect()}, length)
    slots = spark.createDataFrame(_slots(patterns), "length long, slots array<struct<first:long,sequence:long,offset:long>>")
    # Pieces of one length are numbered through: those of earlier tasks come first.
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    firsts = firsts.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("length", "before"))).alias("before"))
    number = F.col("before")[F.col("length")] + F.col("place")
    placed = (
        pieces.join(stored(firsts, folder, "firsts"), "part")
        .join(F.broadcast(slots), "length")  # one row for each length
        .withColumn("number", number)
        .withColumn("slot", F.expr("element_at(filter(slots, s -> s.first <= number), -1)"))
    )
    sequence = F.col("slot.sequence") + F.col("number") - F.col("slot.first")
    return placed.select("doc_id", "piece", "start", "length", sequence.alias("sequence_id"), F.col("slot.offset").alias("offset"), "ids")


def document_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document goes in sequences of 1,024 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = pack(docs, tokenizer_definition(tokenizer))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
