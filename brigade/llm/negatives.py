"""Hard negatives: rows of another label that an anchor nearly takes for one of its own.

Scores are inner products of whole numbers. Before a pair is scored, its score is bounded from stored
angles: every row keeps its angles to a few reference directions, and by the triangle inequality for
angles those of two rows to the same direction limit the angle between them. The cosines of both
limits, times the lengths of the two vectors and widened by more than any rounding error, enclose the
score. Only pairs whose bounds overlap the scores that an anchor still looks for are scored.

Anchors are dealt to tasks in blocks. Each task reads the stored rows in batches from shared storage,
once for the positives and once for the negatives, and keeps only the best few per anchor, so
neither rows nor pairs are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.dataset as pads
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brigade.llm.shared import file_system, new_folder, stored

REFERENCES = 16
# Rows and anchors that are compared together, and most and fewest anchors of a task.
ROWS, ANCHORS = 4096, 256
MOST_ANCHORS, FEWEST_ANCHORS = 8192, 64
# More than the rounding of a stored angle (float32, up to pi), and of a bound relative to its score.
ANGLE_SLACK, SCORE_SLACK = 1e-5, 1e-5
EXACT = float(1 << 53)

TRIPLES = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass(frozen=True)
class Choice:
    """How many positives and negatives an anchor gets, and which scores make a hard negative.

    Those scores are between ``low`` and ``high`` percent of the positive's score.
    """

    positives: int = 5
    negatives: int = 3
    low: int = 50
    high: int = 95


@dataclass
class Rows:
    """Vectors of whole numbers with what bounds their scores."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    sizes: np.ndarray
    angles: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch, width: int) -> Rows:
        def matrix(name: str, kind: type, columns: int) -> np.ndarray:
            return np.frombuffer(b"".join(batch.column(name).to_pylist()), kind).reshape(-1, columns)

        vectors = matrix("vector", np.int64, width)
        sizes = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        return cls(np.asarray(batch.column("id")), np.asarray(batch.column("label")), vectors, sizes, matrix("angles", np.float32, REFERENCES))

    def slice(self, part: slice | np.ndarray) -> Rows:
        return Rows(self.ids[part], self.labels[part], self.vectors[part], self.sizes[part], self.angles[part])


def bounds(a: Rows, b: Rows) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest score that each pair of rows can have."""
    least = np.zeros((len(a.ids), len(b.ids)), np.float32)
    most = np.full_like(least, np.pi)
    for i in range(REFERENCES):
        one, other = a.angles[:, i, None], b.angles[None, :, i]
        np.maximum(least, np.abs(one - other), out=least)
        both = one + other
        np.minimum(most, np.minimum(both, np.float32(2 * np.pi) - both), out=most)
    product = a.sizes[:, None] * b.sizes
    slack = 1 + SCORE_SLACK * product
    low = product * np.cos(np.minimum(most + ANGLE_SLACK, np.pi)) - slack
    return low, product * np.cos(np.maximum(least - ANGLE_SLACK, 0)) + slack


def scores(a: Rows, b: Rows) -> np.ndarray:
    """Exact inner products: through floating point while it holds every whole number in question."""
    most = a.sizes.max(initial=0) * b.sizes.max(initial=0) * (1 + SCORE_SLACK)
    if most < EXACT:
        return a.vectors.astype(np.float64) @ b.vectors.T.astype(np.float64)
    if most >= 2.0**63:
        raise OverflowError("vectors too long: their scores do not fit a long")
    return a.vectors @ b.vectors.T


class Best:
    """The ``k`` best rows found so far for each of ``n`` searches: higher scores, then smaller ids."""

    def __init__(self, n: int, k: int):
        self.k = k
        self.scores = np.full((n, k), np.iinfo(np.int64).min)
        self.ids = np.full((n, k), np.iinfo(np.int64).max)
        self.found = np.zeros((n, k), bool)

    def add(self, search: np.ndarray, found: np.ndarray, ids: np.ndarray) -> None:
        """Take in rows: which search each is for, its score and its id."""
        if not len(search):
            return
        touched = np.unique(search)
        old = self.found[touched]
        search = np.r_[search, np.repeat(touched, old.sum(axis=1))]
        found = np.r_[found.astype(np.int64), self.scores[touched][old]]
        ids = np.r_[ids, self.ids[touched][old]]
        order = np.lexsort((ids, -found, search))
        search, found, ids = search[order], found[order], ids[order]
        place = np.arange(len(search)) - np.searchsorted(search, search)
        first = place < self.k
        at = search[first], place[first]
        self.scores[at], self.ids[at], self.found[at] = found[first], ids[first], True

    def better(self, search: slice, found: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Which rows (one column each) would be among the best of each search."""
        last, last_id = self.scores[search, -1, None], self.ids[search, -1, None]
        return (found > last) | ((found == last) & (ids < last_id)) | ~self.found[search, -1, None]


def _tiles(anchors: Rows, rows: Iterator[Rows]) -> Iterator[tuple[slice, Rows, Rows]]:
    for part in rows:
        for first in range(0, len(anchors.ids), ANCHORS):
            at = slice(first, min(first + ANCHORS, len(anchors.ids)))
            yield at, anchors.slice(at), part


def _score_overlapping(some: Rows, part: Rows, wanted: np.ndarray) -> tuple[Rows, np.ndarray, np.ndarray]:
    """The rows wanted by any anchor, the scores of all anchors with them, and which are wanted."""
    columns = np.flatnonzero(wanted.any(axis=0))
    part = part.slice(columns)
    return part, scores(some, part), wanted[:, columns]


def find_positives(anchors: Rows, rows: Iterator[Rows], choice: Choice) -> Best:
    """The best rows with each anchor's own label, itself left out."""
    best = Best(len(anchors.ids), choice.positives)
    for at, some, part in _tiles(anchors, rows):
        wanted = (some.labels[:, None] == part.labels) & (some.ids[:, None] != part.ids)
        wanted &= bounds(some, part)[1] >= best.scores[at, -1, None]
        part, found, wanted = _score_overlapping(some, part, wanted)
        search, row = np.nonzero(wanted & best.better(at, found, part.ids))
        best.add(search + at.start, found[search, row], part.ids[row])
    return best


def find_negatives(anchors: Rows, positives: Best, rows: Iterator[Rows], choice: Choice) -> Best:
    """The best rows of other labels within the scores that each positive allows.

    Searches are numbered by anchor and positive.
    """
    hundreds, rest = np.divmod(positives.scores, 100)
    low = hundreds * choice.low - (-rest * choice.low // 100)
    high = hundreds * choice.high + rest * choice.high // 100
    open_ = positives.found & (low <= high)
    best = Best(positives.scores.size, choice.negatives)
    for at, some, part in _tiles(anchors, rows):
        searches = [slice(at.start * choice.positives + i, at.stop * choice.positives, choice.positives) for i in range(choice.positives)]
        least, most = bounds(some, part)
        overlap = np.zeros(least.shape, bool)
        for i, search in enumerate(searches):
            still = np.maximum(low[at, i], best.scores[search, -1])[:, None]
            overlap |= (least <= high[at, i, None]) & (most >= still) & open_[at, i, None]
        part, found, wanted = _score_overlapping(some, part, overlap & (some.labels[:, None] != part.labels))
        for i, search in enumerate(searches):
            fits = wanted & open_[at, i, None] & (found >= low[at, i, None]) & (found <= high[at, i, None])
            anchor, row = np.nonzero(fits & best.better(search, found, part.ids))
            best.add((anchor + at.start) * choice.positives + i, found[anchor, row], part.ids[row])
    return best


def _whole_vectors(rows: DataFrame, scale: int, width: int, references: np.ndarray) -> DataFrame:
    """Rows as whole numbers, with their angles to the reference directions."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            sizes = np.asarray(lists.value_lengths())
            vectors = np.zeros((len(lists), width))
            vectors[np.arange(width) < sizes[:, None]] = np.floor(np.asarray(lists.flatten()).astype(np.float64) * scale)
            if np.abs(vectors).max(initial=0) >= 2.0**31:
                raise OverflowError("vectors too long: their scores do not fit a long")
            lengths = np.sqrt((vectors**2).sum(axis=1, keepdims=True))
            angles = np.arccos(np.clip(vectors @ references.T / np.maximum(lengths, 1), -1, 1)).astype(np.float32)
            columns = [vectors.astype(np.int64), angles]
            yield pa.record_batch([batch.column("id"), batch.column("label"), *(pa.array([v.tobytes() for v in c], pa.binary()) for c in columns), batch.column("anchor")], names=["id", "label", "vector", "angles", "anchor"])

    return rows.mapInArrow(convert, "id long, label long, vector binary, angles binary, anchor boolean")


def mine_hard_negatives(
    rows: DataFrame, anchor: Column, id: str = "vec_id", label: str = "label", vector: str = "embedding",
    scale: int = 256, choice: Choice = Choice(),
) -> DataFrame:
    """Hard negatives for the rows where ``anchor`` is true: one row per anchor, positive and rank.

    Each component x counts as ``floor(scale * x)``. An anchor's positives are the best-scored other
    rows with its label; each gets the best-scored rows of other labels whose scores lie within the
    limits of ``choice``. Ties go to the smaller id. Anchors or positives without any such row are left
    out. Rows lacking an id, a label or a vector, or with a component that is null or not finite, take
    no part. Of vectors of different lengths, the shorter ones are filled up with zeros. Rows that
    repeat an id each count, but never for an anchor of the same id. Other columns are not read.

    All rows are compared with all anchors, in blocks; the reference directions, a few rows chosen by a
    hash of their id, change how many pairs need a score, never the result.
    """
    spark = rows.sparkSession
    folder = new_folder(spark, "hard-negatives")
    rows = rows.select(
        F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"),
    ).where("id is not null and label is not null and vector is not null")
    rows = rows.where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    n_anchors, width = rows.agg(F.count_if("anchor"), F.max(F.size("vector"))).first()
    if not n_anchors:
        return spark.createDataFrame([], TRIPLES)
    width = max(width, 1)
    references = np.zeros((REFERENCES, width))
    for i, row in enumerate(rows.select("vector").orderBy(F.xxhash64("id"), "id").limit(REFERENCES).collect()):
        references[i, : len(row.vector)] = row.vector
    references /= np.maximum(np.sqrt((references**2).sum(axis=1, keepdims=True)), 1e-300)

    # A direction of length zero would put every row at a right angle to it, which need not hold.
    references[~references.any(axis=1), 0] = 1
    whole = stored(_whole_vectors(rows, scale, width, references), folder, "rows")
    place = f"{folder}/rows"

    def stored_rows() -> Iterator[Rows]:
        system, inside = file_system(place)
        found = pads.dataset(inside, filesystem=system, format="parquet")
        for batch in found.to_batches(columns=["id", "label", "vector", "angles"], batch_size=ROWS, batch_readahead=1, fragment_readahead=1, use_threads=False):
            if batch.num_rows:
                yield Rows.read(batch, width)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            anchors = Rows.read(batch, width)
            positives = find_positives(anchors, stored_rows(), choice)
            negatives = find_negatives(anchors, positives, stored_rows(), choice)
            search, rank = np.nonzero(negatives.found)
            of, positive = np.divmod(search, choice.positives)
            columns = [
                anchors.ids[of], positives.ids[of, positive], (rank + 1).astype(np.int32), negatives.ids[search, rank],
                positives.scores[of, positive], negatives.scores[search, rank],
            ]
            yield pa.record_batch([pa.array(c) for c in columns], names=[f.split()[0] for f in TRIPLES.split(", ")])

    tasks = min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_anchors // FEWEST_ANCHORS))
    tasks = max(tasks, -(-n_anchors // MOST_ANCHORS))
    return whole.where("anchor").select("id", "label", "vector", "angles").repartition(tasks).mapInArrow(search, TRIPLES)
