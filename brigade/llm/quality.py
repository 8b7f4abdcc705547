"""Text quality: counting rules, then a line labeller that tells content from boilerplate.

The labeller is a linear-chain conditional random field with two states. It is trained here from
documents marked good or bad: the lines of a good one are content, those of a bad one
boilerplate. Viterbi decoding then labels the lines of each document jointly, and a document is
kept if enough of its words stand in content lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.llm.text import TextBlock, covered, mix, span_hashes, text_blocks, windows

REPEAT_WINDOW = 8


def _marks(characters: str) -> np.ndarray:
    marks = np.zeros(256, bool)
    marks[list(characters.encode())] = True
    return marks


SYMBOLS = _marks("#*$%&|<>")
UPPER = _marks("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGITS = _marks("0123456789")
STOPS = _marks(".!?:;\"')")
# UTF-8 bytes that continue a character rather than begin one.
CONTINUED = (np.arange(256) & 0xC0) == 0x80


class Lines:
    """The lines of a block's documents, with the measures that rules and labeller use."""

    def __init__(self, block: TextBlock):
        self.block = block
        breaks = np.flatnonzero(block.data == 0x0A)
        counts = np.diff(np.searchsorted(breaks, block.bounds))
        self.bounds = np.r_[0, np.cumsum(counts + 1)]
        self.doc = np.repeat(np.arange(block.n_docs), counts + 1)
        starts = np.zeros(len(self.doc), np.int64)
        first = np.zeros(len(self.doc), bool)
        first[self.bounds[:-1]] = True
        starts[first], starts[~first] = block.bounds[:-1], breaks + 1
        last = np.zeros(len(self.doc), bool)
        last[self.bounds[1:] - 1] = True
        ends = np.zeros(len(self.doc), np.int64)
        ends[last], ends[~last] = block.bounds[1:], breaks
        self.word_bounds = np.r_[np.searchsorted(block.starts, starts), len(block.starts)]
        self.n_words = np.diff(self.word_bounds)
        key = mix(span_hashes(block.data, starts, ends) + self.doc.astype(np.uint64))
        order = np.argsort(key, kind="stable")
        same = np.r_[False, key[order][1:] == key[order][:-1]][: len(order)]
        self.earlier = np.zeros(len(order), bool)
        self.earlier[order[same]] = True
        self.earlier &= self.n_words > 0
        self._starts, self._ends = starts, ends

    def share(self, marks: np.ndarray) -> np.ndarray:
        sums = np.r_[0, np.cumsum(marks)]
        return (sums[self._ends] - sums[self._starts]) / np.maximum(self._ends - self._starts, 1)

    def features(self) -> np.ndarray:
        """One row per line; every measure lies between 0 and about 1."""
        block, data = self.block, self.block.data
        hashes = block.word_hashes
        again = np.r_[False, hashes[1:] == hashes[:-1]][: len(hashes)]
        sums = np.r_[0, np.cumsum(again)]
        some = self.n_words > 0
        ended = np.zeros(len(some))
        ended[some] = STOPS[data[block.ends[self.word_bounds[1:][some] - 1] - 1]]
        return np.column_stack([
            np.ones(len(some)),
            np.log1p(self.n_words) / 5,
            np.sqrt(self.share(SYMBOLS[data])),
            self.share(UPPER[data]),
            self.share(DIGITS[data]),
            np.diff(sums[self.word_bounds]) / np.maximum(self.n_words, 1),
            ended,
            self.earlier,
            ~some,
        ]).astype(np.float32)


@dataclass
class LineLabeller:
    """Weights of a line's measures for "content", and of each step from one state to the next."""

    emission: np.ndarray
    step: np.ndarray

    def content(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Viterbi decoding of every document at once: which lines are content."""
        scores = np.column_stack([np.zeros(len(features)), features @ self.emission])
        came_from = np.zeros((len(features), 2), np.int8)
        places = _by_place(bounds)
        best = scores[places[0]] if places else scores
        for at in places[1:]:
            paths = best[: len(at), :, None] + self.step
            came_from[at] = paths.argmax(axis=1)
            best[: len(at)] = paths.max(axis=1) + scores[at]
        state = np.zeros(len(features), np.int8)
        if places:
            # The last line of each document ends its best path; earlier ones are read backwards.
            order = np.argsort(-np.diff(bounds), kind="stable")
            state[bounds[1:][order] - 1] = best.argmax(axis=1)
        for at in places[:0:-1]:
            state[at - 1] = came_from[at, state[at]]
        return state == 1


def _by_place(bounds: np.ndarray) -> list[np.ndarray]:
    """For each place in a document, the lines there, longest document first."""
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    firsts, sizes = bounds[:-1][order], sizes[order]
    return [firsts[: np.searchsorted(-sizes, -place, "left")] + place for place in range(int(sizes.max(initial=0)))]


def fit(features: list[np.ndarray], good: list[bool], rounds: int = 150, decay: float = 1e-3) -> LineLabeller:
    """Maximise the likelihood of the labels over whole documents, by forward-backward sums."""
    x = np.concatenate(features).astype(np.float64)
    sizes = np.array([len(f) for f in features])
    bounds = np.r_[0, np.cumsum(sizes)]
    label = np.repeat(np.array(good, int), sizes)
    places = _by_place(bounds)
    follows = np.ones(len(x), bool)
    follows[bounds[:-1]] = False
    later = np.flatnonzero(follows)
    seen_steps = np.zeros((2, 2))
    np.add.at(seen_steps, (label[later - 1], label[later]), 1)
    weights = np.zeros(x.shape[1] + 4)
    speed, size = np.zeros_like(weights), np.zeros_like(weights)
    for turn in range(1, rounds + 1):
        emission, step = weights[:-4], weights[-4:].reshape(2, 2)
        scores = np.column_stack([np.zeros(len(x)), x @ emission])
        forward, backward = scores.copy(), np.zeros_like(scores)
        for at in places[1:]:
            forward[at] += np.logaddexp.reduce(forward[at - 1][:, :, None] + step, axis=1)
        for at in places[:0:-1]:
            backward[at - 1] = np.logaddexp.reduce(step + (scores[at] + backward[at])[:, None, :], axis=2)
        total = np.repeat(np.logaddexp.reduce(forward[bounds[:-1]] + backward[bounds[:-1]], axis=1), sizes)
        chance = np.exp(forward + backward - total[:, None])
        pairs = forward[later - 1][:, :, None] + step + (scores[later] + backward[later])[:, None, :] - total[later, None, None]
        slope = np.r_[x.T @ (label - chance[:, 1]), (seen_steps - np.exp(pairs).sum(axis=0)).ravel()] / len(features)
        slope -= decay * weights
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        weights += 0.1 * (speed / (1 - 0.9**turn)) / (np.sqrt(size / (1 - 0.99**turn)) + 1e-8)
    return LineLabeller(weights[:-4], weights[-4:].reshape(2, 2))


def train(docs: DataFrame, labels: DataFrame, sample: int = 1500) -> LineLabeller | None:
    """A labeller fitted on about ``sample`` whole documents that ``labels`` calls good or bad.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). The sample is chosen by a hash of
    ``doc_id``. Without documents of both kinds there is nothing to learn, and None is returned.
    """
    labels = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    share = int(1e6 * min(1.0, sample / max(labels.count(), 1)))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in text_blocks(batch.column("text")):
                lines = Lines(block)
                found = lines.features()
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id")[rows],
                    "good": batch.column("good")[rows],
                    "lines": pa.array([found[a:b].tobytes() for a, b in zip(lines.bounds, lines.bounds[1:])], pa.binary()),
                })

    texts = docs.where("text is not null").join(chosen, "doc_id").select("doc_id", "text", (F.col("quality") > 0).alias("good"))
    found = sorted(texts.mapInArrow(measure, "doc_id long, good boolean, lines binary").collect())
    if len({good for _, good, _ in found}) < 2:
        return None
    width = Lines(TextBlock(np.zeros(0, np.uint8), np.zeros(2, np.int64))).features().shape[1]
    return fit([np.frombuffer(lines, np.float32).reshape(-1, width) for *_, lines in found], [good for _, good, _ in found])


def _measures(block: TextBlock, lines: Lines) -> dict[str, np.ndarray]:
    first, hashes = windows(block, REPEAT_WINDOW)
    key = mix(hashes + block.doc_of_word[first].astype(np.uint64))
    ordered = np.sort(key)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    repeated = covered(first[np.isin(key, twice)], REPEAT_WINDOW, len(block.starts)) if len(twice) else np.zeros(len(block.starts), bool)
    sums = np.r_[0, np.cumsum(~CONTINUED[block.data])]
    white = sums[block.starts], sums[block.ends]
    return {
        "n_words": np.diff(block.word_bounds),
        "word_chars": block.per_doc(white[1] - white[0]),
        "n_symbols": block.per_doc(SYMBOLS[block.data], block.bounds),
        "n_dup_lines": block.per_doc(lines.earlier, lines.bounds),
        "n_repeat_words": block.per_doc(repeated),
    }


def judge(
    docs: DataFrame, labeller: LineLabeller | None, least_content: float = 0.5, least_words: int = 20, most_repeated: int = 30
) -> DataFrame:
    """The measures of each document and whether it is kept.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words`` (words in
    8-word windows that the text holds more than once), ``base_failed`` (fewer than
    ``least_words`` words, or over ``most_repeated`` percent repeated), ``kept`` and
    ``content_share``, the share of words in lines labelled content.

    A null text counts as empty, has a content share of 0 and fails. Without a labeller the
    counting rules decide alone. Repeated rows are judged each by itself.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in text_blocks(batch.column("text")):
                lines = Lines(block)
                found = _measures(block, lines)
                content = np.ones(len(lines.doc), bool)
                if labeller:
                    content = labeller.content(lines.features(), lines.bounds)
                n = found["n_words"]
                share = block.per_doc(lines.n_words * content, lines.bounds) / np.maximum(n, 1)
                failed = (n < least_words) | (100 * found["n_repeat_words"] > most_repeated * n)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id")[rows],
                    **{name: pa.array(found[name], pa.int64()) for name in names},
                    "base_failed": pa.array(failed),
                    "kept": pa.array(~failed & (share >= least_content)),
                    "content_share": pa.array(share, pa.float64()),
                })

    schema = f"doc_id long, {' long, '.join(names)} long, base_failed boolean, kept boolean, content_share double"
    return docs.select("doc_id", "text").mapInArrow(judged, schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are worth keeping, and the measures behind each verdict."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return judge(docs, train(docs.select("doc_id", "text"), labels))
