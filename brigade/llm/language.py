"""Language identification with error-correcting output codes.

Each language has a codeword of bits. One binary classifier per bit, over hashed letter trigrams,
predicts that bit for a text; the text's language is the one whose codeword the predictions
fit with the least loss, so a few wrong bits do no harm. When two codewords fit nearly equally
well the answer is marked ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.llm.text import LOWER, TextBlock, text_blocks

UNDETERMINED = "und"
BUCKETS = 1 << 13
# Two best codewords whose losses differ by less than this share of their sum are ambiguous.
CLEAR = 0.05

# Every ASCII byte that is no letter reads as a blank; letters are lower-cased.
LETTERS = np.where((LOWER >= 0x80) | ((LOWER >= ord("a")) & (LOWER <= ord("z"))), LOWER, 0x20).astype(np.uint8)


def codewords(n: int) -> np.ndarray:
    """A codeword of +1 and -1 for each of ``n`` languages, any two far apart.

    Up to seven languages get every way to split them in two; more get random words.
    """
    if n <= 7:
        splits = [rest for size in range(n - 1) for rest in combinations(range(1, n), size)]
        return np.array([[1 if lang in (0, *rest) else -1 for rest in splits] for lang in range(n)])
    bits = 10 * int(np.ceil(np.log2(n)))
    tries = [np.random.default_rng(seed).choice([-1, 1], (n, bits)) for seed in range(50)]
    tries = [t[:, np.abs(t.sum(axis=0)) < n] for t in tries]
    return max(tries, key=lambda t: min((t[a] != t[b]).sum() for a, b in combinations(range(n), 2)))


def _trigrams(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each trigram, and where each document's trigrams begin and end."""
    data = LETTERS[block.data].astype(np.uint32)
    codes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(32 - 13)
    # The last two trigrams of a document reach into the next one and are left out.
    sizes = np.maximum(np.diff(block.bounds) - 2, 0)
    bounds = np.r_[0, np.cumsum(sizes)]
    at = np.repeat(block.bounds[:-1] - bounds[:-1], sizes) + np.arange(bounds[-1])
    return codes[at], bounds


def _trigram_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, block in text_blocks(batch.column("text")):
            codes, bounds = _trigrams(block)
            shares = [
                (np.bincount(codes[a:b], minlength=BUCKETS) / max(b - a, 1)).astype(np.float16).tobytes()
                for a, b in zip(bounds, bounds[1:])
            ]
            yield pa.record_batch({"lang": batch.column("lang")[rows], "shares": pa.array(shares, pa.binary())})


@dataclass
class LanguageModel:
    """Classifier weights per trigram bucket and bit, with the codewords they predict."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def losses(self, block: TextBlock) -> np.ndarray:
        """How badly each language's codeword fits each document."""
        codes, bounds = _trigrams(block)
        some = np.flatnonzero(np.diff(bounds))
        bits = np.tile(self.bias, (block.n_docs, 1))
        if len(some):
            sums = np.add.reduceat(self.weights[codes], bounds[some], axis=0)
            bits[some] += sums / np.diff(bounds)[some, None]
        return (np.maximum(1 - bits[:, None, :] * self.codes, 0) ** 2 * self.trust).sum(axis=2)


def train(labelled: DataFrame, per_language: int = 250, ridge: float = 1e-4) -> LanguageModel:
    """Fit the classifiers on about ``per_language`` whole texts of each language.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows lacking one are not used. The sample
    is chosen by a hash of ``doc_id``, so it is the same in every run. Each bit's classifier is a
    ridge regression, trusted as far as it predicts texts that are left out of the fit.
    """
    labelled = labelled.where("doc_id is not null and text is not null and lang is not null")
    counts = dict(labelled.groupBy("lang").count().collect())
    if not counts:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((BUCKETS, 0), np.float32), np.zeros(0), np.zeros(0))
    limit = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, int(1e6 * min(1, per_language / n)))])
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < limit[F.col("lang")]).select("text", "lang")
    found = sample.mapInArrow(_trigram_shares, "lang string, shares binary").collect()
    languages = sorted({lang for lang, _ in found})
    x = np.stack([np.frombuffer(shares, np.float16) for _, shares in found]).astype(np.float64)
    order = np.lexsort((x[:, :64].sum(axis=1), [lang for lang, _ in found]))  # rows arrive in any order
    x, known = x[order], np.array([languages.index(found[i][0]) for i in order])
    codes = codewords(len(languages))
    mean = x.mean(axis=0)
    x -= mean
    y = codes[known].astype(np.float64)
    center = y.mean(axis=0)
    inverse = np.linalg.inv(x @ x.T + ridge * np.eye(len(x)))
    duals = inverse @ (y - center)
    left_out = duals / np.diag(inverse)[:, None]
    weights = x.T @ duals
    trust = np.maximum(1 - (left_out**2).mean(axis=0), 0.05) if codes.shape[1] else np.zeros(0)
    return LanguageModel(languages, codes, weights.astype(np.float32), center - mean @ weights, trust)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``ambiguous``; these replace columns so named.

    ``score`` is 0 when two languages fit equally well and 1 when one fits perfectly. A text that
    is null or has no letter is ``und`` with score 0. With one known language every other text is
    that language; with none, all are ``und``. Only ``text`` is read, all of it.
    """
    names = [c for c in docs.columns if c not in ("lang_pred", "score", "ambiguous")]
    docs = docs.select(*names)
    held = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        choices = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            texts = batch.column("text")
            for rows, block in text_blocks(texts):
                lettered = block.per_doc((LETTERS[block.data] != 0x20) & (block.data < 0x80), block.bounds) > 0
                for i in np.flatnonzero(~lettered):
                    lettered[i] = any(map(str.isalpha, texts[rows][int(i)].as_py() or ""))
                best, score = np.full(block.n_docs, len(model.languages)), np.zeros(block.n_docs)
                if len(model.languages) == 1:
                    best[:], score[:] = 0, 1
                elif model.languages:
                    losses = model.losses(block)
                    best = losses.argmin(axis=1)
                    first, second = np.sort(losses, axis=1)[:, :2].T
                    score = (second - first) / np.maximum(first + second, 1e-12)
                best = np.where(lettered, best, len(model.languages))
                score = np.where(lettered, score, 0.0)
                yield pa.RecordBatch.from_arrays(
                    [*(c[rows] for c in batch.columns), pa.array(choices[best], pa.string()), pa.array(score), pa.array(score < CLEAR)],
                    names=[*names, "lang_pred", "score", "ambiguous"],
                )

    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "ambiguous": F.lit(False)}).schema
    return docs.mapInArrow(predict, schema)


def held_out(doc_id: str = "doc_id"):
    """A fifth of the documents, never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of those that name theirs."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs.where(~held_out()))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
