"""A Katz back-off word model that is counted and evaluated where its tables lie.

A run of words seen in training gets its Good-Turing discounted share of what followed the words
before its last one. What the discounts leave over goes to all other words in proportion to their
probability after one word less, and so on down to single words, so the chances after any words add up
to one. All words that training never saw count as one more word.

Counts are never gathered in one place, and no table goes to every task. Each task numbers the words of
some thousand documents, writes them to a file of its own, and sends their distinct runs, as 64-bit
hashes in order, to the partitions that own these ranges of hashes. So a frequent word or run is sent
once for each batch of documents. Owners answer with totals over the corpus. In the same way each batch
then learns what was left over after the words it holds, one length of run after the other, and scores
its documents. The discounts alone, a few numbers made from all partitions, are known everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.llm.shared import create_file, new_folder, open_file, stored
from brigade.llm.text import mix, text_blocks

# Counts above this are trusted as they are.
LARGEST_DISCOUNTED = 5
# Words that a task gathers before it sends them.
GATHERED = 1_500_000
END, START = mix(np.array([7, 11], np.uint64))

# ``part`` is the length of the runs that a message is about, or minus that length if it is about what
# follows the words before the last one.
MESSAGES = "part int, bucket int, batch string, keys binary, counts binary, left_over binary, seen binary"
ANSWERS = "part int, bucket int, batch string, counts binary, left_over binary, seen binary, facts array<long>"


def _to_bytes(values: np.ndarray) -> bytes:
    """Numbers with their first bytes together, then their second ones: these compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def _from_bytes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).reshape(-1)


@dataclass(frozen=True)
class Discounts:
    """Good-Turing discounts for counts of runs of one length, from how many runs have which count.

    ``facts`` are how many runs occur once, twice and so on up to one more than the largest discounted
    count, then how many different runs there are, and how many in all.
    """

    facts: tuple[int, ...]

    @property
    def factors(self) -> np.ndarray:
        """What to multiply a count from 0 to :data:`LARGEST_DISCOUNTED` by."""
        k, n = LARGEST_DISCOUNTED, [0, *self.facts]
        found = np.ones(k + 1)
        excess = (k + 1) * n[k + 1] / max(n[1], 1)
        for r in range(1, k + 1):
            if n[r] and excess < 1:
                ratio = ((r + 1) * n[r + 1] / (r * n[r]) - excess) / (1 - excess)
                if 0 < ratio < 1:
                    found[r] = ratio
        return found

    def kept(self, counts: np.ndarray) -> np.ndarray:
        return counts * self.factors[np.where(counts <= LARGEST_DISCOUNTED, counts, 0)]

    def chances(self, counts: np.ndarray) -> np.ndarray:
        """The probability of single words with these counts; those never seen share one."""
        total = self.facts[-1]
        left = sum(n * (r - self.kept(np.array([r]))[0]) for r, n in enumerate(self.facts[:LARGEST_DISCOUNTED], 1))
        if left < 0.5:  # leave at least as much as one more word would have
            total, left = total + 1, left + 1
        return np.where(counts > 0, self.kept(counts), left) / total


@dataclass
class Batch:
    """Documents whose words are numbered; ``words`` are the distinct ones, in order of their hashes."""

    docs: np.ndarray
    learn: np.ndarray
    sizes: np.ndarray
    words: np.ndarray
    tokens: np.ndarray

    def save(self, folder: str) -> str:
        name, out = create_file(folder, ".words")
        table = pa.table({c: pa.array([_to_bytes(v)], pa.large_binary()) for c, v in vars(self).items()})
        with out, pa.ipc.new_file(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_table(table)
        return name

    @classmethod
    def load(cls, path: str) -> Batch:
        with open_file(path) as source:
            table = pa.ipc.open_file(source).read_all()
        kinds = {"docs": np.int64, "learn": np.bool_, "sizes": np.uint32, "words": np.uint64, "tokens": np.uint32}
        return cls(**{c: _from_bytes(table[c][0].as_py(), kind) for c, kind in kinds.items()})

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For each token a hash of the run of words that ends there, and of that run without it.

        A run that would begin before its document begins with a mark instead.
        """
        word = self.words[self.tokens]
        run, before = word, np.zeros(0, np.uint64)
        begins = np.r_[0, np.cumsum(self.sizes)[:-1]].astype(np.int64)
        for _ in range(length - 1):
            before = np.r_[START, run[:-1]]
            before[begins] = START
            run = mix(mix(before) + word)
        return run, before


def _messages(part: int, batch: str, keys: np.ndarray, buckets: int, **columns: np.ndarray) -> pa.RecordBatch:
    """A row for each owner of some of ``keys``, which are distinct and in order."""
    owner = ((keys >> np.uint64(40)) * np.uint64(buckets) >> np.uint64(24)).astype(np.int64)
    cuts = np.searchsorted(owner, np.arange(buckets + 1))
    to = np.flatnonzero(np.diff(cuts))
    columns = {"keys": keys, **columns}

    def part_of(name: str, b: int) -> bytes | None:
        if name not in columns:
            return None
        values = columns[name][cuts[b] : cuts[b + 1]]
        return _to_bytes(np.diff(values, prepend=np.uint64(0)) if name == "keys" else values)

    names = [field.split()[0] for field in MESSAGES.split(", ")][3:]
    return pa.record_batch({
        "part": pa.array(np.full(len(to), part, np.int32)), "bucket": pa.array(to.astype(np.int32)), "batch": pa.array([batch] * len(to), pa.string()),
        **{name: pa.array([part_of(name, b) for b in to], pa.binary()) for name in names},
    })


def _number_words(folder: str, order: int, buckets: int):
    """Write each batch of documents to a file, and ask for the totals of its runs of up to ``order`` words."""

    def send(texts: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        docs, learn, words, sizes = map(np.concatenate, zip(*texts))
        distinct, tokens = np.unique(words, return_inverse=True)
        batch = Batch(docs, learn, sizes.astype(np.uint32), distinct, tokens.astype(np.uint32))
        name, trained = batch.save(folder), np.repeat(learn, sizes)
        for length in range(1, order + 1):
            keys, which = (distinct, tokens) if length == 1 else np.unique(batch.runs(length)[0], return_inverse=True)
            yield _messages(length, name, keys, buckets, counts=np.bincount(which[trained], minlength=len(keys)).astype(np.uint32))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, n = [], 0
        for batch in batches:
            for rows, block in text_blocks(batch.column("text")):
                block = block.lowered()
                words = np.insert(block.word_hashes, block.word_bounds[1:], END)
                keys, learn = (batch.column(c)[rows].to_numpy(zero_copy_only=False) for c in ("row_key", "learn"))
                texts.append((keys, learn.astype(bool), words, np.diff(block.word_bounds) + 1))
                n += len(words)
                if n >= GATHERED:
                    yield from send(texts)
                    texts, n = [], 0
        if texts:
            yield from send(texts)

    return number


def _add_up(table: pa.Table) -> pa.Table:
    """Totals of the keys that one partition owns, for each batch that asked.

    Of the batches that hold a run, the first is told so by an odd number: it speaks for that run when
    what follows other words is added up.
    """
    keys = [np.cumsum(_from_bytes(data.as_py(), np.uint64)) for data in table["keys"]]
    ends = np.cumsum([len(k) for k in keys])
    distinct, first, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)

    def answers(name: str, kind: type, change=lambda total: total) -> tuple[np.ndarray | None, pa.Array]:
        if table[name].null_count:
            return None, pa.nulls(len(table), pa.binary())
        total = np.bincount(which, np.concatenate([_from_bytes(data.as_py(), kind) for data in table[name]]), len(distinct))
        found = change(total)
        return total, pa.array([_to_bytes(found[end - len(k) : end]) for k, end in zip(keys, ends)], pa.binary())

    def with_speaker(total: np.ndarray) -> np.ndarray:
        found = total.astype(np.uint64)[which] * np.uint64(2)
        found[first] += np.uint64(1)
        return found

    total, counts = answers("counts", np.uint32, with_speaker)
    facts = None
    if total is not None:
        seen = total[total > 0].astype(np.int64)
        often = np.bincount(np.minimum(seen, LARGEST_DISCOUNTED + 2), minlength=LARGEST_DISCOUNTED + 3)
        facts = [*often[1 : LARGEST_DISCOUNTED + 2].tolist(), len(seen), int(seen.sum())]
    sums = {name: answers(name, np.float64, lambda total: total[which])[1] for name in ("left_over", "seen")}
    return pa.table({
        **{name: table[name] for name in ("part", "bucket", "batch")}, "counts": counts, **sums,
        "facts": pa.array([facts] + [None] * (len(table) - 1), pa.list_(pa.int64())),
    })


class Answers:
    """What the owners told one batch, in order of the keys that it asked about."""

    def __init__(self, table: pa.Table):
        self._rows = table.sort_by([("part", "ascending"), ("bucket", "ascending")])
        self._parts = self._rows["part"].to_numpy()

    def __contains__(self, part: int) -> bool:
        return part in self._parts

    def get(self, part: int, name: str, kind: type) -> np.ndarray:
        rows = np.flatnonzero(self._parts == part)
        return np.concatenate([_from_bytes(data.as_py(), kind) for data in self._rows[name].take(rows)] or [np.zeros(0, kind)])


def _chances(batch: Batch, answers: Answers, model: dict[int, Discounts], ask: int | None = None):
    """Each token's probability after the words before it.

    With ``ask``, what the batch has to say and ask about runs of that length instead: the distinct
    words before the last one, what their discounts leave over, and how probable the words seen after
    them would be after one word less.
    """
    counts = (answers.get(1, "counts", np.uint64) >> np.uint64(1)).astype(np.int64)[batch.tokens]
    chance = model[1].chances(counts)
    begins = np.r_[0, np.cumsum(batch.sizes)[:-1]].astype(np.int64)
    documents = int((answers.get(1, "counts", np.uint64) >> np.uint64(1))[np.searchsorted(batch.words, END)])
    for length in range(2, max(model) + 1):
        run, before = batch.runs(length)
        # How often the words before the last one were seen, with anything after them.
        after = np.r_[0, counts[:-1]]
        after[begins] = documents
        _, example, which = np.unique(run, return_index=True, return_inverse=True)
        told = answers.get(length, "counts", np.uint64)
        total = (told >> np.uint64(1)).astype(np.int64)
        known = np.flatnonzero(after > 0)
        asked, place = np.unique(before[known], return_inverse=True)
        if length == ask:
            speaks = (told & np.uint64(1) == 1) & (total > 0)
            at = np.searchsorted(asked, before[example[speaks]])
            left = np.bincount(at, (total - model[length].kept(total))[speaks], len(asked))
            return asked, left, np.bincount(at, chance[example[speaks]], len(asked))
        counts, lower = total[which], chance
        left, seen = (answers.get(-length, name, np.float64)[place] for name in ("left_over", "seen"))
        # Where no count was discounted, one more word than was seen makes room for the others.
        full = left < 1e-6
        room = after[known] + full
        rest = np.where(full, 1.0, left) / room / np.maximum(1 - seen, 1e-12)
        chance = lower.copy()
        chance[known] = np.where(counts[known] > 0, model[length].kept(counts[known]) / room, lower[known] * rest)
    return chance


def score_texts(docs: DataFrame, learn, order: int = 2) -> DataFrame:
    """The log10 probability of each document, learned from those for which ``learn`` holds.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (single words with one added to each count) and ``score`` (the
    back-off model over runs of up to ``order`` words). A-Z are read in lower case. A null or empty
    text is just an end. Repeated rows are scored alike, and each is learned from. Tables are dealt to
    ``spark.sql.shuffle.partitions`` owners, whose number does not change the scores; raise it with the
    size of the corpus.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "backoff")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text", F.coalesce(learn, F.lit(False)).alias("learn"))

    def exchange(messages: DataFrame, name: str) -> DataFrame:
        return stored(messages.groupBy("part", "bucket").applyInArrow(_add_up, ANSWERS), folder, name)

    answers = exchange(texts.select("row_key", "text", "learn").mapInArrow(_number_words(folder, order, buckets), MESSAGES), "runs")
    sums = [F.sum(F.col("facts")[i]).alias(f"n{i}") for i in range(LARGEST_DISCOUNTED + 3)]
    facts = answers.where("facts is not null").groupBy("part").agg(*sums)
    model = {part: Discounts(tuple(found)) for part, *found in facts.collect()}  # a few numbers for each length

    def ask(length: int):
        def send(table: pa.Table) -> pa.Table:
            name = table["batch"][0].as_py()
            keys, left, seen = _chances(Batch.load(f"{folder}/{name}"), Answers(table), model, length)
            return pa.Table.from_batches([_messages(-length, name, keys, buckets, left_over=left, seen=seen)])

        return send

    for length in range(2, order + 1):
        if model:
            messages = answers.drop("facts").groupBy("batch").applyInArrow(ask(length), MESSAGES)
            answers = answers.unionByName(exchange(messages, f"before-{length}"))

    def score(table: pa.Table) -> pa.Table:
        batch, told = Batch.load(f"{folder}/{table['batch'][0].as_py()}"), Answers(table)
        counts = (told.get(1, "counts", np.uint64) >> np.uint64(1)).astype(np.int64)[batch.tokens]
        doc = np.repeat(np.arange(len(batch.docs)), batch.sizes)
        values = {"logs": np.log10(counts + 1.0), "known": counts > 0, "tokens": np.ones(len(doc)), "score": np.log10(_chances(batch, told, model))}
        return pa.table({"row_key": batch.docs, **{name: np.bincount(doc, value, len(batch.docs)) for name, value in values.items()}})

    found = answers.drop("facts").groupBy("batch").applyInArrow(score, "row_key long, logs double, known double, tokens double, score double")
    # Repeated rows share a key and have equal sums.
    found = stored(found.groupBy("row_key").agg(*[F.first(c).alias(c) for c in found.columns[1:]]), folder, "scores")
    *_, n_words, n_tokens = model[1].facts if model else (0, 0)
    return texts.select("doc_id", "row_key").join(found, "row_key").select(
        "doc_id",
        F.round("tokens").cast("long").alias("n_tokens"),
        F.round("known").cast("long").alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("tokens") * float(np.log10(n_tokens + n_words + 1))).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document's text is to a model of six sevenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    found = score_texts(docs, ~held_out)
    return found.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
