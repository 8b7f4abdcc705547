"""Finding benchmark passages in training documents by winnowing.

Both sides keep the smallest hash of five neighbouring words in every window of ten, so a passage
that they share leaves a common fingerprint wherever it stands. Fingerprints are joined first.
Documents with a hit are then read again, and each window whose fingerprint was found is compared
word by word with the benchmark's windows; those comparisons extend over the whole shared span.

Only DataFrame functions are used. Arrays are built in steps that each refer to the step before
as little as possible, and no filter is set on them, since Spark would work them out once more
for every mention.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.llm.shared import new_folder, stored

GRAM = 5
# A word is a run of ASCII letters and digits and of characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _neighbours(column: str, lag: int, combine) -> Column:
    """``combine`` of each element and the one ``lag`` places later."""
    later = F.slice(column, lag + 1, F.greatest(F.size(column) - lag, F.lit(0)))
    return F.slice(F.zip_with(column, later, combine), 1, F.greatest(F.size(column) - lag, F.lit(0)))


def _all_windows(hashes: str, size: int) -> Column:
    """The hash of every ``size`` neighbouring elements."""
    first = F.when(F.size(hashes) >= size, F.sequence(F.lit(1), F.size(hashes) - size + 1))
    return F.transform(F.coalesce(first, F.array().cast("array<int>")), lambda at: F.xxhash64(F.slice(hashes, at, size)))


def _with_prints(rows: DataFrame, window: int, short: list[int]) -> DataFrame:
    """``rows`` with ``words`` and ``prints``.

    ``prints`` has one array per window size, ``window`` and those in ``short``, with a
    fingerprint for every window of that size in the order of the text.
    """
    rows = rows.withColumn("words", F.array_remove(F.split(F.coalesce("text", F.lit("")), BETWEEN_WORDS), ""))
    # Lower-casing every letter finds all that lower-casing A-Z finds; windows are compared later.
    rows = rows.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(F.lower(word))))
    rows = rows.withColumn("low", _neighbours("hashes", 1, lambda a, b: F.xxhash64(a, b)))
    rows = rows.withColumn("low", _neighbours("low", 2, lambda a, b: F.xxhash64(a, b)))
    rows = rows.withColumn("low", _neighbours("low", GRAM - 4, lambda a, b: F.xxhash64(a, b)))
    width, span = window - GRAM + 1, 1
    while span < width:
        step = min(span, width - span)
        rows = rows.withColumn("low", _neighbours("low", step, lambda a, b: F.least(a, b)))
        span += step
    sizes = [_all_windows("hashes", size) for size in short]
    return rows.withColumn("prints", F.array("low", *sizes)).drop("hashes", "low")


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Which documents hold passages of ``benchmark``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside a benchmark window), ``items`` (the
    ``item_id`` of each item with a window in the document, as sorted strings) and
    ``contaminated``. A window is ``window`` consecutive words of an item; a shorter item is one
    window. A-Z are compared in lower case. Null or empty texts and items have no words and
    nothing in common with any other. Repeated rows are reported each by itself; items that
    repeat an ``item_id`` count once. The words of an item without an id are hit like any others, but
    it is not named in ``items``. Other columns are ignored.
    """
    folder = new_folder(docs.sparkSession, "contamination")
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    n_words = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), BETWEEN_WORDS), ""))
    lengths = stored(items.select(n_words.alias("n")).distinct(), folder, "lengths")
    short = sorted(n for (n,) in lengths.where(F.col("n").between(1, window - 1)).collect())  # below ``window`` values
    sizes = F.array(*[F.lit(n) for n in (window, *short)])

    def whole_windows(rows: DataFrame, chosen: Column) -> DataFrame:
        """A row for each window for which ``chosen(print)`` holds: ``start``, ``length``, ``passage``."""
        places = F.flatten(
            F.transform(
                "prints",
                lambda prints, size: F.filter(
                    F.transform(
                        prints,
                        lambda value, start: F.when(chosen(value), F.struct(start.alias("start"), F.get(sizes, size).alias("length"))),
                    ),
                    lambda place: place.isNotNull(),
                ),
            )
        )
        rows = rows.withColumn("place", F.explode_outer(places)).where("place is not null")
        passage = F.array_join(F.slice("words", F.col("place.start") + 1, F.col("place.length")), " ")
        return rows.select("*", "place.*", F.translate(passage, UPPER, LOWER).alias("passage")).drop("words", "prints", "place", "text")

    known = stored(_with_prints(items, window, short), folder, "items")
    # Items shorter than ``window`` have one window of their own length and no other.
    known = known.withColumn(
        "prints", F.transform("prints", lambda prints, size: F.when((size == 0) | (F.size("words") == F.get(sizes, size)), prints).otherwise(F.slice(prints, 1, 0)))
    )
    passages = whole_windows(known, lambda value: F.lit(True)).groupBy("passage").agg(F.collect_set("item_id").alias("item_ids"))
    passages = stored(passages, folder, "passages")
    wanted = known.select(F.explode_outer(F.flatten("prints")).alias("print")).where("print is not null").distinct()
    wanted = stored(wanted, folder, "wanted")

    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    prints = _with_prints(texts, window, short).select(
        "doc_id", "row_key", F.size("words").cast("long").alias("n_words"), F.array_distinct(F.flatten("prints")).alias("prints")
    )
    prints = stored(prints, folder, "prints")
    matched = (
        prints.select("row_key", F.explode_outer("prints").alias("print"))
        .join(wanted, "print")
        .groupBy("row_key")
        .agg(F.collect_set("print").alias("matched"))
    )
    suspects = texts.join(stored(matched, folder, "matched"), "row_key").select("row_key", "matched", "text")
    found = (
        whole_windows(_with_prints(suspects, window, short), lambda value: F.array_contains("matched", value))
        .select("row_key", "start", "length", "passage")
        .join(passages, "passage")
        .groupBy("row_key")
        .agg(
            F.collect_set(F.struct("start", "length")).alias("places"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("items"),
        )
    )
    hit = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1))))
    found = found.select("row_key", F.size(hit).cast("long").alias("n_hit"), "items")
    return (
        prints.select("doc_id", "row_key", "n_words")
        .join(stored(found, folder, "found"), "row_key", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words shared with the benchmark, and which items they come from."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    found = find_contamination(docs, benchmark)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
