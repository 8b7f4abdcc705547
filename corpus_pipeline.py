"""From a folder of raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written as Parquet
and read back as the next stage's ``docs``; a failed run therefore costs one stage at most. All
but the last return the columns they were given. Run it with ``run(spark, folder)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.llm.contamination import find_contamination
from brigade.llm.language import UNDETERMINED, held_out, identify, train
from brigade.llm.packing import pack
from brigade.llm.shared import new_folder, stored
from brigade.llm.simhash import group_near_duplicates
from brigade.llm.sitelines import drop_site_lines
from brigade.llm.tokens import tokenizer_definition


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is clear; null texts and those without letters go."""
    # Columns that have the names of the answers are kept under others meanwhile.
    taken = {c: f"_{c}" for c in docs.columns if c in ("lang_pred", "score", "ambiguous")}
    found = identify(docs.withColumnsRenamed(taken), train(docs.where(~held_out())))
    kept = found.where((F.col("lang_pred") != UNDETERMINED) & ~F.col("ambiguous")).drop("lang_pred", "score", "ambiguous")
    return kept.withColumnsRenamed({new: old for old, new in taken.items()}).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that their source repeats; ``n_chars`` follows the text."""
    cleaned = drop_site_lines(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Rows that repeat a ``doc_id`` are one document and stay or go together.
    """
    groups = group_near_duplicates(docs, shingle=3, max_bits=3)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id")
    return docs.join(kept, docs.doc_id.eqNullSafe(kept.doc_id), "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no window of words with the benchmark.

    Documents are told apart by id and text, so one that goes takes no other with the same id along.
    """
    key = F.xxhash64("doc_id", "text")
    found = find_contamination(docs.select(key.alias("doc_id"), "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    hit = stored(found.where("contaminated").select(F.col("doc_id").alias("hit")), new_folder(spark, "contaminated"), "hit")
    return docs.join(hit, key == F.col("hit"), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's token ids, placed in sequences of 1,024."""
    return pack(docs, tokenizer_definition(), length=1024)


STAGES = [
    ("language", keep_known_languages),
    ("site lines", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Apply all stages to the folder's ``documents``; each result is kept under ``output``."""
    output = output or new_folder(spark, "pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), output, name.replace(" ", "-"))
    return docs
