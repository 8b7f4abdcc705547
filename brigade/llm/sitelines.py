"""Removing boilerplate lines that a site repeats over its documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brigade.llm.shared import new_folder, stored

# A document that shares at least this much of its text with others is a copy of one of them.
COPIED = 0.8


def _line_key(line):
    return F.when(F.trim(line) != "", F.xxhash64(F.trim(line)))


def _in(lines):
    return lambda line: F.coalesce(F.array_contains(lines, _line_key(line)), F.lit(False))


def _size(lines):
    return F.aggregate(lines, F.lit(0).cast("long"), lambda total, line: total + F.char_length(F.trim(line)))


def _common_lines(uses: DataFrame, totals: DataFrame, max_share: float, least_docs: int) -> DataFrame:
    """The lines of each site that more than ``max_share`` of its documents hold: ``line_site``, ``lines``.

    ``uses`` has a row (site, document, line) for each line of each document, ``totals`` the number of
    documents of each site.
    """
    counts = uses.distinct().groupBy("site", "line").agg(F.count("*").alias("uses")).where(F.col("uses") >= least_docs)
    totals = totals.select(F.col("site").alias("total_site"), "docs")
    found = counts.join(totals, F.col("site").eqNullSafe(F.col("total_site"))).where(F.col("uses") > F.col("docs") * max_share)
    return found.groupBy(F.col("site").alias("line_site")).agg(F.collect_set("line").alias("lines"))


def drop_site_lines(docs: DataFrame, site: str = "source", max_share: float = 0.05, least_docs: int = 5) -> DataFrame:
    """``docs`` with ``text`` rid of its site's boilerplate, plus ``n_lines`` and ``n_dropped``.

    A line is boilerplate on a site if more than ``max_share`` of the site's documents contain it, and at
    least ``least_docs`` do. Copies count once, so that they cannot make their own text boilerplate:
    equal texts, and near copies, whose text consists of lines common on the site for four fifths or
    more. Lines are compared without leading and trailing blanks; blank lines stay. Documents without a
    site form one site together. A null text stays null with zero lines; a text that is all boilerplate
    becomes empty. The added columns replace input columns of the same names.

    Only hashes of lines are shuffled. A site has at most its mean number of lines divided by
    ``max_share`` common lines, so the list that documents are checked against stays short.
    """
    folder = new_folder(docs.sparkSession, "site-lines")
    lines = F.split("row.text", "\n", -1)
    rows = docs.select(F.struct("*").alias("row")).withColumn("site", F.col(f"row.`{site}`"))
    texts = rows.where("row.text is not null").withColumn("copy", F.xxhash64("row.text"))
    totals = stored(texts.select("site", "copy").distinct().groupBy("site").agg(F.count("*").alias("docs")), folder, "totals")
    uses = texts.select("site", "copy", F.explode(F.array_distinct(F.transform(lines, _line_key))).alias("line")).where("line is not null")
    common = stored(_common_lines(uses, totals, max_share, least_docs), folder, "common")

    # Near copies have nearly the same common lines, of which the one with the least hash stands for all.
    some = texts.join(common, F.col("site").eqNullSafe(F.col("line_site")))
    some = some.select("site", "copy", F.filter(lines, _in(F.col("lines"))).alias("shared"), _size(lines).alias("size")).where("size > 0")
    keys = F.transform("shared", _line_key)
    copied = _size(F.col("shared")) >= F.col("size") * COPIED
    some = some.select("site", "copy", F.when(copied, F.array_min(keys)).otherwise(F.col("copy")).alias("original"), F.array_distinct(keys).alias("lines"))
    some = stored(some, folder, "originals")
    fewer = some.select("site", "copy", "original").distinct().groupBy("site")
    fewer = fewer.agg((F.count_distinct("copy") - F.count_distinct("original")).alias("copies")).withColumnRenamed("site", "copy_site")
    totals = totals.join(fewer, F.col("site").eqNullSafe(F.col("copy_site")), "left").select("site", (F.col("docs") - F.coalesce("copies", F.lit(0))).alias("docs"))
    uses = some.select("site", F.col("original").alias("copy"), F.explode("lines").alias("line"))
    boilerplate = stored(_common_lines(uses, totals, max_share, least_docs), folder, "boilerplate")

    found = rows.join(boilerplate, F.col("site").eqNullSafe(F.col("line_site")), "left")
    drops = _in(F.coalesce("lines", F.array().cast("array<bigint>")))
    cleaned = found.select("row", lines.alias("all"), F.filter(lines, lambda line: ~drops(line)).alias("kept"))
    names = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    return cleaned.select(
        *[F.col(f"row.`{c}`").alias(c) for c in names],
        F.array_join("kept", "\n").alias("text"),
        F.when(F.col("all").isNull(), 0).otherwise(F.size("all")).cast("long").alias("n_lines"),
        F.when(F.col("all").isNull(), 0).otherwise(F.size("all") - F.size("kept")).cast("long").alias("n_dropped"),
    )


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines its source repeats, with how many lines went."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return drop_site_lines(docs).select("doc_id", "source", "n_lines", "n_dropped", "text")
