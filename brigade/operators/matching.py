"""Misspelled texts matched to the known text they are nearest to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brigade.functions.numbers import int_div


def nearest_known(values: DataFrame, known: DataFrame, max_edits: int) -> DataFrame:
    """The known text nearest to each distinct text, at most ``max_edits`` edits away.

    Both tables have one text column. An edit adds, removes or replaces one character. Returns
    ``value``, ``match``, ``edits`` and ``candidates``, the number of known texts that are equally near.
    With several there is no telling which was meant, so ``match`` is NULL; with none, ``edits`` is too.
    NULLs take no part.

    A known text is cut into ``max_edits + 1`` pieces. Each edit spoils one piece at most, so a text near
    it holds another piece unchanged, moved by ``max_edits`` places or fewer. Only texts that share such
    a piece are compared, which loses no match and never pairs all texts with all known ones.
    """
    values = values.select(F.col(values.columns[0]).alias("value")).where("value IS NOT NULL").distinct()
    known = known.select(F.col(known.columns[0]).alias("known")).where("known IS NOT NULL").distinct()
    pieces = F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("piece")
    begin = int_div(F.col("piece") * F.col("size"), F.lit(max_edits + 1)).cast("int")
    end = int_div((F.col("piece") + 1) * F.col("size"), F.lit(max_edits + 1)).cast("int")

    cut = (
        known.select("known", F.char_length("known").alias("size"))
        .select("known", "size", pieces)
        .select("known", "size", "piece", F.substr("known", begin + 1, end - begin).alias("text"))
    )
    length = F.char_length("value")
    sizes = F.sequence(F.greatest(length - max_edits, F.lit(0)), length + max_edits)
    moved = F.sequence(F.lit(-max_edits), F.lit(max_edits))
    held = (
        values.select("value", F.explode(sizes).alias("size"))
        .select("value", "size", pieces)
        .select("value", "size", "piece", begin.alias("begin"), end.alias("end"), F.explode(moved).alias("moved"))
        .where((F.col("begin") + F.col("moved") >= 0) & (F.col("end") + F.col("moved") <= length))
        .select("value", "size", "piece", F.substr("value", F.expr("begin + moved + 1"), F.expr("end - begin")).alias("text"))
    )
    near = (
        held.join(cut, ["size", "piece", "text"])
        .select("value", "known", F.levenshtein("value", "known", max_edits).alias("edits"))
        .where("edits >= 0")
        .distinct()
        .groupBy("value", "edits")
        .agg(F.count(F.lit(1)).alias("candidates"), F.min("known").alias("known"))
        .groupBy("value")
        .agg(F.min(F.struct("edits", "candidates", "known")).alias("best"))
    )
    return values.join(near, "value", "left").select(
        "value",
        F.when(F.col("best.candidates") == 1, F.col("best.known")).alias("match"),
        F.col("best.edits").alias("edits"),
        F.coalesce("best.candidates", F.lit(0)).cast("bigint").alias("candidates"),
    )
