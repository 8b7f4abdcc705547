"""Running results from batches: the same whether batches are merged, repeated or neither."""

import random
import tempfile
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from brigade.streaming.partials import add_batch


def merge(rows):
    return rows.groupBy("month", "id").agg(F.sum("n").alias("n"))


def totals(rows):
    return {(r.month, r.id): r.n for r in merge(rows).collect()}


def test_merged_batches_add_up(spark):
    """Seven batches over three groups, one of them null; every batch is sent twice."""
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/partials"
    rng = random.Random(4)
    want = Counter()
    for number in range(7):
        batch = [(rng.choice([1, 2, None]) if number else 1, rng.randint(0, 5), rng.randint(1, 9)) for _ in range(12)]
        for month, key, n in batch:
            want[month, key] += n
        rows = merge(spark.createDataFrame(batch, "month long, id long, n long"))
        touched = {month for month, _, _ in batch}
        for _ in range(2):
            found = add_batch(rows, path, "month", "batch", number, merge, merge_after=3)
            assert totals(found) == {k: n for k, n in want.items() if k[0] in touched}
    merged = [p.parent.name for p in Path(f"{path}-merged").glob("*/batch=*")]
    assert len(merged) > len(set(merged)) > 1


def test_few_batches_are_read_after_a_merge(spark):
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/partials"
    for number in range(9):
        rows = spark.createDataFrame([(1, number % 2, 1)], "month long, id long, n long")
        found = add_batch(rows, path, "month", "batch", number, merge, merge_after=3)
    assert totals(found) == {(1, 0): 5, (1, 1): 4}
    assert len(found.inputFiles()) <= 3 + 2


def test_a_batch_without_rows_changes_nothing(spark):
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/partials"
    rows = spark.createDataFrame([(1, 1, 5)], "month long, id long, n long")
    assert add_batch(rows.limit(0), path, "month", "batch", 0, merge) is None
    assert totals(add_batch(rows, path, "month", "batch", 1, merge)) == {(1, 1): 5}
    assert add_batch(rows.limit(0), path, "month", "batch", 2, merge) is None
