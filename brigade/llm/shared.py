"""Files that tasks write to and read from the cluster's shared folder.

Everything lies under the session's ``spark.checkpoint.dir``, in a new folder for each run. A
task writes a file under a name of its own and returns rows that name it; only the rows of
tasks that succeeded reach the next step, so a lost or repeated task leaves at most a file that
nothing refers to. Intermediate tables are written there as Parquet, which also cuts lineage: a
lost executor costs its own tasks and nothing earlier.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from brigade.sources.storage import checkpoint_dir

# Most bytes fetched by one read, and most unwanted bytes read rather than skipped.
READ_BYTES = 1 << 24
GAP_BYTES = 1 << 16


def new_folder(spark: SparkSession, job: str) -> str:
    """A folder in shared storage that no other run uses."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df`` written to ``folder`` and read back."""
    path = f"{folder}/{name}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system that holds ``path``, a URI or a plain path, and the path within it."""
    if path.startswith("file:"):
        path = "/" + path[len("file:") :].lstrip("/")
    if path.startswith("/"):
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(path)


def create_file(folder: str, suffix: str) -> tuple[str, BinaryIO]:
    """A new file in ``folder`` under a name of its own, and that name."""
    system, inside = file_system(folder)
    system.create_dir(inside, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return name, system.open_output_stream(f"{inside}/{name}", compression=None)


def open_file(path: str) -> BinaryIO:
    system, inside = file_system(path)
    return system.open_input_file(inside)


def read_ranges(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[tuple[pa.Table, list[bytes]]]:
    """The bytes that rows with ``file``, ``place`` and ``size`` point to, with those rows.

    The rows of a batch are sorted by place, and ranges that lie near each other in a file are
    fetched by one read.
    """
    opened, source = None, None
    for batch in batches:
        rows = pa.Table.from_batches([batch]).sort_by([("file", "ascending"), ("place", "ascending")])
        files, places, sizes = (rows[name].to_pylist() for name in ("file", "place", "size"))
        first = 0
        while first < len(files):
            last, end = first + 1, places[first] + sizes[first]
            while (
                last < len(files)
                and files[last] == files[first]
                and places[last] <= end + GAP_BYTES
                and places[last] + sizes[last] <= places[first] + READ_BYTES
            ):
                end = max(end, places[last] + sizes[last])
                last += 1
            if opened != files[first]:
                opened, source = files[first], open_file(f"{folder}/{files[first]}")
            source.seek(places[first])
            data = source.read(end - places[first])
            spans = zip(places[first:last], sizes[first:last])
            yield rows.slice(first, last - first), [data[at - places[first] : at - places[first] + size] for at, size in spans]
            first = last
