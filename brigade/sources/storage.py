"""Shared storage locations and table writes.

Jobs that write take an explicit output folder. When none is given they fall back to the
folder named by the session setting ``brigade.output.dir``, or else to a ``brigade`` folder
inside the session's warehouse (``spark.sql.warehouse.dir``), which on a cluster is shared
storage. Checkpoints go to the session's ``spark.checkpoint.dir``; only when the session names
none is one chosen under the warehouse, never a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_SETTING = "brigade.output.dir"


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting one under the warehouse only if none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    target = configured or f"{_warehouse(spark)}/_brigade_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def source_tag(source: object) -> str:
    """A short stable name for an input folder, so outputs of different inputs never collide.

    DataFrames have no name to tell them apart by, so a source that holds some is refused.
    """
    if getattr(source, "frames", None):
        raise ValueError("this source holds DataFrames: name the output folder of the job")
    text = getattr(source, "path", None) or str(source)
    stem = re.sub(r"[^A-Za-z0-9]+", "_", str(text).rstrip("/").split("/")[-1]).strip("_")
    digest = hashlib.sha1(str(text).encode()).hexdigest()[:10]
    return f"{stem or 'frames'}-{digest}"


def output_dir(spark: SparkSession, job: str, source: object = None) -> str:
    """Default output folder of a job, keyed by the input it read."""
    root = spark.conf.get(OUTPUT_DIR_SETTING, None) or f"{_warehouse(spark)}/brigade"
    root = root.rstrip("/")
    return f"{root}/{job}/{source_tag(source)}" if source is not None else f"{root}/{job}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table as Parquet, replacing whatever an earlier run left at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_counted(df: DataFrame, path: str) -> int:
    """:func:`write_table`; returns the number of rows, counted as they are written."""
    written = Observation()
    write_table(df.observe(written, F.count(F.lit(1)).alias("rows")), path)
    return written.get["rows"]


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the newest version of the table at ``path`` and return it.

    Every version has a folder of its own. It is listed in ``path/versions`` only once it is
    complete, so a write that fails leaves the version before it in force.
    """
    spark = df.sparkSession
    name = uuid.uuid4().hex
    write_table(df, f"{path}/{name}")
    listed = f"{path}/versions"
    number = 1 + (spark.read.parquet(listed).agg(F.max("number")).first()[0] if table_exists(spark, listed) else 0)
    spark.createDataFrame([(number, name)], "number long, name string").coalesce(1).write.mode("append").parquet(listed)
    return read_table(spark, f"{path}/{name}")


def read_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of the table at ``path``, or None if it has none."""
    if not table_exists(spark, f"{path}/versions"):
        return None
    newest = spark.read.parquet(f"{path}/versions").orderBy(F.desc("number"), "name").first()
    return read_table(spark, f"{path}/{newest['name']}")
