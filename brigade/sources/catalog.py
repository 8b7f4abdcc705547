"""Where tables come from: a folder of Parquet files, or DataFrames already in hand.

Every report takes a ``source``: either a path to a folder holding ``<table>.parquet`` (one
file or folder per table), or a :class:`TableSource`. Tables come back with their declared
column types, so a report never depends on how a writer happened to type a column. Casts are
added only where the stored type differs, which keeps Parquet filter pushdown and column
pruning intact.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brigade.sources.schemas import SCHEMAS, TableSchema


_FRACTIONAL = ("float", "double", "decimal", "string")


def coerce(column: str, stored: str, dtype: T.DataType):
    """A column converted to a declared type the way a SQL insert converts it.

    Fractional values stored into an integer column are rounded (halves away from zero) rather
    than truncated, also when they come as text; unreadable text fails under the session's ANSI
    rules.
    """
    c = F.col(column)
    if isinstance(dtype, T.IntegralType) and stored.startswith(_FRACTIONAL):
        c = F.round(c.cast(T.DecimalType(38, 10)), 0)
    return c.cast(dtype).alias(column)


def conform(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Select the declared columns in declared order, converting only those typed differently.

    Missing columns come back as typed NULLs.
    """
    stored = dict(df.dtypes)
    cols = []
    for name, dtype in schema.columns:
        if name not in stored:
            cols.append(F.lit(None).cast(dtype).alias(name))
        elif stored[name] == dtype.simpleString():
            cols.append(F.col(name))
        else:
            cols.append(coerce(name, stored[name], dtype))
    return df.select(*cols)


class TableSource:
    """Resolves table names to typed DataFrames."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/") if path else None
        self.frames = dict(frames or {})
        self._typed: dict[str, DataFrame] = {}

    @classmethod
    def from_path(cls, spark: SparkSession, path: str) -> "TableSource":
        return cls(spark, path=path)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "TableSource":
        return cls(spark, frames=frames)

    def raw(self, name: str) -> DataFrame:
        """The table as stored, without conforming types."""
        if name in self.frames:
            return self.frames[name]
        if self.path is None:
            raise KeyError(f"table {name!r} is not available")
        return self.spark.read.parquet(f"{self.path}/{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """The table with its declared column types (undeclared tables come back as stored).

        A source resolves each table once, so a report that reads a table several times
        lists its files and reads its schema once.
        """
        if name not in self._typed:
            df = self.raw(name)
            schema = SCHEMAS.get(name)
            self._typed[name] = conform(df, schema) if schema is not None else df
        return self._typed[name]

    def with_table(self, name: str, df: DataFrame) -> "TableSource":
        """A source that answers ``name`` with ``df`` and everything else as before."""
        return TableSource(self.spark, self.path, {**self.frames, name: df})

    def __repr__(self) -> str:
        return f"TableSource(path={self.path!r}, frames={sorted(self.frames)})"


def open_source(spark: SparkSession, source: "str | TableSource") -> TableSource:
    if isinstance(source, TableSource):
        return source
    return TableSource.from_path(spark, str(source))
