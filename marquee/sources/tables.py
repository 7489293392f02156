"""Reading catalogue tables with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.schema import SPECS, TableSpec


def table_path(root: str, name: str) -> str:
    """Location of a table stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               table_spec: TableSpec | None = None) -> DataFrame:
    """Scan a stored table with its declared schema (no inference).

    Columns come back in declared order; column pruning and filters still
    reach the Parquet scan because this is a plain ``spark.read``.
    """
    s = table_spec or SPECS[name]
    df = spark.read.schema(s.schema).parquet(table_path(root, name))
    return df.select(*[F.col(c) for c in s.columns])


def source_scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Every row of a named source table, unchanged, with its declared schema."""
    return read_table(spark, root, name)


def stream_path(path: str) -> str:
    """The file source watches folders or globs; a single Parquet file is
    watched through a glob that matches only itself."""
    if path.endswith(".parquet") and not any(ch in path for ch in "*?["):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def source_scan_query(spark: SparkSession, root: str) -> DataFrame:
    """Scan the genre tags table (``film_category``) as declared."""
    return source_scan(spark, root, "film_category")
