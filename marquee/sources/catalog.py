"""Catalog tables and databases that views can be published over.

Stored tables are registered in the session catalog so that models read
them through the catalog: an append made with ``insertInto`` refreshes
every view and DataFrame reading the table, which a plain
``spark.read.parquet(path)`` listing would not see.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def qualified(database: str, table: str) -> str:
    return f"`{_check(database)}`.`{_check(table)}`"


def create_database(spark: SparkSession, database: str, location: str) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{_check(database)}` LOCATION '{location}'")
    return database


def ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_external(spark: SparkSession, database: str, table: str,
                      schema: T.StructType, location: str) -> str:
    """Register an existing Parquet location as a catalog table (read as is)."""
    name = qualified(database, table)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl(schema)}) USING parquet "
              f"LOCATION '{location}'")
    return name


def ensure_folder(spark: SparkSession, location: str) -> None:
    """Create the table folder up front, so the new table lists it cleanly."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)


def create_table(spark: SparkSession, database: str, table: str, schema: T.StructType,
                 location: str, partition_by: tuple[str, ...] = (),
                 replace: bool = False) -> str:
    """Create an empty Parquet table with a declared schema."""
    name = qualified(database, table)
    ensure_folder(spark, location)
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    parts = (f" OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({', '.join(partition_by)})"
             if partition_by else "")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl(schema)}) USING parquet{parts} "
              f"LOCATION '{location}'")
    return name


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{database}.{table}")


def insert(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Insert into a catalog table, matching columns by name first.

    ``insertInto`` is positional, so the frame is reordered to the table's
    columns.  An overwrite of a partitioned table replaces only the partitions
    present in the frame: that is a property of the table, so writers of
    different partitions can run at once.
    """
    columns = df.sparkSession.table(table).columns
    df.select(*[f"`{c}`" for c in columns]).write.insertInto(table, overwrite=overwrite)
