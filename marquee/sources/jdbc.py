"""Reading an operational database over JDBC, and writing back to one.

Reads are split into ``num_partitions`` range scans on a numeric key, so a
large table is pulled by many tasks in parallel; the key's bounds come from
one ``min``/``max`` query run by the database.  Rows are cast to the
declared schema on the way in.

``consistent_snapshot`` reads several tables as of one instant while the
source keeps changing: the Spark driver opens a REPEATABLE READ transaction on a
PostgreSQL source, exports its snapshot, and every partition's session
adopts that snapshot before it reads (``sessionInitStatement``).  The
exporting transaction stays open until every table has been staged.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.schema import TableSpec
from marquee.sources.destination import Destination


def _reader(spark: SparkSession, url: str, properties: dict | None):
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader


def key_bounds(spark: SparkSession, url: str, table: str, column: str,
               properties: dict | None = None) -> tuple[int | None, int | None]:
    """``(min, max)`` of a numeric column, computed by the database."""
    row = (_reader(spark, url, properties)
           .option("query", f"SELECT min({column}) AS lo, max({column}) AS hi FROM {table}")
           .load().first())
    return (row["lo"], row["hi"]) if row else (None, None)


def read_table(spark: SparkSession, url: str, table_spec: TableSpec, num_partitions: int = 8,
               partition_column: str | None = None, properties: dict | None = None,
               session_init: str | None = None, table: str | None = None) -> DataFrame:
    """Read one table in parallel range scans and cast it to the declared schema."""
    name = table or table_spec.name
    column = partition_column or (table_spec.primary_key[0] if table_spec.primary_key else None)
    reader = _reader(spark, url, properties).option("dbtable", name).option("fetchsize", "10000")
    if session_init:
        reader = reader.option("sessionInitStatement", session_init)
    if column and num_partitions > 1:
        lo, hi = key_bounds(spark, url, name, column, properties)
        if lo is not None:
            reader = (reader.option("partitionColumn", column).option("lowerBound", str(lo))
                            .option("upperBound", str(int(hi) + 1)).option("numPartitions", str(num_partitions)))
    df = reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in table_spec.schema.fields])


def write_table(df: DataFrame, url: str, table: str, mode: str = "append",
                properties: dict | None = None, batch_size: int = 10000) -> None:
    """Write rows to a database table in batches, one connection per task.
    Load parents before children when the target enforces foreign keys."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()


@contextmanager
def exported_snapshot(spark: SparkSession, url: str, user: str | None = None, password: str | None = None):
    """Hold a PostgreSQL transaction open and yield its exported snapshot id."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    if user:
        props.setProperty("user", user)
    if password:
        props.setProperty("password", password)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.execute("SET TRANSACTION ISOLATION LEVEL REPEATABLE READ")
        rs = stmt.executeQuery("SELECT pg_export_snapshot()")
        rs.next()
        yield rs.getString(1)
    finally:
        conn.rollback()
        conn.close()


def consistent_snapshot(spark: SparkSession, url: str, specs: tuple[TableSpec, ...], staging: Destination,
                        properties: dict | None = None, num_partitions: int = 8) -> DataFrame:
    """Stage every table as of one point in time; returns staged row counts."""
    props = dict(properties or {})
    with exported_snapshot(spark, url, props.get("user"), props.get("password")) as snapshot:
        init = ("SET TRANSACTION ISOLATION LEVEL REPEATABLE READ; "
                f"SET TRANSACTION SNAPSHOT '{snapshot}'")
        for s in specs:
            df = read_table(spark, url, s, num_partitions, properties=props, session_init=init)
            staging.load(s.name, df)
    parts = [staging.table(s.name).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(s.name).alias("table_name"), "row_count") for s in specs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
