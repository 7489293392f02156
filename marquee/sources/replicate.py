"""Copying a source database into a destination.

The source is any set of DataFrames read with their declared schema (a
folder of Parquet tables, or JDBC reads of an operational database); the
destination is a :class:`~marquee.sources.destination.Destination`.  Loads
fail loudly: a table whose stored count differs from the source stops the
job before the completion marker is written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.coerce import fit_varchar, varchar_overflow
from marquee.schema import FILM_COLUMNS, SOURCE_TABLES, TableSpec
from marquee.session import materialize
from marquee.sources import catalog
from marquee.sources.destination import Destination
from marquee.sources.tables import read_table, table_path

LOADED_MARKER = "full_load_complete"


class LoadError(RuntimeError):
    """A table failed to load or did not verify."""


def read_sources(spark: SparkSession, root: str,
                 specs: tuple[TableSpec, ...] = SOURCE_TABLES) -> dict[str, DataFrame]:
    """The source tables, each read once with its declared schema."""
    return {s.name: read_table(spark, root, s.name, s) for s in specs}


def discover_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Every table of a catalog database, read with the schema the catalog
    holds for it -- the Spark form of reflecting a source database."""
    names = sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)
    return {n: spark.table(f"`{database}`.`{n}`") for n in names}


def _counts(spark: SparkSession, counts: list[tuple[str, DataFrame]]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in counts]
    return reduce(DataFrame.unionByName, parts)


def snapshot_extract(sources: dict[str, DataFrame], staging: Destination) -> DataFrame:
    """Write one staging copy per table, replacing earlier copies, and
    return ``(table_name, row_count)`` of the staged copies.

    Each copy's schema and rows come from the same DataFrame.
    """
    for name, df in sources.items():
        staging.load(name, df)
    return _counts(staging.spark, [(n, staging.table(n)) for n in sources])


def schema_replicate(sources: dict[str, DataFrame], dest: Destination) -> DataFrame:
    """Drop and recreate each source table in ``dest``, empty, with the same
    columns and types; one row per column, with the new table's row count."""
    rows = []
    for name, df in sources.items():
        dest.create(name, df.schema, replace=True)
        stored = dest.table(name)
        for pos, f in enumerate(stored.schema.fields, start=1):
            rows.append((name, pos, f.name, f.dataType.simpleString()))
    spark = dest.spark
    layout = spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")
    counts = _counts(spark, [(n, dest.table(n)) for n in sources])
    return layout.join(counts, "table_name").select("table_name", "position", "column_name",
                                                    "data_type", "row_count")


def full_refresh_load(snapshot: DataFrame, dest: Destination, table: str) -> DataFrame:
    """Replace the destination table's contents with the snapshot
    (destructive: rows only in the destination are gone).  A load that fails
    leaves the old rows."""
    if not dest.exists(table):
        dest.create(table, snapshot.schema)
    dest.insert(snapshot, table, overwrite=True)
    return dest.table(table)


def load_once(source: DataFrame, dest: Destination, table: str,
              marker: str | None = None) -> bool:
    """Write ``table`` only if it has not been loaded before; returns
    whether it loaded.  Rows ingested since the first load survive."""
    marker = marker or f"loaded:{table}"
    if dest.has_marker(marker):
        return False
    full_refresh_load(source, dest, table)
    dest.write_marker(marker)
    return True


def replicate_all_tables(sources: dict[str, DataFrame], dest: Destination,
                         marker: str = LOADED_MARKER) -> DataFrame:
    """Replace every destination table with its source, verify the stored
    counts against the source, and write the completion marker last.

    Parents are loaded before children.  An earlier load's marker is
    withdrawn first, so any failure raises :class:`LoadError` and leaves none.
    """
    dest.withdraw_marker(marker)
    expected = {}
    try:
        for name, df in sources.items():
            # Rows are counted on their way, so each source is read once.
            seen = Observation()
            full_refresh_load(df.observe(seen, F.count(F.lit(1)).alias("rows")), dest, name)
            expected[name] = seen.get["rows"]
        stored = {r["table_name"]: r["row_count"]
                  for r in _counts(dest.spark, [(n, dest.table(n)) for n in sources]).collect()}
    except Exception as exc:
        raise LoadError(f"load failed: {exc}") from exc
    bad = {n: (stored.get(n), c) for n, c in expected.items() if stored.get(n) != c}
    if bad:
        raise LoadError(f"stored counts differ from the source: {bad}")
    dest.write_marker(marker)
    return dest.spark.createDataFrame([(n, stored[n]) for n in sources],
                                      "table_name string, row_count bigint")


def replicate_once(sources: dict[str, DataFrame], dest: Destination,
                   marker: str = LOADED_MARKER) -> DataFrame:
    """Full copy unless a completed load is marked; ``loaded`` says which.

    A run stopped before its marker counts as no load, so the next run
    copies everything again and ends in the same state.
    """
    if dest.has_marker(marker):
        counts = _counts(dest.spark, [(n, dest.table(n)) for n in sources])
        return counts.select("table_name", "row_count", F.lit(False).alias("loaded"))
    loaded = replicate_all_tables(sources, dest, marker)
    return loaded.select("table_name", "row_count", F.lit(True).alias("loaded"))


def row_differs(left: str, right: str, columns: list[str]):
    return reduce(lambda a, b: a | b, [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns], F.lit(False))


def incremental_load(source: DataFrame, dest: Destination, table: str, key: str | tuple[str, ...],
                     report: str | None = None) -> DataFrame:
    """Append source rows whose key the destination lacks; keep destination
    rows on a key collision and store the colliding keys in ``report``.
    ``key`` is one column or several.

    Returns the destination after the load with each row's ``status``:
    ``appended``, ``collision`` (same key, different values) or ``kept``.
    """
    report = report or f"{table}_collisions"
    keys = [key] if isinstance(key, str) else list(key)
    columns = [c for c in source.columns if c not in keys]
    before = dest.table(table).select(*keys, *columns)
    matched = source.alias("s").join(before.alias("d"), keys)
    collisions = matched.where(row_differs("s", "d", columns)).select(*keys)
    new_rows = source.join(before.select(*keys), keys, "left_anti")
    # Store the report before appending: it compares against the old contents.
    dest.load(report, collisions)
    appended_keys = materialize(new_rows.select(*keys), "appended-keys")
    dest.insert(new_rows, table)
    after = dest.table(table)
    status = (F.when(F.col("_appended").isNotNull(), F.lit("appended"))
               .when(F.col("_collision").isNotNull(), F.lit("collision"))
               .otherwise(F.lit("kept")))
    return (after.join(appended_keys.withColumn("_appended", F.lit(True)), keys, "left")
                 .join(dest.table(report).withColumn("_collision", F.lit(True)), keys, "left")
                 .select(*keys, *columns, status.alias("status")))


def create_and_load(rows: DataFrame, dest: Destination, table_spec: TableSpec,
                    quarantine: str | None = None) -> DataFrame:
    """Create a table from a declared spec and load ``rows`` by column name.

    Strings longer than their declared length once trailing spaces are
    ignored put the row in ``quarantine``; an excess of spaces is cut.
    Returns the stored table read back.
    """
    quarantine = quarantine or f"{table_spec.name}_rejected"
    limits = table_spec.max_lengths
    over = None
    for c, n in limits.items():
        cond = F.coalesce(varchar_overflow(c, n), F.lit(False))
        over = cond if over is None else (over | cond)
    typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in table_spec.schema.fields])
    flagged = typed.withColumn("_reject", over if over is not None else F.lit(False))
    fitted = flagged.where(~F.col("_reject")).select(
        *[(fit_varchar(c, limits[c]) if c in limits else F.col(c)).alias(c) for c in table_spec.columns])
    dest.create(table_spec.name, table_spec.schema, replace=True)
    dest.create(quarantine, table_spec.schema, replace=True)
    dest.insert(flagged.where(F.col("_reject")).drop("_reject"), quarantine)
    dest.insert(fitted, table_spec.name)
    return dest.table(table_spec.name)


# -- queries over a folder of stored tables -----------------------------------

def snapshot_extract_query(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_extract(read_sources(spark, root), Destination.fresh(spark, "staging"))


def schema_replicate_query(spark: SparkSession, root: str) -> DataFrame:
    dest = Destination.fresh(spark, "schema")
    # The source database: the folder's five tables, registered read-only
    # and then discovered through the catalog.
    source_db = f"{dest.database}_source"
    catalog.create_database(spark, source_db, f"{dest.location}/_source_db")
    for s in SOURCE_TABLES:
        catalog.register_external(spark, source_db, s.name, s.schema, table_path(root, s.name))
    sources = discover_tables(spark, source_db)
    # The destination already holds an older copy of films to be replaced.
    dest.load("films", read_table(spark, root, "dest_films"))
    return schema_replicate(sources, dest)


def full_refresh_load_query(spark: SparkSession, root: str) -> DataFrame:
    dest = Destination.fresh(spark, "refresh")
    dest.load("films", read_table(spark, root, "dest_films"))
    return full_refresh_load(read_table(spark, root, "films"), dest, "films").select(*FILM_COLUMNS)


def load_once_query(spark: SparkSession, root: str) -> DataFrame:
    dest = Destination.fresh(spark, "load-once")
    # The destination films table exists and is marked loaded.
    dest.load("films", read_table(spark, root, "dest_films"))
    dest.write_marker("loaded:films")
    load_once(read_table(spark, root, "films"), dest, "films")
    return dest.table("films").select(*FILM_COLUMNS)


def replicate_all_tables_query(spark: SparkSession, root: str) -> DataFrame:
    dest = Destination.fresh(spark, "replica")
    dest.load("films", read_table(spark, root, "dest_films"))
    return replicate_all_tables(read_sources(spark, root), dest)


def replicate_once_query(spark: SparkSession, root: str) -> DataFrame:
    dest = Destination.fresh(spark, "replica-once")
    dest.load("films", read_table(spark, root, "dest_films"))
    return replicate_once(read_sources(spark, root), dest)


def incremental_load_query(spark: SparkSession, root: str) -> DataFrame:
    dest = Destination.fresh(spark, "incremental")
    dest.load("films", read_table(spark, root, "dest_films"))
    return incremental_load(read_table(spark, root, "films"), dest, "films", "film_id")


def table_create_load_query(spark: SparkSession, root: str) -> DataFrame:
    from marquee.schema import USERS
    dest = Destination.fresh(spark, "create-load")
    return create_and_load(read_table(spark, root, "users"), dest, USERS)


# Reference SQL (DuckDB dialect) for the queries of this module, with the
# source tables and dest_films registered under their own names.
_COUNTS_SQL = """
SELECT 'films' AS table_name, count(*) AS row_count FROM films
UNION ALL SELECT 'actors', count(*) FROM actors
UNION ALL SELECT 'film_actors', count(*) FROM film_actors
UNION ALL SELECT 'film_category', count(*) FROM film_category
UNION ALL SELECT 'users', count(*) FROM users
"""
SNAPSHOT_EXTRACT_SQL = _COUNTS_SQL
REPLICATE_ALL_TABLES_SQL = _COUNTS_SQL
REPLICATE_ONCE_SQL = f"SELECT table_name, row_count, true AS loaded FROM ({_COUNTS_SQL})"
FULL_REFRESH_LOAD_SQL = "SELECT film_id, title, release_date, price, rating, user_rating FROM films"
LOAD_ONCE_SQL = "SELECT film_id, title, release_date, price, rating, user_rating FROM dest_films"

INCREMENTAL_LOAD_SQL = """
SELECT d.film_id, d.title, d.release_date, d.price, d.rating, d.user_rating,
       CASE WHEN s.film_id IS NOT NULL AND (s.title IS DISTINCT FROM d.title
                 OR s.release_date IS DISTINCT FROM d.release_date OR s.price IS DISTINCT FROM d.price
                 OR s.rating IS DISTINCT FROM d.rating OR s.user_rating IS DISTINCT FROM d.user_rating)
            THEN 'collision' ELSE 'kept' END AS status
FROM dest_films d LEFT JOIN films s ON s.film_id = d.film_id
UNION ALL
SELECT s.film_id, s.title, s.release_date, s.price, s.rating, s.user_rating, 'appended'
FROM films s WHERE NOT EXISTS (SELECT 1 FROM dest_films d WHERE d.film_id = s.film_id)
"""

TABLE_CREATE_LOAD_SQL = """
SELECT id, left(first_name, 50) AS first_name, left(last_name, 50) AS last_name,
       left(email, 100) AS email, date_of_birth
FROM users
WHERE coalesce(length(rtrim(first_name, ' ')) <= 50, true)
  AND coalesce(length(rtrim(last_name, ' ')) <= 50, true)
  AND coalesce(length(rtrim(email, ' ')) <= 100, true)
"""
