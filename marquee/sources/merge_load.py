"""Loading what a source gained into a destination that also gives out ids itself.

Both sides number films and actors from the same start, so one id can mean two
different films.  Rows that the destination has stay as they are.  A source row
whose id is taken there is stored under a new id, and its links and tags follow.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.constraints import assign_dense_ids, flag_missing_parent, max_key
from marquee.schema import SOURCE_TABLES
from marquee.sources.destination import Destination
from marquee.sources.replicate import read_sources
from marquee.sources.tables import read_table


def moved_ids(source: DataFrame, dest: Destination, table: str, key: str, label: str) -> DataFrame:
    """``key, new_id`` of every source row whose id the destination has given to another row.

    Rows with the same id and the same ``label`` on both sides are the same.
    New ids start above the highest on either side, in source id order.  They
    are stored in ``moved_<table>`` before any row is, so a repeated load finds them.
    """
    name = f"moved_{table}"
    dest.create(name, source.select(key, F.col(key).alias("new_id")).schema)
    known, stored = dest.table(name), dest.table(table).select(key, F.col(label).alias("stored_label"))
    taken = (source.select(key, label).join(known, key, "left_anti").join(stored, key)
             .where(~F.col(label).eqNullSafe(F.col("stored_label"))).select(key))
    top = max(max_key(source, key), max_key(stored, key), max_key(known, "new_id"))
    dest.insert(assign_dense_ids(taken, key, top, "new_id"), name)
    return dest.table(name)


def _follow(rows: DataFrame, moved: DataFrame, key: str) -> DataFrame:
    """Add ``new_<key>``, the id that the row ``key`` names has in the destination."""
    # Rows without the key skip the join, so they don't gather in one task.
    named = rows.where(F.col(key).isNotNull()).join(moved, key, "left")
    rest = rows.where(F.col(key).isNull()).withColumn("new_id", F.col(key))
    return named.unionByName(rest).withColumn(f"new_{key}", F.coalesce("new_id", key)).drop("new_id")


def _add(rows: DataFrame, dest: Destination, table: str, keys: list[str]) -> None:
    """Append the rows whose key the destination lacks."""
    dest.insert(rows.join(dest.table(table).select(*keys), keys, "left_anti"), table)


def _hold_back(rows: DataFrame, parents: dict[str, DataFrame], dest: Destination, table: str) -> DataFrame:
    """Store rows that name a missing parent in ``held_<table>``; return the others."""
    columns = rows.columns
    for key, parent in parents.items():
        rows = flag_missing_parent(rows, key, parent, key, f"no_{key}")
    missing = reduce(lambda a, b: a | b, [F.col(f"no_{key}") for key in parents])
    dest.load(f"held_{table}", rows.where(missing).select(*columns))
    return rows.where(~missing).select(*columns)


def load_gains(sources: dict[str, DataFrame], dest: Destination) -> None:
    """Append to all five tables what the source has and the destination lacks.

    A link counts as loaded if its film kept its id and the destination has
    the pair as the source names it.  Links and tags that name a film or actor
    missing from the source are stored apart; as each load looks at the whole
    source, they are added once their parent is there.  Tags without a film are
    loaded.  Tags and users are known by their id alone.  Every step
    skips what is stored, so a repeated or resumed load adds nothing twice.
    """
    films, actors = sources["films"], sources["actors"]
    moved = {"film_id": moved_ids(films, dest, "films", "film_id", "title"),
             "actor_id": moved_ids(actors, dest, "actors", "actor_id", "actor_name")}
    for table, key in (("films", "film_id"), ("actors", "actor_id")):
        placed = _follow(sources[table], moved[key], key).drop(key).withColumnRenamed(f"new_{key}", key)
        _add(placed, dest, table, [key])

    pair = ["film_id", "actor_id"]
    links = _hold_back(sources["film_actors"].distinct(), {"film_id": films, "actor_id": actors}, dest, "film_actors")
    links = _follow(_follow(links, moved["film_id"], "film_id"), moved["actor_id"], "actor_id")
    kept = F.col("new_film_id") == F.col("film_id")
    links = (links.where(kept).join(dest.table("film_actors").select(*pair), pair, "left_anti")
             .unionByName(links.where(~kept)))
    _add(links.select(*[F.col(f"new_{k}").alias(k) for k in pair]).distinct(), dest, "film_actors", pair)

    tags = _follow(_hold_back(sources["film_category"], {"film_id": films}, dest, "film_category"), moved["film_id"], "film_id")
    _add(tags.drop("film_id").withColumnRenamed("new_film_id", "film_id"), dest, "film_category", ["category_id"])
    _add(sources["users"], dest, "users", ["id"])


def all_rows(dest: Destination) -> DataFrame:
    """Every row of the five tables in one shape: ``table_name, id, actor_id, values``.

    ``id`` is the first key column and ``actor_id`` the second, null where there
    is none.  ``values`` holds the other columns as text, in declared order.
    """
    parts = []
    for spec in SOURCE_TABLES:
        first, *second = spec.primary_key
        values = [F.col(c).cast("string") for c in spec.columns if c not in spec.primary_key]
        parts.append(dest.table(spec.name).select(
            F.lit(spec.name).alias("table_name"), F.col(first).alias("id"),
            (F.col(second[0]) if second else F.lit(None).cast("bigint")).alias("actor_id"),
            F.array(*values).cast("array<string>").alias("values")))
    return reduce(DataFrame.unionByName, parts)


def incremental_load_all_tables_query(spark: SparkSession, root: str) -> DataFrame:
    """Load the source's gains into a copy of the destination, which has no tags or users yet."""
    dest = Destination.fresh(spark, "gains")
    for spec in SOURCE_TABLES:
        if spec.name in ("films", "actors", "film_actors"):
            dest.load(spec.name, read_table(spark, root, f"dest_{spec.name}"))
        else:
            dest.create(spec.name, spec.schema)
    load_gains(read_sources(spark, root), dest)
    return all_rows(dest)


# Reference SQL (DuckDB dialect) for a first load.
INCREMENTAL_LOAD_ALL_TABLES_SQL = """
WITH film_ids AS (
  SELECT s.film_id, CASE WHEN d.title <> s.title THEN
           (SELECT max(film_id) FROM (SELECT film_id FROM films UNION ALL SELECT film_id FROM dest_films))
           + row_number() OVER (PARTITION BY d.title <> s.title ORDER BY s.film_id) ELSE s.film_id END AS new_id
  FROM films s LEFT JOIN dest_films d USING (film_id)
), actor_ids AS (
  SELECT s.actor_id, CASE WHEN d.actor_name <> s.actor_name THEN
           (SELECT max(actor_id) FROM (SELECT actor_id FROM actors UNION ALL SELECT actor_id FROM dest_actors))
           + row_number() OVER (PARTITION BY d.actor_name <> s.actor_name ORDER BY s.actor_id) ELSE s.actor_id END AS new_id
  FROM actors s LEFT JOIN dest_actors d USING (actor_id)
), all_films AS (
  SELECT * FROM dest_films
  UNION ALL
  SELECT new_id, title, release_date, price, rating, user_rating FROM films JOIN film_ids USING (film_id)
  WHERE new_id NOT IN (SELECT film_id FROM dest_films)
), all_actors AS (
  SELECT * FROM dest_actors
  UNION ALL
  SELECT new_id, actor_name FROM actors JOIN actor_ids USING (actor_id) WHERE new_id NOT IN (SELECT actor_id FROM dest_actors)
), all_links AS (
  SELECT film_id, actor_id FROM dest_film_actors
  UNION ALL
  (SELECT f.new_id, a.new_id
   FROM film_actors l JOIN film_ids f ON f.film_id = l.film_id JOIN actor_ids a ON a.actor_id = l.actor_id
   WHERE f.new_id <> l.film_id
      OR NOT EXISTS (SELECT 1 FROM dest_film_actors d WHERE d.film_id = l.film_id AND d.actor_id = l.actor_id)
   EXCEPT SELECT film_id, actor_id FROM dest_film_actors)
)
SELECT 'films' AS table_name, film_id AS id, NULL AS actor_id,
       [title, release_date::VARCHAR, price::VARCHAR, rating, user_rating::VARCHAR] AS values FROM all_films
UNION ALL SELECT 'actors', actor_id, NULL, [actor_name] FROM all_actors
UNION ALL SELECT 'film_actors', film_id, actor_id, [] FROM all_links
UNION ALL
SELECT 'film_category', category_id, NULL, [new_id::VARCHAR, category_name]
FROM film_category LEFT JOIN film_ids USING (film_id) WHERE film_id IS NULL OR new_id IS NOT NULL
UNION ALL SELECT 'users', id, NULL, [first_name, last_name, email, date_of_birth::VARCHAR] FROM users
"""
