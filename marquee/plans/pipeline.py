"""Publishing models, auditing them, and the scheduled end-to-end run.

The scheduled run is: load the source into the destination once (guarded
by the completion marker), publish the staging and mart views over the
destination tables, then evaluate the data-quality suite and store its
report.  A failed load stops the run before anything is published; failed
checks are reported and undo nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans import checks, models
from marquee.plans.publish import model_counts, publish_models
from marquee.sources import replicate
from marquee.sources.destination import Destination
from marquee.sources.tables import read_table

REPORT_TABLE = "quality_report"
CATALOGUE = ("films", "actors", "film_actors")


def build_models(dest: Destination, title: str = models.DEFAULT_TITLE) -> DataFrame:
    """Publish the five models over ``dest`` and count their rows now."""
    views = publish_models(dest.spark, dest.database, title)
    return model_counts(dest.spark, views)


def run_check_suite(dest: Destination, views: dict[str, str]) -> DataFrame:
    """Evaluate the declared checks over the destination tables and the
    published views, store the report in ``dest`` and return it."""
    spark = dest.spark
    films, actors, film_actors = dest.table("films"), dest.table("actors"), dest.table("film_actors")
    report = checks.check_suite(
        films, actors, film_actors,
        spark.table(views["films_view"]), spark.table(views["actors_view"]),
        spark.table(views["film_actors_view"]), spark.table(views["film_ratings"]),
        models.film_rating_stats(films, film_actors))
    dest.create(REPORT_TABLE, report.schema, replace=True)
    dest.insert(report, REPORT_TABLE)
    return dest.table(REPORT_TABLE)


def scheduled_load_and_build(sources: dict[str, DataFrame], dest: Destination,
                             title: str = models.DEFAULT_TITLE) -> DataFrame:
    """Load once, publish the models, run the checks; returns model counts."""
    replicate.replicate_once(sources, dest).collect()  # raises LoadError before publishing
    views = publish_models(dest.spark, dest.database, title)
    run_check_suite(dest, views)
    return model_counts(dest.spark, views)


def view_materialize(dest: Destination, probe_title: str = "Probe Film") -> DataFrame:
    """Publish film_ratings, append one film to the base table, and read
    the view again without republishing: the new film is in the result."""
    views = publish_models(dest.spark, dest.database)
    films = dest.table("films")
    next_id = (films.agg(F.coalesce(F.max("film_id"), F.lit(0)) + 1).first()[0])
    probe = dest.spark.createDataFrame(
        [(next_id, probe_title, None, None, None, None)], films.schema)
    dest.insert(probe, "films")
    return dest.spark.table(views["film_ratings"])


def table_probe(spark: SparkSession, locations: dict[str, str]) -> DataFrame:
    """For each named table: is it readable, and does it hold a row?

    Each probe reads at most one row, so its cost does not grow with the
    table; a missing or unreadable table reports ``readable = false``.
    """
    rows = []
    for name, path in locations.items():
        try:
            has_rows = len(spark.read.parquet(path).limit(1).take(1)) > 0
            rows.append((name, True, has_rows))
        except Exception:
            rows.append((name, False, False))
    return spark.createDataFrame(rows, "table_name string, readable boolean, has_rows boolean")


# -- queries over a folder of stored tables -----------------------------------

def _copy_catalogue(spark: SparkSession, root: str, label: str) -> Destination:
    dest = Destination.fresh(spark, label)
    for name in CATALOGUE:
        dest.load(name, read_table(spark, root, name))
    return dest


def build_models_query(spark: SparkSession, root: str) -> DataFrame:
    return build_models(_copy_catalogue(spark, root, "models"))


def view_materialize_query(spark: SparkSession, root: str) -> DataFrame:
    return view_materialize(_copy_catalogue(spark, root, "view"))


def check_suite_query(spark: SparkSession, root: str) -> DataFrame:
    dest = _copy_catalogue(spark, root, "checks")
    views = publish_models(spark, dest.database)
    return run_check_suite(dest, views)


def scheduled_load_and_build_query(spark: SparkSession, root: str) -> DataFrame:
    dest = Destination.fresh(spark, "scheduled")
    return scheduled_load_and_build(replicate.read_sources(spark, root), dest)


def table_probe_query(spark: SparkSession, root: str) -> DataFrame:
    from marquee.sources.tables import table_path
    return table_probe(spark, {n: table_path(root, n) for n in CATALOGUE})


# Reference SQL (DuckDB dialect), with the source tables registered under
# their own names.
BUILD_MODELS_SQL = """
SELECT 'films_view' AS model_name, count(*) AS row_count FROM films
UNION ALL SELECT 'actors_view', count(*) FROM actors
UNION ALL SELECT 'film_actors_view', count(*) FROM film_actors
UNION ALL SELECT 'film_ratings', count(*) FROM films
UNION ALL SELECT 'specific_movie', count(*) FROM films WHERE title = 'Dunkirk'
"""
SCHEDULED_LOAD_AND_BUILD_SQL = BUILD_MODELS_SQL

VIEW_MATERIALIZE_SQL = models.FILM_RATINGS_SQL.replace(
    "FROM films f\n", "FROM (SELECT * FROM films UNION ALL\n"
    "      SELECT max(film_id) + 1, 'Probe Film', NULL, NULL, NULL, NULL FROM films) f\n")

TABLE_PROBE_SQL = """
SELECT 'films' AS table_name, true AS readable, (SELECT count(*) > 0 FROM films) AS has_rows
UNION ALL SELECT 'actors', true, (SELECT count(*) > 0 FROM actors)
UNION ALL SELECT 'film_actors', true, (SELECT count(*) > 0 FROM film_actors)
"""

CHECK_SUITE_SQL = """
WITH fr AS (SELECT film_id, title, release_date, price, rating, user_rating FROM films),
stats AS (SELECT f.film_id, count(fa.film_id) AS actor_count,
                 CAST(any_value(f.user_rating) AS DOUBLE) AS average_rating
          FROM films f LEFT JOIN film_actors fa ON f.film_id = fa.film_id GROUP BY f.film_id),
nn AS (
    SELECT 'films' AS relation, c AS column_name, n AS failures FROM (
        SELECT count(*) FILTER (WHERE film_id IS NULL) AS film_id, count(*) FILTER (WHERE title IS NULL) AS title,
               count(*) FILTER (WHERE release_date IS NULL) AS release_date, count(*) FILTER (WHERE price IS NULL) AS price,
               count(*) FILTER (WHERE rating IS NULL) AS rating, count(*) FILTER (WHERE user_rating IS NULL) AS user_rating
        FROM films) UNPIVOT (n FOR c IN (film_id, title, release_date, price, rating, user_rating))
    UNION ALL
    SELECT 'film_ratings', c, n FROM (
        SELECT count(*) FILTER (WHERE film_id IS NULL) AS film_id, count(*) FILTER (WHERE title IS NULL) AS title,
               count(*) FILTER (WHERE release_date IS NULL) AS release_date, count(*) FILTER (WHERE price IS NULL) AS price,
               count(*) FILTER (WHERE rating IS NULL) AS rating, count(*) FILTER (WHERE user_rating IS NULL) AS user_rating
        FROM fr) UNPIVOT (n FOR c IN (film_id, title, release_date, price, rating, user_rating))
    UNION ALL SELECT 'actors', 'actor_id', count(*) FILTER (WHERE actor_id IS NULL) FROM actors
    UNION ALL SELECT 'actors', 'actor_name', count(*) FILTER (WHERE actor_name IS NULL) FROM actors
    UNION ALL SELECT 'film_actors', 'film_id', count(*) FILTER (WHERE film_id IS NULL) FROM film_actors
    UNION ALL SELECT 'film_actors', 'actor_id', count(*) FILTER (WHERE actor_id IS NULL) FROM film_actors
    UNION ALL SELECT 'film_rating_stats', 'actor_count', count(*) FILTER (WHERE actor_count IS NULL) FROM stats
    UNION ALL SELECT 'film_rating_stats', 'average_rating', count(*) FILTER (WHERE average_rating IS NULL) FROM stats
),
un AS (
    SELECT 'films' AS relation, 'film_id' AS column_name,
           (SELECT count(*) FROM (SELECT film_id FROM films WHERE film_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'actors', 'actor_id',
           (SELECT count(*) FROM (SELECT actor_id FROM actors WHERE actor_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'film_ratings', 'film_id',
           (SELECT count(*) FROM (SELECT film_id FROM fr WHERE film_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
),
rel AS (
    SELECT 'film_actors' AS relation, 'film_id' AS column_name,
           (SELECT count(*) FROM film_actors fa WHERE fa.film_id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM films f WHERE f.film_id = fa.film_id)) AS failures
    UNION ALL SELECT 'film_actors', 'actor_id',
           (SELECT count(*) FROM film_actors fa WHERE fa.actor_id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM actors a WHERE a.actor_id = fa.actor_id))
)
SELECT relation, column_name, 'not_null' AS check_name, failures, failures = 0 AS passed FROM nn
UNION ALL SELECT relation, column_name, 'unique', failures, failures = 0 FROM un
UNION ALL SELECT relation, column_name, 'relationships', failures, failures = 0 FROM rel
UNION ALL SELECT 'films_view', NULL, 'equal_rowcount', 0, true
UNION ALL SELECT 'actors_view', NULL, 'equal_rowcount', 0, true
UNION ALL SELECT 'film_actors_view', NULL, 'equal_rowcount', 0, true
"""
