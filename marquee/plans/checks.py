"""The catalogue's declared data-quality checks and their report.

Twenty-six checks are declared on the destination tables and the models
built on them: not-null on every film column and on the keys of actors and
links, uniqueness of the primary keys, the two foreign keys of links, and
row-count equality of each staging view with its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import quality as Q
from marquee.plans import models
from marquee.schema import FILM_COLUMNS
from marquee.sources.tables import read_table


def check_suite(films: DataFrame, actors: DataFrame, film_actors: DataFrame,
                films_view: DataFrame, actors_view: DataFrame, film_actors_view: DataFrame,
                film_ratings: DataFrame, film_rating_stats: DataFrame) -> DataFrame:
    """All declared checks as one report of 26 rows."""
    parts = [
        Q.count_not_null(films, "films", FILM_COLUMNS),
        Q.count_not_null(actors, "actors", ["actor_id", "actor_name"]),
        Q.count_not_null(film_actors, "film_actors", ["film_id", "actor_id"]),
        Q.count_not_null(film_ratings, "film_ratings", FILM_COLUMNS),
        Q.count_not_null(film_rating_stats, "film_rating_stats", ["actor_count", "average_rating"]),
        Q.count_unique(films, "films", "film_id"),
        Q.count_unique(actors, "actors", "actor_id"),
        Q.count_unique(film_ratings, "film_ratings", "film_id"),
        Q.count_relationship(film_actors, "film_actors", "film_id", films, "film_id"),
        Q.count_relationship(film_actors, "film_actors", "actor_id", actors, "actor_id"),
        Q.count_equal_rowcount(films_view, films, "films_view"),
        Q.count_equal_rowcount(actors_view, actors, "actors_view"),
        Q.count_equal_rowcount(film_actors_view, film_actors, "film_actors_view"),
    ]
    return Q.union_reports(parts)


def check_suite_over(films: DataFrame, film_actors: DataFrame, actors: DataFrame) -> DataFrame:
    """The suite with the models evaluated over the given tables."""
    return check_suite(films, actors, film_actors,
                       models.films_view(films), models.actors_view(actors),
                       models.film_actors_view(film_actors),
                       models.film_ratings(films, film_actors, actors),
                       models.film_rating_stats(films, film_actors))


def check_not_null_query(spark: SparkSession, root: str) -> DataFrame:
    return Q.find_not_null(read_table(spark, root, "films"), "film_id", FILM_COLUMNS)


def check_unique_query(spark: SparkSession, root: str) -> DataFrame:
    return Q.find_unique(read_table(spark, root, "actors"), "actor_name")


def check_relationships_query(spark: SparkSession, root: str) -> DataFrame:
    links = read_table(spark, root, "film_actors")
    return Q.find_relationships(
        links, [("film_id", read_table(spark, root, "films"), "film_id"),
                ("actor_id", read_table(spark, root, "actors"), "actor_id")],
        ["film_id", "actor_id"])


def check_equal_rowcount_query(spark: SparkSession, root: str) -> DataFrame:
    return Q.equal_rowcount(read_table(spark, root, "films"), read_table(spark, root, "dest_films"))


# Reference SQL (DuckDB dialect) for the finders.
CHECK_NOT_NULL_SQL = """
SELECT film_id, column_name FROM (
    SELECT film_id, 'film_id' AS column_name FROM films WHERE film_id IS NULL
    UNION ALL SELECT film_id, 'title' FROM films WHERE title IS NULL
    UNION ALL SELECT film_id, 'release_date' FROM films WHERE release_date IS NULL
    UNION ALL SELECT film_id, 'price' FROM films WHERE price IS NULL
    UNION ALL SELECT film_id, 'rating' FROM films WHERE rating IS NULL
    UNION ALL SELECT film_id, 'user_rating' FROM films WHERE user_rating IS NULL)
"""

CHECK_UNIQUE_SQL = """
SELECT actor_name AS value, count(*) AS occurrences FROM actors
WHERE actor_name IS NOT NULL GROUP BY actor_name HAVING count(*) > 1
"""

CHECK_RELATIONSHIPS_SQL = """
SELECT film_id, actor_id, 'film_id' AS column_name FROM film_actors fa
WHERE film_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM films f WHERE f.film_id = fa.film_id)
UNION ALL
SELECT film_id, actor_id, 'actor_id' FROM film_actors fa
WHERE actor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM actors a WHERE a.actor_id = fa.actor_id)
"""

CHECK_EQUAL_ROWCOUNT_SQL = """
SELECT l.n AS left_rows, r.n AS right_rows, abs(l.n - r.n) AS difference, l.n = r.n AS passed
FROM (SELECT count(*) AS n FROM films) l, (SELECT count(*) AS n FROM dest_films) r
"""
