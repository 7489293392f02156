"""Staging and mart models of the film catalogue.

Staging models pass the stored tables through unchanged; the mart
``film_ratings`` gives each film its score bucket and its cast as one
comma-separated list.  Each model is a function of DataFrames, so it can be
evaluated directly or published as a named view over catalog tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.scores import rating_category
from marquee.operators.aggregates import count_links, ordered_string_agg
from marquee.schema import ACTORS, FILM_ACTORS, FILM_COLUMNS, FILMS
from marquee.sources.tables import read_table

DEFAULT_TITLE = "Dunkirk"
CAST_SEPARATOR = ", "


# -- staging ---------------------------------------------------------------

def films_view(films: DataFrame) -> DataFrame:
    return films.select(*FILMS.columns)


def actors_view(actors: DataFrame) -> DataFrame:
    return actors.select(*ACTORS.columns)


def film_actors_view(film_actors: DataFrame) -> DataFrame:
    return film_actors.select(*FILM_ACTORS.columns)


# -- building blocks of the mart ---------------------------------------------

def join_film_links(films: DataFrame, film_actors: DataFrame) -> DataFrame:
    """Films to their cast links, one-to-many; a film without links keeps one
    row with a NULL actor_id.  Links to unknown films give no row."""
    return films.select("film_id", "title").join(film_actors.select("film_id", "actor_id"), "film_id", "left")


def join_link_actors(film_actors: DataFrame, actors: DataFrame) -> DataFrame:
    """Every link with its actor's name, NULL when the actor is unknown.

    ``actors`` is unique by actor_id, so the join is many-to-one.  Adaptive
    execution splits the placeholder actor that most films link to.
    """
    return (film_actors.select("film_id", "actor_id")
            .join(actors.select("actor_id", "actor_name"), "actor_id", "left")
            .select("film_id", "actor_id", "actor_name"))


def cast_lists(film_actors: DataFrame, actors: DataFrame, *also: Column) -> DataFrame:
    """Per film_id, the names of linked actors that exist, joined with ', '
    in actor_id order (one row per film that has at least one such name).
    ``also`` holds further aggregates of the same links."""
    named = film_actors.select("film_id", "actor_id").join(actors.select("actor_id", "actor_name"), "actor_id")
    if also:
        # Links then travel as plain rows, which are smaller than half-made aggregates.
        named = named.repartition("film_id")
    return (named.groupBy("film_id")
                 .agg(ordered_string_agg("actor_name", "actor_id", CAST_SEPARATOR).alias("actors"), *also))


def cast_string_agg(films: DataFrame, film_actors: DataFrame, actors: DataFrame) -> DataFrame:
    """One row per film: film_id, title and its cast list (NULL when empty).

    The links are aggregated per film before meeting ``films``, so the final
    join is one-to-one and ``films`` is read once.
    """
    return (films.select("film_id", "title")
                 .join(cast_lists(film_actors, actors), "film_id", "left"))


def with_rating_category(films: DataFrame) -> DataFrame:
    return films.select(*FILM_COLUMNS, rating_category("user_rating").alias("rating_category"))


def join_back_cast(films: DataFrame, film_actors: DataFrame, actors: DataFrame) -> DataFrame:
    """Each film's score bucket with its cast list, one-to-one."""
    rated = films.select("film_id", rating_category("user_rating").alias("rating_category"))
    return rated.join(cast_lists(film_actors, actors), "film_id", "left")


def order_by_key(df: DataFrame, key: str = "film_id") -> DataFrame:
    """Total order on the key, ascending, NULL keys last (a range-partitioned sort)."""
    return df.orderBy(F.col(key).asc_nulls_last())


# -- marts ---------------------------------------------------------------

def film_ratings(films: DataFrame, film_actors: DataFrame, actors: DataFrame, *also: Column) -> DataFrame:
    """The flagship mart: six film columns, rating_category and actors,
    one row per film, sorted by film_id.  Further aggregates of each cast,
    given in ``also``, follow."""
    rated = with_rating_category(films)
    joined = rated.join(cast_lists(film_actors, actors, *also), "film_id", "left")
    return order_by_key(joined)


def film_rating_stats(films: DataFrame, film_actors: DataFrame) -> DataFrame:
    """Per film: the number of its cast links (0 when none; links to unknown
    actors count) and its average score as a double."""
    counts = film_actors.groupBy("film_id").agg(F.count("actor_id").alias("actor_count"))
    return films.select("film_id", "user_rating").join(counts, "film_id", "left").select(
        "film_id", F.coalesce("actor_count", F.lit(0)).cast("bigint").alias("actor_count"),
        F.col("user_rating").cast("double").alias("average_rating"))


def specific_movie(films: DataFrame, title: str = DEFAULT_TITLE) -> DataFrame:
    """Every film whose title equals ``title`` exactly (bound as a literal,
    so quotes in the title are safe); the filter reaches the Parquet scan."""
    return films.where(F.col("title") == F.lit(title)).select(*FILM_COLUMNS)


def films_without_cast(films: DataFrame, film_actors: DataFrame, actors: DataFrame) -> DataFrame:
    """Films with no link to an existing actor, with their number of links."""
    known = actors.select("actor_id", F.lit(True).alias("_known"))
    links = (film_actors.select("film_id", "actor_id").join(known, "actor_id", "left").groupBy("film_id")
             .agg(F.count(F.lit(1)).alias("links"), F.count("_known").alias("_named")))
    return (films.select("film_id", "title").join(links, "film_id", "left")
                 .where(F.coalesce("_named", F.lit(0)) == 0)
                 .select("film_id", "title", F.coalesce("links", F.lit(0)).cast("bigint").alias("links")))


# -- queries over a folder of stored tables -----------------------------------

def _tables(spark: SparkSession, root: str):
    return (read_table(spark, root, "films"), read_table(spark, root, "film_actors"),
            read_table(spark, root, "actors"))


def film_ratings_query(spark: SparkSession, root: str) -> DataFrame:
    return film_ratings(*_tables(spark, root))


def cast_string_agg_query(spark: SparkSession, root: str) -> DataFrame:
    return cast_string_agg(*_tables(spark, root))


def join_back_cast_query(spark: SparkSession, root: str) -> DataFrame:
    return join_back_cast(*_tables(spark, root))


def films_without_cast_query(spark: SparkSession, root: str) -> DataFrame:
    return films_without_cast(*_tables(spark, root))


def join_film_links_query(spark: SparkSession, root: str) -> DataFrame:
    return join_film_links(read_table(spark, root, "films"), read_table(spark, root, "film_actors"))


def join_link_actors_query(spark: SparkSession, root: str) -> DataFrame:
    return join_link_actors(read_table(spark, root, "film_actors"), read_table(spark, root, "actors"))


def film_rating_stats_query(spark: SparkSession, root: str) -> DataFrame:
    return film_rating_stats(read_table(spark, root, "films"), read_table(spark, root, "film_actors"))


def actor_count_query(spark: SparkSession, root: str) -> DataFrame:
    films = read_table(spark, root, "films")
    return count_links(films, read_table(spark, root, "film_actors"), "film_id", "actor_id", "actor_count")


def specific_movie_query(spark: SparkSession, root: str, title: str = "Lanterns Over Halden") -> DataFrame:
    return specific_movie(read_table(spark, root, "films"), title)


def order_by_key_query(spark: SparkSession, root: str) -> DataFrame:
    return order_by_key(read_table(spark, root, "films"))


def films_view_query(spark: SparkSession, root: str) -> DataFrame:
    return films_view(read_table(spark, root, "films"))


def actors_view_query(spark: SparkSession, root: str) -> DataFrame:
    return actors_view(read_table(spark, root, "actors"))


def film_actors_view_query(spark: SparkSession, root: str) -> DataFrame:
    return film_actors_view(read_table(spark, root, "film_actors"))


# Reference SQL (DuckDB dialect) for the mart, over tables named films,
# film_actors and actors; tests compare the Spark plan with it.
FILM_RATINGS_SQL = """
WITH casts AS (
    SELECT fa.film_id,
           string_agg(a.actor_name, ', ' ORDER BY a.actor_id) AS actors
    FROM film_actors fa
    JOIN actors a ON fa.actor_id = a.actor_id
    GROUP BY fa.film_id
)
SELECT f.film_id, f.title, f.release_date, f.price, f.rating, f.user_rating,
       CASE WHEN f.user_rating >= 4.5 THEN 'Excellent'
            WHEN f.user_rating >= 4.0 THEN 'Good'
            WHEN f.user_rating >= 3.0 THEN 'Average'
            ELSE 'Poor' END AS rating_category,
       c.actors
FROM films f
LEFT JOIN casts c ON f.film_id = c.film_id
ORDER BY f.film_id
"""

# Reference SQL (DuckDB dialect) for the other models of this module.
FILMS_VIEW_SQL = "SELECT film_id, title, release_date, price, rating, user_rating FROM films"
ACTORS_VIEW_SQL = "SELECT actor_id, actor_name FROM actors"
FILM_ACTORS_VIEW_SQL = "SELECT film_id, actor_id FROM film_actors"
ORDER_BY_KEY_SQL = FILMS_VIEW_SQL + " ORDER BY film_id NULLS LAST"
SPECIFIC_MOVIE_SQL = FILMS_VIEW_SQL + " WHERE title = 'Lanterns Over Halden'"

JOIN_FILM_LINKS_SQL = """
SELECT f.film_id, f.title, fa.actor_id
FROM films f LEFT JOIN film_actors fa ON f.film_id = fa.film_id
"""

JOIN_LINK_ACTORS_SQL = """
SELECT fa.film_id, fa.actor_id, a.actor_name
FROM film_actors fa LEFT JOIN actors a ON fa.actor_id = a.actor_id
"""

CAST_STRING_AGG_SQL = """
SELECT f.film_id, f.title,
       (SELECT string_agg(a.actor_name, ', ' ORDER BY a.actor_id)
        FROM film_actors fa JOIN actors a ON fa.actor_id = a.actor_id
        WHERE fa.film_id = f.film_id) AS actors
FROM films f
"""

JOIN_BACK_CAST_SQL = """
SELECT film_id, rating_category, actors FROM (""" + FILM_RATINGS_SQL + ")"

ACTOR_COUNT_SQL = """
SELECT f.film_id, count(fa.actor_id) AS actor_count
FROM films f LEFT JOIN film_actors fa ON f.film_id = fa.film_id
GROUP BY f.film_id
"""

FILM_RATING_STATS_SQL = """
SELECT f.film_id, count(fa.actor_id) AS actor_count,
       CAST(any_value(f.user_rating) AS DOUBLE) AS average_rating
FROM films f LEFT JOIN film_actors fa ON f.film_id = fa.film_id
GROUP BY f.film_id
"""

FILMS_WITHOUT_CAST_SQL = """
SELECT f.film_id, f.title,
       (SELECT count(*) FROM film_actors fa WHERE fa.film_id = f.film_id) AS links
FROM films f
WHERE NOT EXISTS (SELECT 1 FROM film_actors fa JOIN actors a ON fa.actor_id = a.actor_id
                  WHERE fa.film_id = f.film_id)
"""
