"""Catalogue analytics over the stored tables.

All of these are single-pass aggregations with map-side combining, so a
genre, certificate or actor holding a large share of rows costs no more
than any other group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.coerce import strip_white_space
from marquee.functions.scores import BUCKET_ORDER, rating_category, status_mapping
from marquee.operators.aggregates import average_by, exact_mean, sum_metrics
from marquee.operators.setops import union_shards
from marquee.plans.models import cast_string_agg
from marquee.schema import DAILY_STATS, FILM_COLUMNS, SPECS
from marquee.sources.destination import Destination
from marquee.sources.replicate import incremental_load
from marquee.sources.tables import read_table


def rating_category_query(spark: SparkSession, root: str) -> DataFrame:
    films = read_table(spark, root, "films")
    return films.select("film_id", "user_rating", rating_category("user_rating").alias("rating_category"))


def rating_category_distribution(films: DataFrame) -> DataFrame:
    """Films per score bucket, all four buckets present, with their share."""
    spark = films.sparkSession
    counts = (films.select(rating_category("user_rating").alias("rating_category"))
                   .groupBy("rating_category").agg(F.count(F.lit(1)).alias("films")))
    buckets = spark.createDataFrame([(b, i) for i, b in enumerate(BUCKET_ORDER)],
                                    "rating_category string, _pos int")
    # The bucket list has four rows by construction, so broadcasting it is safe.
    joined = (F.broadcast(buckets).join(counts, "rating_category", "left")
              .select("rating_category", "_pos",
                      F.coalesce("films", F.lit(0)).cast("bigint").alias("films")))
    # Four rows only: a window over the whole bucket list is tiny.
    total = F.sum("films").over(Window.partitionBy(F.lit(0)))
    return (joined.select("rating_category", "films",
                          F.when(total > 0, F.col("films") / total).alias("share"), "_pos")
                  .orderBy("_pos").drop("_pos"))


def rating_category_distribution_query(spark: SparkSession, root: str) -> DataFrame:
    return rating_category_distribution(read_table(spark, root, "films"))


def average_rating_query(spark: SparkSession, root: str) -> DataFrame:
    """Mean audience score per age certificate, as stored."""
    return average_by(read_table(spark, root, "films"), ["rating"]).select(
        "rating", "films", "rated", "average_rating")


def sum_metrics_query(spark: SparkSession, root: str) -> DataFrame:
    return sum_metrics(read_table(spark, root, "daily_stats"), ["sales", "orders", "customers"])


def monthly_shards(daily: DataFrame, year: int, months: list[int]) -> list[DataFrame]:
    """One shard per month; each filter is a date range the scan can prune by."""
    shards = []
    for m in months:
        start = F.make_date(F.lit(year), F.lit(m), F.lit(1))
        shards.append(daily.where((F.col("date") >= start) &
                                  (F.col("date") < F.add_months(start, 1))))
    return shards


def union_shards_query(spark: SparkSession, root: str) -> DataFrame:
    daily = read_table(spark, root, "daily_stats")
    return union_shards(monthly_shards(daily, 2025, [1, 2, 3, 4, 5, 6])).select(*DAILY_STATS.columns)


def status_mapping_query(spark: SparkSession, root: str) -> DataFrame:
    orders = read_table(spark, root, "orders")
    return orders.select("o_orderkey", "o_orderstatus",
                         status_mapping("o_orderstatus").alias("status_label"))


def select_columns(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Project ``(column, alias)`` pairs in order."""
    return df.select(*[F.col(c).alias(a) for c, a in columns])


def select_columns_query(spark: SparkSession, root: str) -> DataFrame:
    users = read_table(spark, root, "users")
    return select_columns(users, [("id", "id"), ("first_name", "given_name"),
                                  ("last_name", "family_name"), ("email", "email")])


def ratings_by_genre(film_category: DataFrame, films: DataFrame) -> DataFrame:
    """Per genre tag as stored: distinct tagged films that exist, how many
    are rated, their mean score and how many score at least 4.5."""
    tagged = (film_category.where(F.col("film_id").isNotNull())
                           .select("category_name", "film_id").distinct())
    scored = tagged.join(films.select("film_id", "user_rating"), "film_id", "inner")
    return scored.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("films"),
        F.count("user_rating").alias("rated"),
        exact_mean("user_rating").alias("average_rating"),
        F.count_if(F.col("user_rating") >= F.lit(4.5).cast("decimal(2,1)")).alias("excellent"),
    )


def ratings_by_genre_query(spark: SparkSession, root: str) -> DataFrame:
    return ratings_by_genre(read_table(spark, root, "film_category"), read_table(spark, root, "films"))


def actor_filmography(actors: DataFrame, film_actors: DataFrame, films: DataFrame) -> DataFrame:
    """Per actor: distinct existing films, their mean score and release span.

    Links are first reduced to distinct (actor, film) pairs -- a shuffle on
    the pair, which spreads even the placeholder actor's links -- and the
    per-actor aggregate then combines map-side.
    """
    pairs = film_actors.select("actor_id", "film_id").where(
        F.col("actor_id").isNotNull() & F.col("film_id").isNotNull()).distinct()
    linked = pairs.join(films.select("film_id", "user_rating", "release_date"), "film_id")
    per_actor = linked.groupBy("actor_id").agg(
        F.count(F.lit(1)).alias("films"),
        exact_mean("user_rating").alias("average_rating"),
        F.min("release_date").alias("first_release"),
        F.max("release_date").alias("last_release"),
    )
    return (actors.select("actor_id", "actor_name")
                  .join(per_actor, "actor_id", "left")
                  .select("actor_id", "actor_name",
                          F.coalesce("films", F.lit(0)).cast("bigint").alias("films"),
                          "average_rating", "first_release", "last_release"))


def actor_filmography_query(spark: SparkSession, root: str) -> DataFrame:
    return actor_filmography(read_table(spark, root, "actors"), read_table(spark, root, "film_actors"),
                             read_table(spark, root, "films"))


def release_year_summary(films: DataFrame) -> DataFrame:
    return (films.groupBy(F.year("release_date").alias("year"))
                 .agg(F.count(F.lit(1)).alias("films"),
                      exact_mean("price").alias("avg_price"),
                      exact_mean("user_rating").alias("avg_score")))


def release_year_summary_query(spark: SparkSession, root: str) -> DataFrame:
    return release_year_summary(read_table(spark, root, "films"))


def approx_distinct_titles(films: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL titles (about 1% error)."""
    return films.agg(F.approx_count_distinct("title", relative_sd).cast("double").alias("distinct_titles"))


def approx_distinct_titles_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_titles(read_table(spark, root, "films"))


def approx_rating_quantiles(films: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile score per certificate.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    merges summaries map-side; with accuracy 10000 the rank error is at
    most n/10000, and the returned values are scores that occur.
    """
    rated = films.where(F.col("user_rating").isNotNull())
    return rated.groupBy("rating").agg(
        F.count(F.lit(1)).alias("rated"),
        F.percentile_approx("user_rating", 0.5, accuracy).cast(T.DecimalType(2, 1)).alias("p50"),
        F.percentile_approx("user_rating", 0.9, accuracy).cast(T.DecimalType(2, 1)).alias("p90"),
    )


def approx_rating_quantiles_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_rating_quantiles(read_table(spark, root, "films"))


def with_missing(stored: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """``stored`` after an incremental load: source rows whose key it lacks are appended."""
    return stored.unionByName(source.join(stored.select(*keys), keys, "left_anti").select(*stored.columns))


def cast_drift(source: tuple[DataFrame, DataFrame, DataFrame],
               stored: tuple[DataFrame, DataFrame, DataFrame]) -> DataFrame:
    """Source films whose cast list differs in the destination after a load.

    Both sides are ``(films, film_actors, actors)``.  An incremental load keeps
    what is stored, so renamed actors and dropped links go unnoticed; this
    shows where.  A list without any name is NULL.
    """
    keys = (["film_id"], ["film_id", "actor_id"], ["actor_id"])
    loaded = [with_missing(old, new, key) for old, new, key in zip(stored, source, keys)]
    there = cast_string_agg(*loaded).select("film_id", F.col("actors").alias("destination_actors"))
    here = cast_string_agg(*source).select("film_id", F.col("actors").alias("source_actors"))
    return (here.join(there, "film_id")
                .where(~F.col("source_actors").eqNullSafe(F.col("destination_actors")))
                .select("film_id", "source_actors", "destination_actors"))


def cast_drift_query(spark: SparkSession, root: str) -> DataFrame:
    """Load what the destination lacks into its three tables, then compare the cast lists."""
    dest, names = Destination.fresh(spark, "cast-drift"), ("films", "film_actors", "actors")
    source = tuple(read_table(spark, root, name) for name in names)
    for name, rows in zip(names, source):
        dest.load(name, read_table(spark, root, f"dest_{name}"))
        incremental_load(rows, dest, name, SPECS[name].primary_key)
    return cast_drift(source, tuple(dest.table(name) for name in names))


def genre_tag_audit(film_category: DataFrame, films: DataFrame) -> DataFrame:
    """Per normalized genre (trimmed, lower-cased): tags, tags without a film,
    dangling film references, repeated (film, genre) tags and spellings."""
    tags = film_category.select(
        "category_id", "film_id", "category_name",
        F.lower(strip_white_space("category_name")).alias("genre"))
    known = films.select("film_id").distinct().withColumn("_known", F.lit(True))
    # Tags without a film skip the join, where they would all meet in one task.
    flagged = (tags.where("film_id is not null").join(known, "film_id", "left")
               .unionByName(tags.where("film_id is null").withColumn("_known", F.lit(None).cast("boolean"))))
    per_pair = (flagged.where(F.col("film_id").isNotNull())
                       .groupBy("genre", "film_id").agg(F.count(F.lit(1)).alias("_n")))
    repeated = per_pair.groupBy("genre").agg(F.sum(F.col("_n") - 1).alias("repeated"))
    base = flagged.groupBy("genre").agg(
        F.count(F.lit(1)).alias("tags"),
        F.count_if(F.col("film_id").isNull()).alias("null_film"),
        F.count_if(F.col("film_id").isNotNull() & F.col("_known").isNull()).alias("dangling"),
        F.count_distinct("category_name").alias("variants"),
    )
    return (base.join(repeated, "genre", "left")
                .select("genre", "tags", "null_film", "dangling",
                        F.coalesce("repeated", F.lit(0)).cast("bigint").alias("repeated"),
                        "variants"))


def genre_tag_audit_query(spark: SparkSession, root: str) -> DataFrame:
    return genre_tag_audit(read_table(spark, root, "film_category"), read_table(spark, root, "films"))


def duplicate_submissions(requests: DataFrame) -> DataFrame:
    """Bodies sent under at least two distinct request ids.

    Redeliveries of one request_id are collapsed first, then bodies are
    grouped with a partial aggregate, so a body resent many times is
    combined map-side.
    """
    once = requests.select("request_id", "payload").dropDuplicates(["request_id"])
    return (once.groupBy("payload")
                .agg(F.count(F.lit(1)).alias("requests"),
                     F.min("request_id").alias("first_request_id"),
                     F.max("request_id").alias("last_request_id"))
                .where(F.col("requests") >= 2))


def duplicate_submissions_query(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_submissions(read_table(spark, root, "film_requests"))


def replication_diff(source: DataFrame, destination: DataFrame, key: str,
                     columns: list[str]) -> DataFrame:
    """Every key where source and destination disagree: only in one side, or
    present in both with differing values (NULL equals NULL)."""
    s = source.select(F.col(key), *[F.col(c).alias(f"s_{c}") for c in columns], F.lit(True).alias("_s"))
    d = destination.select(F.col(key), *[F.col(c).alias(f"d_{c}") for c in columns], F.lit(True).alias("_d"))
    both = s.join(d, key, "full_outer")
    differing = F.filter(
        F.array(*[F.when(~F.col(f"s_{c}").eqNullSafe(F.col(f"d_{c}")), F.lit(c)) for c in columns]),
        lambda x: x.isNotNull())
    kind = (F.when(F.col("_d").isNull(), F.lit("only_source"))
             .when(F.col("_s").isNull(), F.lit("only_destination"))
             .when(F.size(differing) > 0, F.lit("changed")))
    return (both.select(key, kind.alias("kind"), differing.alias("_diff"))
                .where(F.col("kind").isNotNull())
                .select(key, "kind", F.when(F.col("kind") == "changed", F.col("_diff")).alias("changed_columns")))


def replication_diff_query(spark: SparkSession, root: str) -> DataFrame:
    return replication_diff(read_table(spark, root, "films"), read_table(spark, root, "dest_films"),
                            "film_id", FILM_COLUMNS[1:])


def actor_name_variants(actors: DataFrame) -> DataFrame:
    """Actor names that collide once trimmed and lower-cased: per normalized
    name shared by several actor rows, how many rows, how many spellings
    as stored, and the smallest and largest actor_id."""
    normalized = actors.where(F.col("actor_name").isNotNull()).select(
        "actor_id", "actor_name", F.lower(strip_white_space("actor_name")).alias("normalized_name"))
    return (normalized.groupBy("normalized_name")
                      .agg(F.count(F.lit(1)).alias("actors"),
                           F.count_distinct("actor_name").alias("spellings"),
                           F.min("actor_id").alias("first_actor_id"),
                           F.max("actor_id").alias("last_actor_id"))
                      .where(F.col("actors") > 1))


def actor_name_variants_query(spark: SparkSession, root: str) -> DataFrame:
    return actor_name_variants(read_table(spark, root, "actors"))


def certificate_audit(films: DataFrame) -> DataFrame:
    """Age certificates as stored versus their trimmed, upper-cased form: per
    normalized certificate (NULL for a missing one), the films, the
    spellings seen, and how many films carry a spelling other than the
    normalized one."""
    normalized = films.select("rating", F.upper(strip_white_space("rating")).alias("certificate"))
    return normalized.groupBy("certificate").agg(
        F.count(F.lit(1)).alias("films"),
        F.count_distinct("rating").alias("spellings"),
        F.count_if(F.col("rating") != F.col("certificate")).alias("misspelled"))


def certificate_audit_query(spark: SparkSession, root: str) -> DataFrame:
    return certificate_audit(read_table(spark, root, "films"))


# Reference SQL (DuckDB dialect) for the queries of this module, over the
# tables registered under their own names.
RATING_CATEGORY_SQL = """
SELECT film_id, user_rating,
       CASE WHEN user_rating >= 4.5 THEN 'Excellent' WHEN user_rating >= 4.0 THEN 'Good'
            WHEN user_rating >= 3.0 THEN 'Average' ELSE 'Poor' END AS rating_category
FROM films
"""

RATING_CATEGORY_DISTRIBUTION_SQL = """
WITH b(rating_category, pos) AS (VALUES ('Excellent', 0), ('Good', 1), ('Average', 2), ('Poor', 3)),
c AS (SELECT CASE WHEN user_rating >= 4.5 THEN 'Excellent' WHEN user_rating >= 4.0 THEN 'Good'
                  WHEN user_rating >= 3.0 THEN 'Average' ELSE 'Poor' END AS rating_category
      FROM films)
SELECT b.rating_category, count(c.rating_category) AS films,
       count(c.rating_category) / (SELECT count(*) FROM films) AS share
FROM b LEFT JOIN c ON b.rating_category = c.rating_category
GROUP BY b.rating_category, b.pos ORDER BY b.pos
"""

AVERAGE_RATING_SQL = """
SELECT rating, count(*) AS films, count(user_rating) AS rated,
       avg(CAST(user_rating AS DOUBLE)) AS average_rating
FROM films GROUP BY rating
"""

SUM_METRICS_SQL = """
SELECT date, sum(sales) AS total_sales, CAST(sum(orders) AS BIGINT) AS total_orders,
       CAST(sum(customers) AS BIGINT) AS total_customers
FROM daily_stats GROUP BY date
"""

UNION_SHARDS_SQL = """
SELECT date, channel, sales, orders, customers FROM daily_stats
WHERE date >= DATE '2025-01-01' AND date < DATE '2025-07-01'
"""

STATUS_MAPPING_SQL = """
SELECT o_orderkey, o_orderstatus,
       CASE o_orderstatus WHEN 'A' THEN 'Active' WHEN 'I' THEN 'Inactive' WHEN 'P' THEN 'Pending' END
           AS status_label
FROM orders
"""

SELECT_COLUMNS_SQL = """
SELECT id, first_name AS given_name, last_name AS family_name, email FROM users
"""

SOURCE_SCAN_SQL = "SELECT category_id, film_id, category_name FROM film_category"

RATINGS_BY_GENRE_SQL = """
WITH t AS (SELECT DISTINCT fc.category_name, fc.film_id FROM film_category fc
           WHERE fc.film_id IS NOT NULL)
SELECT t.category_name, count(*) AS films, count(f.user_rating) AS rated,
       avg(CAST(f.user_rating AS DOUBLE)) AS average_rating,
       count(*) FILTER (WHERE f.user_rating >= 4.5) AS excellent
FROM t JOIN films f ON t.film_id = f.film_id
GROUP BY t.category_name
"""

ACTOR_FILMOGRAPHY_SQL = """
WITH p AS (SELECT DISTINCT fa.actor_id, fa.film_id FROM film_actors fa),
l AS (SELECT p.actor_id, f.user_rating, f.release_date FROM p JOIN films f ON p.film_id = f.film_id)
SELECT a.actor_id, a.actor_name, count(l.actor_id) AS films,
       avg(CAST(l.user_rating AS DOUBLE)) AS average_rating,
       min(l.release_date) AS first_release, max(l.release_date) AS last_release
FROM actors a LEFT JOIN l ON a.actor_id = l.actor_id
GROUP BY a.actor_id, a.actor_name
"""

RELEASE_YEAR_SUMMARY_SQL = """
SELECT CAST(year(release_date) AS INTEGER) AS year, count(*) AS films,
       avg(CAST(price AS DOUBLE)) AS avg_price, avg(CAST(user_rating AS DOUBLE)) AS avg_score
FROM films GROUP BY 1
"""

GENRE_TAG_AUDIT_SQL = """
WITH t AS (SELECT fc.*, lower(regexp_replace(category_name, '^\\s+|\\s+$', '', 'g')) AS genre,
                  fc.film_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM films f WHERE f.film_id = fc.film_id)
                      AS dangling
           FROM film_category fc),
r AS (SELECT genre, sum(n - 1) AS repeated
      FROM (SELECT genre, film_id, count(*) AS n FROM t WHERE film_id IS NOT NULL GROUP BY 1, 2)
      GROUP BY genre)
SELECT t.genre, count(*) AS tags, count(*) FILTER (WHERE t.film_id IS NULL) AS null_film,
       count(*) FILTER (WHERE t.dangling) AS dangling,
       CAST(coalesce(any_value(r.repeated), 0) AS BIGINT) AS repeated,
       count(DISTINCT t.category_name) AS variants
FROM t LEFT JOIN r ON t.genre = r.genre
GROUP BY t.genre
"""

DUPLICATE_SUBMISSIONS_SQL = """
SELECT payload, count(DISTINCT request_id) AS requests, min(request_id) AS first_request_id,
       max(request_id) AS last_request_id
FROM film_requests GROUP BY payload HAVING count(DISTINCT request_id) >= 2
"""

REPLICATION_DIFF_SQL = """
SELECT coalesce(s.film_id, d.film_id) AS film_id,
       CASE WHEN d.film_id IS NULL THEN 'only_source'
            WHEN s.film_id IS NULL THEN 'only_destination' ELSE 'changed' END AS kind,
       CASE WHEN s.film_id IS NOT NULL AND d.film_id IS NOT NULL THEN
           list_filter([CASE WHEN s.title IS DISTINCT FROM d.title THEN 'title' END,
                        CASE WHEN s.release_date IS DISTINCT FROM d.release_date THEN 'release_date' END,
                        CASE WHEN s.price IS DISTINCT FROM d.price THEN 'price' END,
                        CASE WHEN s.rating IS DISTINCT FROM d.rating THEN 'rating' END,
                        CASE WHEN s.user_rating IS DISTINCT FROM d.user_rating THEN 'user_rating' END],
                       lambda x: x IS NOT NULL) END AS changed_columns
FROM films s FULL JOIN dest_films d ON s.film_id = d.film_id
WHERE s.film_id IS NULL OR d.film_id IS NULL
   OR s.title IS DISTINCT FROM d.title OR s.release_date IS DISTINCT FROM d.release_date
   OR s.price IS DISTINCT FROM d.price OR s.rating IS DISTINCT FROM d.rating
   OR s.user_rating IS DISTINCT FROM d.user_rating
"""

ACTOR_NAME_VARIANTS_SQL = """
SELECT lower(regexp_replace(actor_name, '^\\s+|\\s+$', '', 'g')) AS normalized_name, count(*) AS actors,
       count(DISTINCT actor_name) AS spellings, min(actor_id) AS first_actor_id,
       max(actor_id) AS last_actor_id
FROM actors WHERE actor_name IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
"""

CERTIFICATE_AUDIT_SQL = """
SELECT upper(regexp_replace(rating, '^\\s+|\\s+$', '', 'g')) AS certificate, count(*) AS films,
       count(DISTINCT rating) AS spellings,
       count(*) FILTER (WHERE rating <> upper(regexp_replace(rating, '^\\s+|\\s+$', '', 'g'))) AS misspelled
FROM films GROUP BY 1
"""
