"""Publishing models as named views over catalog tables.

A view is a plan over catalog tables, not a snapshot: rows appended to a
base table with ``insertInto`` show up the next time the view is read,
without publishing again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.scores import LOWEST_BUCKET, RATING_BUCKETS
from marquee.plans import models
from marquee.schema import FILM_COLUMNS, SPECS
from marquee.sources import catalog
from marquee.sources.tables import table_path

MODEL_NAMES = ("films_view", "actors_view", "film_actors_view", "film_ratings", "specific_movie")


def attach_folder(spark: SparkSession, root: str, database: str, location: str,
                  names: tuple[str, ...]) -> str:
    """Register the folder's ``<name>.parquet`` tables, read-only, in ``database``."""
    catalog.create_database(spark, database, location)
    for name in names:
        catalog.register_external(spark, database, name, SPECS[name].schema, table_path(root, name))
    return database


def _film_ratings_sql(films: str, film_actors: str, actors: str) -> str:
    """SQL of :func:`marquee.plans.models.film_ratings` over stored tables."""
    buckets = " ".join(f"WHEN f.user_rating >= {bound} THEN '{label}'" for label, bound in RATING_BUCKETS)
    columns = ", ".join(f"f.{c}" for c in FILM_COLUMNS)
    return f"""
        SELECT {columns}, CASE {buckets} ELSE '{LOWEST_BUCKET}' END AS rating_category, c.actors
        FROM {films} f LEFT JOIN (
            SELECT l.film_id, listagg(a.actor_name, '{models.CAST_SEPARATOR}') WITHIN GROUP (ORDER BY a.actor_id) AS actors
            FROM {film_actors} l JOIN {actors} a ON l.actor_id = a.actor_id
            GROUP BY l.film_id) c ON f.film_id = c.film_id
        ORDER BY f.film_id NULLS LAST"""


def publish_models(spark: SparkSession, database: str, title: str = models.DEFAULT_TITLE,
                   prefix: str = "") -> dict[str, str]:
    """Publish the staging and mart models as views of ``database``, over its
    films, actors and film_actors; returns model name -> view name.

    The views belong to the database, so destinations never share one, and a
    catalog that outlives the session keeps them.
    """
    films, film_actors, actors = (catalog.qualified(database, t) for t in ("films", "film_actors", "actors"))
    columns = ", ".join(FILM_COLUMNS)
    quoted = title.replace("\\", "\\\\").replace("'", "\\'")
    bodies = {
        "films_view": f"SELECT {columns} FROM {films}",
        "actors_view": f"SELECT {', '.join(SPECS['actors'].columns)} FROM {actors}",
        "film_actors_view": f"SELECT {', '.join(SPECS['film_actors'].columns)} FROM {film_actors}",
        "film_ratings": _film_ratings_sql(films, film_actors, actors),
        "specific_movie": f"SELECT {columns} FROM {films} WHERE title = '{quoted}'",
    }
    names = {}
    for model, body in bodies.items():
        names[model] = catalog.qualified(database, f"{prefix}{model}")
        spark.sql(f"CREATE OR REPLACE VIEW {names[model]} AS {body}")
    return names


def model_counts(spark: SparkSession, views: dict[str, str]) -> DataFrame:
    """``(model_name, row_count)`` for each published view, read now."""
    parts = [spark.table(v).agg(F.count(F.lit(1)).alias("row_count"))
                           .select(F.lit(m).alias("model_name"), "row_count")
             for m, v in views.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_over_folder(spark: SparkSession, root: str, title: str = models.DEFAULT_TITLE) -> dict[str, str]:
    """Register a folder's catalogue tables (read as they are, never written)
    and publish the models over them as named views."""
    import hashlib

    from marquee.session import checkpoint_root
    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    database = f"mq_source_{digest}"
    location = f"{checkpoint_root(spark)}/marquee/{database}"
    attach_folder(spark, root, database, location, ("films", "actors", "film_actors"))
    return publish_models(spark, database, title)


def film_ratings_view_query(spark: SparkSession, root: str) -> DataFrame:
    """The flagship mart read through its published view, sorted by film_id."""
    views = publish_over_folder(spark, root)
    return spark.table(views["film_ratings"])
