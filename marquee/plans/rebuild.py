"""Rebuilding a lost destination, and merging films it holds more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.plans.ingest import Ingestor, ingest_all
from marquee.plans.publish import publish_models
from marquee.schema import FILM_COLUMNS
from marquee.session import materialize
from marquee.sources.destination import Destination
from marquee.sources.replicate import LOADED_MARKER, read_sources, replicate_all_tables
from marquee.sources.tables import read_table

MERGED = "merged_films"
_MERGED_SCHEMA = T.StructType([T.StructField("film_id", T.LongType()), T.StructField("kept_id", T.LongType())])


def rebuild_destination(sources: dict[str, DataFrame], logs: dict[str, DataFrame], dest: Destination) -> DataFrame:
    """Copy the source tables, replay the request logs on top and publish the models.

    ``logs`` holds the request log of each route, parents first.  ``dest`` must
    be new: what an earlier destination judged or stored would change the
    outcome.  The completion marker comes last, so a rebuild that stopped
    midway is told by its absence, and is repeated in another new destination.
    Returns the published film_ratings view.
    """
    if dest.exists("films"):
        raise ValueError("a destination is rebuilt in a new place, and this one holds tables")
    replicate_all_tables(sources, dest, marker="sources_copied")
    ingestor = Ingestor(dest)
    for route, log in logs.items():
        ingestor.run(route, log, "rebuild")
    views = publish_models(dest.spark, dest.database)
    dest.write_marker(LOADED_MARKER)
    return dest.spark.table(views["film_ratings"])


def merge_duplicate_films(dest: Destination) -> DataFrame:
    """Merge films with equal title and release date into the one with the smallest id.

    Cast links and genre tags move to the film that stays.  The merged ids and
    where they went are added to the ``merged_films`` table first, and the
    copies leave ``films`` last, so a run that stopped midway is finished by
    the next.  Films without a title or date are never merged.  Returns the
    films left with ``copies``, the number of films each was, and ``actor_ids``.
    """
    films = dest.table("films")
    groups = (films.where("title is not null and release_date is not null").groupBy("title", "release_date")
              .agg(F.min("film_id").alias("kept_id"), F.count("*").alias("copies")).where("copies > 1"))
    moves = materialize(films.join(groups, ["title", "release_date"]).select("film_id", "kept_id"), "film-merges")
    gone = moves.where("film_id != kept_id")
    dest.create(MERGED, _MERGED_SCHEMA)
    dest.insert(dest.table(MERGED).unionByName(gone).distinct(), MERGED, overwrite=True)
    for table in ("film_actors", "film_category"):
        rows = dest.table(table)
        moved = (rows.join(gone, "film_id", "left").withColumn("film_id", F.coalesce("kept_id", "film_id"))
                 .select(*rows.columns))
        dest.insert(moved.distinct() if table == "film_actors" else moved, table, overwrite=True)
    dest.insert(films.join(gone, "film_id", "left_anti"), "films", overwrite=True)
    copies = moves.groupBy(F.col("kept_id").alias("film_id")).agg(F.count("*").alias("copies"))
    casts = dest.table("film_actors").groupBy("film_id").agg(F.sort_array(F.collect_set("actor_id")).alias("actor_ids"))
    return (dest.table("films").join(copies, "film_id", "left").join(casts, "film_id", "left")
            .select(*FILM_COLUMNS, F.coalesce("copies", F.lit(1)).cast("bigint").alias("copies"),
                    F.coalesce("actor_ids", F.array().cast("array<bigint>")).alias("actor_ids")))


def rebuild_destination_query(spark: SparkSession, root: str) -> DataFrame:
    logs = {route: read_table(spark, root, table) for route, table in (
        ("films", "film_requests"), ("actors", "actor_requests"), ("film_actors", "link_requests"))}
    return rebuild_destination(read_sources(spark, root), logs, Destination.fresh(spark, "rebuild"))


def merge_duplicate_films_query(spark: SparkSession, root: str) -> DataFrame:
    """Merge the films that stand after the three request logs were ingested."""
    dest = ingest_all(spark, root).dest
    dest.load("film_category", read_table(spark, root, "film_category"))
    return merge_duplicate_films(dest)
