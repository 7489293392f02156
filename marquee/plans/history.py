"""The versions each film has had, from the films table and the source's change log.

Full loads overwrite old prices and certificates; the log still has them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.schema import FILM_COLUMNS, FILMS
from marquee.session import materialize
from marquee.sources.tables import read_table

VALUES = FILM_COLUMNS[1:]
BLOCK = 1_000_000
_BEFORE_THE_LOG = -(1 << 63)


def committed_film_states(changes: DataFrame) -> DataFrame:
    """``film_id, change_id, state``: what each committed transaction left of each film.

    ``state`` is a struct of the film's values, or null where it was deleted.
    Changes without a row or a film id are ignored.
    """
    commits = changes.where("op = 'commit'").select("txn_id").distinct()
    logged = (changes.where("op in ('upsert', 'delete') and table_name = 'films' and row is not null")
              .join(commits, "txn_id", "left_semi")
              .withColumn("new", F.from_json("row", FILMS.schema)).where("new.film_id is not null"))
    state = F.when(F.col("op") == "upsert", F.struct(*[F.col(f"new.{c}").alias(c) for c in VALUES]))
    return (logged.groupBy(F.col("new.film_id").alias("film_id"), "txn_id")
            .agg(F.max_by(F.struct("change_id", state.alias("state")), "change_id").alias("last"))
            .select("film_id", "last.change_id", "last.state"))


def film_history(films: DataFrame, changes: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per version of a film, with the change that began it and the one that ended it.

    ``films`` holds the films as they were when the log began: their
    ``valid_from`` is null, as is ``valid_to`` of versions that still hold.  A
    change that leaves all values as they were begins no version.

    A film's changes are put in order within blocks of ``block`` change ids,
    which are then linked through one row each.  So a film with a large share
    of all changes is spread over many tasks.
    """
    first = films.select("film_id", F.lit(None).cast("bigint").alias("change_id"), F.struct(*VALUES).alias("state"))
    states = first.unionByName(committed_film_states(changes)).withColumns({
        "at": F.coalesce("change_id", F.lit(_BEFORE_THE_LOG)),
        "block": F.coalesce(F.floor(F.col("change_id") / block), F.lit(_BEFORE_THE_LOG))})
    states = materialize(states, "film-states")
    group = ["film_id", "block"]
    inside, across = Window.partitionBy(*group).orderBy("at"), Window.partitionBy("film_id").orderBy("block")

    ends = states.groupBy(*group).agg(F.max_by("state", "at").alias("end"))
    before = ends.select(*group, F.lag("end").over(across).alias("before_block"))
    previous = F.when(F.row_number().over(inside) == 1, F.col("before_block")).otherwise(F.lag("state").over(inside))
    turns = (states.join(before, group).withColumn("previous", previous)
             .where(~F.col("state").eqNullSafe(F.col("previous"))).select(*group, "change_id", "at", "state"))

    blocks = turns.groupBy(*group).agg(F.min("at").alias("start"), F.count("state").alias("begun"))
    around = blocks.select(*group, F.lead("start").over(across).alias("after_block"), F.coalesce(
        F.sum("begun").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    versions = turns.join(around, group).select(
        "film_id", (F.col("earlier") + F.count("state").over(inside)).alias("version"), "state",
        F.col("change_id").alias("valid_from"),
        F.coalesce(F.lead("change_id").over(inside), "after_block").alias("valid_to"))
    return versions.where("state is not null").select("film_id", "version", "state.*", "valid_from", "valid_to")


def film_history_query(spark: SparkSession, root: str) -> DataFrame:
    return film_history(read_table(spark, root, "films"), read_table(spark, root, "source_changes"))


# Reference SQL (DuckDB dialect) over films and source_changes.
FILM_HISTORY_SQL = """
WITH logged AS (
  SELECT DISTINCT change_id, txn_id, op, CAST(row->>'film_id' AS BIGINT) AS film_id, row->>'title' AS title,
         CAST(row->>'release_date' AS DATE) AS release_date, CAST(row->>'price' AS DECIMAL(5,2)) AS price,
         row->>'rating' AS rating, CAST(row->>'user_rating' AS DECIMAL(2,1)) AS user_rating
  FROM source_changes
  WHERE table_name = 'films' AND row IS NOT NULL AND op IN ('upsert', 'delete')
    AND txn_id IN (SELECT txn_id FROM source_changes WHERE op = 'commit')
), states AS (
  SELECT film_id, NULL AS change_id, {'t': title, 'd': release_date, 'p': price, 'r': rating, 'u': user_rating} AS state
  FROM films
  UNION ALL
  SELECT film_id, change_id, CASE WHEN op = 'upsert' THEN
         {'t': title, 'd': release_date, 'p': price, 'r': rating, 'u': user_rating} END
  FROM logged QUALIFY row_number() OVER (PARTITION BY film_id, txn_id ORDER BY change_id DESC) = 1
), compared AS (
  SELECT *, lag(state) OVER (PARTITION BY film_id ORDER BY change_id NULLS FIRST) AS previous FROM states
), turns AS (
  SELECT *, lead(change_id) OVER (PARTITION BY film_id ORDER BY change_id NULLS FIRST) AS valid_to,
         count(state) OVER (PARTITION BY film_id ORDER BY change_id NULLS FIRST) AS version
  FROM compared WHERE state IS DISTINCT FROM previous
)
SELECT film_id, version, state.t AS title, state.d AS release_date, state.p AS price, state.r AS rating,
       state.u AS user_rating, change_id AS valid_from, valid_to
FROM turns WHERE state IS NOT NULL
"""
