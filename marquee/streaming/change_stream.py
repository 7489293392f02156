"""Following a source's change log as a stream, one whole transaction at a time.

The log has a row for every change and one for every commit, in any order and
sometimes twice.  All rows are stored as they arrive, so changes wait there
for their commit across batches and restarts.  What a key ends up as depends
only on the stored rows: the committed change with the highest ``change_id``
wins.  So a batch may be replayed, split or joined with others at will.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.schema import FILM_COLUMNS, SOURCE_CHANGES, SOURCE_TABLES, SPECS
from marquee.session import materialize, release
from marquee.sources.destination import Destination
from marquee.sources.tables import read_table, stream_path, table_path
from marquee.streaming.mart import note_changes, read_mart, refresh_is_due, refresh_mart

log = logging.getLogger(__name__)

LOG = "source_change_log"
CHANGED_FILMS = "changed_films"
KEYS = ["table_name", "key", "second_key"]
_LOG_SCHEMA = T.StructType([*SOURCE_CHANGES.schema.fields, T.StructField("key", T.LongType()),
                            T.StructField("second_key", T.LongType()), T.StructField("load_id", T.StringType())])
_FILMS_SCHEMA = T.StructType([T.StructField("film_id", T.LongType()), T.StructField("load_id", T.StringType())])


def _with_keys(changes: DataFrame) -> DataFrame:
    """The primary key a change names, in ``key`` and ``second_key`` (0 where the key is one column)."""
    keys = [F.lit(None).cast("bigint"), F.lit(0).cast("bigint")]
    for spec in SOURCE_TABLES:
        for place, column in enumerate(spec.primary_key):
            value = F.get_json_object("row", f"$.{column}").try_cast("bigint")
            keys[place] = F.when(F.col("table_name") == spec.name, value).otherwise(keys[place])
    return changes.withColumns({"key": keys[0], "second_key": keys[1]})


def latest_changes(stored: DataFrame, load_id: str) -> DataFrame:
    """The change that now holds for each key that the load's transactions touch.

    Only columns of keys and transactions are read of the whole log; bodies
    are read for the keys in question.
    """
    commits = stored.where("op = 'commit'").select("txn_id").distinct()
    changes = (stored.where("op in ('upsert', 'delete') and table_name is not null and row is not null "
                            "and key is not null and second_key is not null").join(commits, "txn_id", "left_semi"))
    arrived = stored.where(F.col("load_id") == load_id).select("txn_id").distinct()
    touched = changes.join(arrived, "txn_id", "left_semi").select(*KEYS).distinct()
    return (changes.join(touched, KEYS, "left_semi").groupBy(*KEYS)
            .agg(F.max_by(F.struct("op", "row"), "change_id").alias("last")).select(*KEYS, "last.op", "last.row"))


def _apply(latest: DataFrame, dest: Destination, table: str) -> None:
    """Store the latest changes of one table; rows under other keys stay as they are."""
    spec = SPECS[table]
    own = latest.where(F.col("table_name") == table)
    columns = ("key", "second_key")[:len(spec.primary_key)]
    named = own.select(*[F.col(c).alias(k) for c, k in zip(columns, spec.primary_key)])
    new = own.where("op = 'upsert'").select(F.from_json("row", spec.schema).alias("new")).select("new.*")
    kept = dest.table(table).join(named, list(spec.primary_key), "left_anti")
    dest.insert(kept.unionByName(new), table, overwrite=True)


def create_log(dest: Destination) -> None:
    """Make the tables in which a destination keeps the changes it has received."""
    dest.create(LOG, _LOG_SCHEMA, partition_by=("load_id",))
    dest.create(CHANGED_FILMS, _FILMS_SCHEMA, partition_by=("load_id",))


def apply_batch(batch: DataFrame, dest: Destination, load_id: str) -> None:
    """Store a batch of log rows and apply the transactions it completes.

    Each table with changes is replaced once per batch, in one step.  The
    films whose mart rows may differ afterwards are stored under the load.
    """
    note_changes(dest, CHANGED_FILMS, load_id)
    dest.insert(_with_keys(batch).withColumn("load_id", F.lit(load_id)), LOG, overwrite=True)
    latest = materialize(latest_changes(dest.table(LOG), load_id), "latest-changes")
    for table in [r[0] for r in latest.select("table_name").distinct().collect()]:
        if table in SPECS:
            _apply(latest, dest, table)
    actors = latest.where("table_name = 'actors'").select(F.col("key").alias("actor_id"))
    films = (latest.where("table_name in ('films', 'film_actors')").select(F.col("key").alias("film_id"))
             .unionByName(dest.table("film_actors").join(actors, "actor_id", "left_semi").select("film_id")).distinct())
    dest.insert(films.withColumn("load_id", F.lit(load_id)), CHANGED_FILMS, overwrite=True)
    release(latest)


def stream_replicate_changes(spark: SparkSession, log_path: str, dest: Destination, checkpoint: str,
                             max_files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame:
    """Follow a change log into the five tables of ``dest`` and refresh the mart after each batch.

    Changes take effect once their transaction's commit has arrived.  Deletes
    of absent keys, redelivered rows and changes without a table or row do
    nothing.  A failed refresh is logged and caught up by the next.  With
    ``available_now`` the job drains the log and returns the mart; otherwise
    it runs on a one-minute trigger until stopped.
    """
    create_log(dest)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        apply_batch(batch, dest, f"{query_id}-{batch_id}")
        try:
            refresh_mart(dest)
        except Exception:
            log.exception("mart refresh after batch %s failed; the next refresh catches up", batch_id)

    if refresh_is_due(dest):
        refresh_mart(dest)
    reader = spark.readStream.schema(SOURCE_CHANGES.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = reader.parquet(stream_path(log_path)).writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
    query.awaitTermination()
    if refresh_is_due(dest):
        refresh_mart(dest)
    return read_mart(dest)


def stream_replicate_changes_query(spark: SparkSession, root: str) -> DataFrame:
    dest = Destination.fresh(spark, "changes")
    for spec in SOURCE_TABLES:
        dest.load(spec.name, read_table(spark, root, spec.name))
    mart = stream_replicate_changes(spark, table_path(root, "source_changes"), dest, f"{dest.location}/_checkpoints/changes")
    return mart.select(*FILM_COLUMNS, "rating_category", "actors")
