"""Streaming ingest: request logs read as streams, judged per micro-batch.

Each micro-batch is one ingest load named after the streaming query and the
batch, so the steps of :class:`~marquee.plans.ingest.Ingestor` make the sink
exactly-once: a batch replayed after a failure rewrites the same ingest-log
partition and appends only keys the target still lacks, and a request_id
judged in an earlier batch is skipped when it is redelivered.  The stream's
own checkpoint records which files were read, so a stopped job resumes
where it left off.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.plans import models
from marquee.plans.ingest import ROUTES, Ingestor, ingest_log_name
from marquee.schema import FILM_COLUMNS, REQUEST_SCHEMA
from marquee.sources.destination import Destination
from marquee.sources.tables import read_table, stream_path, table_path
from marquee.streaming.mart import note_changes, read_mart, refresh_is_due, refresh_mart

log = logging.getLogger(__name__)


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A request log (a Parquet file, folder or glob) as a stream, declared schema."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))


def run_stream(stream: DataFrame, ingestor: Ingestor, route: str, name: str, checkpoint: str,
               after_batch: Callable[[str], None] | None = None, available_now: bool = True,
               before_batch: Callable[[str], None] | None = None):
    """Start a stream whose micro-batches are ingest loads of ``route``.

    A load is named after the streaming query's own id, which its checkpoint
    keeps across restarts, and the batch.  Another stream into the same
    destination has another id, so its batches are loads of their own.
    ``before_batch`` and ``after_batch`` are given the load's name.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        load_id = f"{name}-{query_id}-{batch_id}"
        if before_batch is not None:
            before_batch(load_id)
        ingestor.judge_load_by_name(route, batch, load_id)
        if ingestor.apply:
            ingestor.apply_load_by_name(route, load_id)
        if after_batch is not None:
            after_batch(load_id)

    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_ingest_refresh(spark: SparkSession, log_path: str, dest: Destination, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True, route: str = "films") -> DataFrame:
    """Ingest one route's requests, by default new films, as a stream and
    refresh the mart after each batch.  A refresh reads the films the batch
    changed.  A failed one is logged and leaves the batch's inserts in place;
    the next refresh includes them.  With ``available_now`` the job
    drains what has arrived and returns the mart; otherwise it keeps running
    on a ten-second trigger until the query is stopped."""
    ingestor = Ingestor(dest)

    def refresh(load_id: str) -> None:
        try:
            refresh_mart(dest)
        except Exception:
            log.exception("mart refresh after load %s failed; the next refresh catches up", load_id)

    def announce(load_id: str) -> None:
        note_changes(dest, ingest_log_name(ROUTES[route]), load_id)

    if refresh_is_due(dest):
        refresh_mart(dest)
    query = run_stream(read_log_stream(spark, log_path, max_files_per_trigger), ingestor, route,
                       f"{route.removesuffix('s')}_requests_stream", checkpoint, refresh, available_now, announce)
    query.awaitTermination()
    if refresh_is_due(dest):
        refresh_mart(dest)
    return models.order_by_key(read_mart(dest))


def stream_ingest_table(spark: SparkSession, route: str, log_path: str, dest: Destination,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> DataFrame:
    """Ingest one route's log as a stream into its target; returns the target
    once the stream stops (at once when draining with ``available_now``)."""
    ingestor = Ingestor(dest)
    stream = read_log_stream(spark, log_path, max_files_per_trigger)
    query = run_stream(stream, ingestor, route,
                       f"{route}_requests_stream", checkpoint, None, available_now)
    query.awaitTermination()
    return dest.table(route)


COUNTS = "outcome_counts"
_COUNTS_SCHEMA = T.StructType([T.StructField("outcome", T.StringType()),
                               T.StructField("requests", T.LongType()),
                               T.StructField("route", T.StringType()),
                               T.StructField("load_id", T.StringType())])


def stream_outcome_counts(spark: SparkSession, logs: dict[str, str], dest: Destination,
                          checkpoint_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running outcome counts per route over the three request streams.

    Targets stay unchanged; every request is judged once and logged.  After
    each batch its counts are written to the batch's own partition of the
    ``outcome_counts`` table (a replay overwrites it), so the running totals
    are a sum over one small row set per batch, readable while the streams
    run.
    """
    ingestor = Ingestor(dest, apply=False)
    dest.create(COUNTS, _COUNTS_SCHEMA, partition_by=("route", "load_id"))

    def counter(route: str):
        def after(load_id: str) -> None:
            batch_counts = (ingestor.outcomes(route, load_id).groupBy("outcome")
                            .agg(F.count(F.lit(1)).alias("requests"))
                            .select("outcome", "requests", F.lit(route).alias("route"),
                                    F.lit(load_id).alias("load_id")))
            dest.insert(batch_counts, COUNTS, overwrite=True)
        return after

    queries = []
    for route, path in logs.items():
        name = f"{route}_outcomes_stream"
        queries.append(run_stream(read_log_stream(spark, path, max_files_per_trigger), ingestor, route,
                                  name, f"{checkpoint_root}/{route}", counter(route)))
    for q in queries:
        q.awaitTermination()
    return running_counts(dest)


def running_counts(dest: Destination) -> DataFrame:
    """Current totals of the outcome counts, per route and outcome."""
    return (dest.table(COUNTS).groupBy("route", "outcome")
                .agg(F.sum("requests").cast("bigint").alias("requests")))


# -- queries over a folder of stored tables -----------------------------------

def _dest(spark: SparkSession, root: str, label: str, tables: tuple[str, ...]) -> Destination:
    dest = Destination.fresh(spark, label)
    for name in tables:
        dest.load(name, read_table(spark, root, name))
    return dest


def stream_ingest_refresh_query(spark: SparkSession, root: str) -> DataFrame:
    dest = _dest(spark, root, "stream-films", ("films", "actors", "film_actors"))
    out = stream_ingest_refresh(spark, table_path(root, "film_requests"), dest,
                                f"{dest.location}/_checkpoints/films")
    return out.select(*FILM_COLUMNS, "rating_category", "actors")


def stream_cast_refresh_query(spark: SparkSession, root: str) -> DataFrame:
    """Cast links arrive as a stream, and the stored mart follows them."""
    dest = _dest(spark, root, "stream-casts", ("films", "actors", "film_actors"))
    out = stream_ingest_refresh(spark, table_path(root, "link_requests"), dest,
                                f"{dest.location}/_checkpoints/casts", route="film_actors")
    return out.select(*FILM_COLUMNS, "rating_category", "actors")


def stream_ingest_actors_query(spark: SparkSession, root: str) -> DataFrame:
    dest = _dest(spark, root, "stream-actors", ("actors",))
    return stream_ingest_table(spark, "actors", table_path(root, "actor_requests"), dest,
                               f"{dest.location}/_checkpoints/actors").select("actor_id", "actor_name")


def stream_ingest_links_query(spark: SparkSession, root: str) -> DataFrame:
    dest = _dest(spark, root, "stream-links", ("films", "actors", "film_actors"))
    return stream_ingest_table(spark, "film_actors", table_path(root, "link_requests"), dest,
                               f"{dest.location}/_checkpoints/links").select("film_id", "actor_id")


def stream_outcome_counts_query(spark: SparkSession, root: str) -> DataFrame:
    dest = _dest(spark, root, "stream-counts", ("films", "actors", "film_actors"))
    logs = {"films": table_path(root, "film_requests"), "actors": table_path(root, "actor_requests"),
            "film_actors": table_path(root, "link_requests")}
    return stream_outcome_counts(spark, logs, dest, f"{dest.location}/_checkpoints")
