"""Second chances for link requests that came before their film or actor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.plans import requests as RQ
from marquee.plans.ingest import LINK_ROUTE, QUARANTINE, QUARANTINE_SCHEMA, Ingestor
from marquee.schema import SOURCE_TABLES
from marquee.sources.destination import Destination
from marquee.sources.tables import read_table
from marquee.streaming import change_stream

RETRIES = "link_retries"
_SCHEMA = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("film_id", T.LongType()),
                        T.StructField("actor_id", T.LongType()), T.StructField("outcome", T.StringType()),
                        T.StructField("retry_id", T.StringType())])


def retry_rejected_links(ingestor: Ingestor, retry_id: str) -> DataFrame:
    """Judge quarantined link requests again that lacked their film or actor.

    Accepted links join ``film_actors`` and leave the quarantine; the others
    stay there with their latest reason.  Returns ``request_id, film_id,
    actor_id, outcome`` of the requests judged again, with the ids they name.

    Outcomes are stored under ``retry_id`` first.  Calling again with the same
    one finishes a retry that was stopped, and judges nothing anew.  No other
    load of links should run meanwhile, as the quarantine is replaced whole.
    """
    dest = ingestor.dest
    dest.create(RETRIES, _SCHEMA, partition_by=("retry_id",))
    judged, done = f"retry-judged:{retry_id}", f"retry-applied:{retry_id}"
    if not dest.has_marker(judged):
        waiting = ingestor.quarantine().where((F.col("route") == LINK_ROUTE.name) & (F.col("reason") == "foreign_key"))
        verdicts = RQ.link_verdicts(waiting.select("request_id", "received_at", "payload"),
                                    *[dest.table(t) for t in ("films", "actors", "film_actors")])
        dest.insert(verdicts.withColumn("retry_id", F.lit(retry_id)), RETRIES, overwrite=True)
        dest.write_marker(judged)
    outcomes = dest.table(RETRIES).where(F.col("retry_id") == retry_id).drop("retry_id")
    if not dest.has_marker(done):
        pair = ["film_id", "actor_id"]
        accepted = outcomes.where(F.col("outcome") == RQ.ACCEPTED).select(*pair)
        stored = dest.table("film_actors").select(*pair).join(accepted, pair, "left_semi")
        dest.insert(accepted.join(stored, pair, "left_anti"), "film_actors")
        latest = outcomes.select("request_id", F.lit(LINK_ROUTE.name).alias("route"), "outcome")
        kept = (ingestor.quarantine().join(latest, ["request_id", "route"], "left")
                .where(F.col("outcome").isNull() | (F.col("outcome") != RQ.ACCEPTED))
                .withColumn("reason", F.coalesce("outcome", "reason")))
        dest.load(QUARANTINE, kept, QUARANTINE_SCHEMA, partition_by=("route", "load_id"))
        dest.write_marker(done)
    return outcomes


def retry_rejected_links_query(spark: SparkSession, root: str) -> DataFrame:
    """Judge all link requests, bring the tables up to date with the source's change log, and retry."""
    dest = Destination.fresh(spark, "retry")
    for spec in SOURCE_TABLES:
        dest.load(spec.name, read_table(spark, root, spec.name))
    ingestor = Ingestor(dest)
    ingestor.run(LINK_ROUTE.name, read_table(spark, root, "link_requests"), "load-1")
    change_stream.create_log(dest)
    change_stream.apply_batch(read_table(spark, root, "source_changes"), dest, "catch-up")
    return retry_rejected_links(ingestor, "retry-1")
