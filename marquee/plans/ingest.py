"""Ingest jobs: validate request logs and append accepted rows to targets.

One load of one route runs in four steps, each safe to repeat:

1. Requests already judged by an earlier load (their request_id is in the
   route's ingest log) are skipped, so a rerun on the same log appends
   nothing new and a redelivery in a later batch counts once.  The range of
   request ids of every load is on file, so only the log's partitions that
   may hold a request of this load are read.
2. The rest are judged; accepted films and actors get dense ids above the
   largest id given out so far, in request_id order.  That id is on file; the
   target is scanned for it only after someone else wrote there.  Outcomes are written to
   the ingest log partition of this load (an overwrite, so a replay
   rewrites the same partition) and rejected requests to the quarantine.
   A marker records that the load is judged.
3. Accepted rows are appended to the target, skipping keys the target
   already holds, so a replay after a crash never appends twice.
4. A marker records that the load is applied.

Outcomes are stored before the target changes: ids and key checks depend
on the target, so a lazy result would change once the append lands.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.constraints import assign_dense_ids, max_key
from marquee.plans import requests as RQ
from marquee.schema import ACTORS, FILM_ACTORS, FILMS, FILM_COLUMNS
from marquee.session import checkpoint_root
from marquee.sources.destination import Destination
from marquee.sources.tables import read_table

QUARANTINE = "ingest_quarantine"
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("route", T.StringType()), T.StructField("load_id", T.StringType()),
])


@dataclass(frozen=True)
class Route:
    name: str            # 'films', 'actors' or 'film_actors'
    target: str          # target table in the destination
    key: tuple[str, ...]  # target key
    id_column: str | None  # generated id, if any
    stored: tuple[str, ...]  # target columns taken from the outcome


FILM_ROUTE = Route("films", "films", ("film_id",), "film_id", tuple(FILM_COLUMNS))
ACTOR_ROUTE = Route("actors", "actors", ("actor_id",), "actor_id", tuple(ACTORS.columns))
LINK_ROUTE = Route("film_actors", "film_actors", ("film_id", "actor_id"), None,
                   tuple(FILM_ACTORS.columns))
ROUTES = {r.name: r for r in (FILM_ROUTE, ACTOR_ROUTE, LINK_ROUTE)}


def _log_schema(route: Route) -> T.StructType:
    fields = [T.StructField("request_id", T.LongType()),
              T.StructField("received_at", T.TimestampType()),
              T.StructField("outcome", T.StringType())]
    target_spec = {"films": FILMS, "actors": ACTORS, "film_actors": FILM_ACTORS}[route.name]
    fields += [f for f in target_spec.schema.fields]
    fields.append(T.StructField("load_id", T.StringType()))
    return T.StructType(fields)


def ingest_log_name(route: Route) -> str:
    return f"{route.name}_ingest_log"


class Ingestor:
    """Runs ingest loads of the three routes against one destination."""

    def __init__(self, dest: Destination,
                 apply: bool = True):
        """With ``apply=False`` loads are judged and logged but targets are
        left unchanged; link keys then also count the pairs accepted by
        earlier loads of the log."""
        self.dest = dest
        self.apply = apply
        self.spark = dest.spark
        checkpoint_root(self.spark)
        dest.create(QUARANTINE, QUARANTINE_SCHEMA, partition_by=("route", "load_id"))
        for route in ROUTES.values():
            dest.create(ingest_log_name(route), _log_schema(route), partition_by=("load_id",))

    # -- steps -------------------------------------------------------------

    def _judge(self, route: Route, log: DataFrame, seen: DataFrame, load_id: str) -> DataFrame:
        if route is FILM_ROUTE:
            return RQ.judge_films(log, seen)
        if route is ACTOR_ROUTE:
            return RQ.judge_actors(log, seen)
        pairs = self.dest.table("film_actors").select("film_id", "actor_id")
        if not self.apply:
            earlier = (self.dest.table(ingest_log_name(route))
                       .where((F.col("load_id") != F.lit(load_id)) &
                              (F.col("outcome") == F.lit(RQ.ACCEPTED)))
                       .select("film_id", "actor_id"))
            pairs = pairs.unionByName(earlier)
        return RQ.judge_links(log, self.dest.table("films"), self.dest.table("actors"),
                              pairs, seen)

    def _with_ids(self, route: Route, judged: DataFrame, load_id: str) -> DataFrame:
        if route.id_column is None:
            return judged
        return assign_dense_ids(judged, "request_id", self._ids_from(route, load_id), route.id_column,
                                only=F.col("outcome") == F.lit(RQ.ACCEPTED))

    def _ids_from(self, route: Route, load_id: str) -> int:
        """The id below the load's first new one, the same again when the load is replayed."""
        folder = f"ids-from-{route.name}"
        noted = self.dest.note(folder, load_id)
        if noted is not None:
            return int(noted)
        last = self.dest.last_id(route.target)
        if last is None:
            # Ids continue above both the target and every id an earlier load
            # handed out, applied or not, so two loads never share an id.
            logged = self.dest.table(ingest_log_name(route)).where(F.col("load_id") != F.lit(load_id))
            last = max_key(self.dest.table(route.target).select(route.id_column)
                           .unionByName(logged.select(route.id_column)), route.id_column)
        self.dest.write_note(folder, load_id, str(last))
        return last

    def _judged_before(self, route: Route, log: DataFrame, load_id: str) -> DataFrame:
        """Request ids of other loads that may also be in this one."""
        low, high = log.agg(F.min("request_id"), F.max("request_id")).first()
        folder, nearby = f"requests-{route.name}", []
        for name in self.dest.note_names(folder):
            start, end, other = name.split(" ", 2)
            if other != load_id and low is not None and int(start) <= high and low <= int(end):
                nearby.append(other)
        if low is not None:
            self.dest.write_note(folder, f"{low} {high} {load_id}", "")
        table = self.dest.table(ingest_log_name(route)).select("request_id", "load_id")
        return table.where(F.col("load_id").isin(nearby) & F.col("request_id").between(low, high)
                           if nearby else F.lit(False)).select("request_id")

    def judge_load(self, route: Route, log: DataFrame, load_id: str) -> None:
        """Steps 1-2: judge the requests not judged before and store outcomes."""
        marker = f"judged:{route.name}:{load_id}"
        if self.dest.has_marker(marker):
            return
        log_table = ingest_log_name(route)
        log = log.select("request_id", "received_at", "payload")
        earlier = self._judged_before(route, log, load_id)
        judged = self._with_ids(route, self._judge(route, log, earlier, load_id), load_id)
        outcomes = judged.withColumn("load_id", F.lit(load_id))
        self.dest.insert(outcomes, log_table, overwrite=True)
        stored = self.dest.table(log_table).where(F.col("load_id") == F.lit(load_id))
        rejected = stored.where(F.col("outcome") != F.lit(RQ.ACCEPTED))
        # Only the bodies of rejected requests travel to the quarantine.
        bodies = (log.join(rejected.select("request_id"), "request_id", "left_semi")
                     .dropDuplicates(["request_id"]).select("request_id", "payload"))
        quarantine = (rejected.join(bodies, "request_id")
                              .select("request_id", "received_at", "payload",
                                      F.col("outcome").alias("reason"),
                                      F.lit(route.name).alias("route"), "load_id"))
        self.dest.insert(quarantine, QUARANTINE, overwrite=True)
        if route.id_column:
            self.dest.keep_last_id(route.target, max(max_key(stored, route.id_column), self._ids_from(route, load_id)))
        self.dest.write_marker(marker)

    def apply_load(self, route: Route, load_id: str) -> None:
        """Steps 3-4: append the load's accepted rows the target lacks."""
        marker = f"applied:{route.name}:{load_id}"
        if self.dest.has_marker(marker):
            return
        accepted = (self.dest.table(ingest_log_name(route))
                    .where((F.col("load_id") == F.lit(load_id)) &
                           (F.col("outcome") == F.lit(RQ.ACCEPTED)))
                    .select(*route.stored))
        keys, begun = list(route.key), f"applying:{route.name}:{load_id}"
        if route.id_column is None or self.dest.has_marker(begun):
            # Keys of this load already in the target (a replay after a crash):
            # found with a semi join that scans the target, then removed.  New
            # ids can't be there at the first attempt.
            present = self.dest.table(route.target).select(*keys).join(accepted.select(*keys), keys, "left_semi")
            accepted = accepted.join(present, keys, "left_anti")
        self.dest.write_marker(begun)
        last = self.dest.last_id(route.target)
        self.dest.insert(accepted, route.target)
        if last is not None:
            self.dest.keep_last_id(route.target, last)
        self.dest.write_marker(marker)

    def judge_load_by_name(self, route_name: str, log: DataFrame, load_id: str) -> None:
        self.judge_load(ROUTES[route_name], log, load_id)

    def apply_load_by_name(self, route_name: str, load_id: str) -> None:
        self.apply_load(ROUTES[route_name], load_id)

    def run(self, route_name: str, log: DataFrame, load_id: str) -> DataFrame:
        """Judge and apply one load; returns its stored outcomes."""
        route = ROUTES[route_name]
        self.judge_load(route, log, load_id)
        if self.apply:
            self.apply_load(route, load_id)
        return self.outcomes(route_name, load_id)

    def outcomes(self, route_name: str, load_id: str | None = None) -> DataFrame:
        route = ROUTES[route_name]
        df = self.dest.table(ingest_log_name(route))
        if load_id is not None:
            df = df.where(F.col("load_id") == F.lit(load_id))
        return df

    def quarantine(self) -> DataFrame:
        return self.dest.table(QUARANTINE)


# -- queries -----------------------------------------------------------------

def _destination_with_targets(spark: SparkSession, root: str, label: str,
                              tables: tuple[str, ...]) -> Destination:
    dest = Destination.fresh(spark, label)
    for name in tables:
        dest.load(name, read_table(spark, root, name))
    return dest


def ingest_films_query(spark: SparkSession, root: str) -> DataFrame:
    """Judge the add-film log against a copy of films; accepted films are
    appended to that copy and the rest quarantined."""
    dest = _destination_with_targets(spark, root, "ingest-films", ("films",))
    out = Ingestor(dest).run("films", read_table(spark, root, "film_requests"), "load-1")
    return out.select("request_id", "outcome", "film_id", *FILM_COLUMNS[1:])


def ingest_actors_query(spark: SparkSession, root: str) -> DataFrame:
    dest = _destination_with_targets(spark, root, "ingest-actors", ("actors",))
    out = Ingestor(dest).run("actors", read_table(spark, root, "actor_requests"), "load-1")
    return out.select("request_id", "outcome", "actor_id", "actor_name")


def ingest_film_actors_query(spark: SparkSession, root: str) -> DataFrame:
    dest = _destination_with_targets(spark, root, "ingest-links", ("films", "actors", "film_actors"))
    out = Ingestor(dest).run("film_actors", read_table(spark, root, "link_requests"), "load-1")
    return out.select("request_id", "outcome", "film_id", "actor_id")


def ingest_all(spark: SparkSession, root: str, load_id: str = "load-1") -> Ingestor:
    """Run the film, actor and link routes, in that order, over a copy of
    the three targets; links see the films and actors added just before."""
    dest = _destination_with_targets(spark, root, "ingest-all", ("films", "actors", "film_actors"))
    ingestor = Ingestor(dest)
    ingestor.run("films", read_table(spark, root, "film_requests"), load_id)
    ingestor.run("actors", read_table(spark, root, "actor_requests"), load_id)
    ingestor.run("film_actors", read_table(spark, root, "link_requests"), load_id)
    return ingestor


def all_outcomes(ingestor: Ingestor, load_id: str | None = None) -> DataFrame:
    """``route, request_id, received_at, outcome, new_id`` for every request."""
    parts = []
    for route in ROUTES.values():
        df = ingestor.outcomes(route.name, load_id)
        new_id = F.col(route.id_column) if route.id_column else F.lit(None).cast("bigint")
        parts.append(df.select(F.lit(route.name).alias("route"), "request_id", "received_at",
                               "outcome", new_id.alias("new_id")))
    return reduce(DataFrame.unionByName, parts)


def ingest_outcomes_query(spark: SparkSession, root: str) -> DataFrame:
    return all_outcomes(ingest_all(spark, root)).select("route", "request_id", "outcome", "new_id")


def outcome_summary(outcomes: DataFrame) -> DataFrame:
    """Requests per route and outcome with the range of their receive times."""
    return outcomes.groupBy("route", "outcome").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"))


def ingest_outcome_summary_query(spark: SparkSession, root: str) -> DataFrame:
    return outcome_summary(all_outcomes(ingest_all(spark, root)))


def daily_volume(outcomes: DataFrame) -> DataFrame:
    """Requests and accepted requests per route and UTC day of receipt."""
    # Wall-clock time in UTC whatever the session time zone, then its date.
    utc = F.convert_timezone(None, F.lit("UTC"), F.col("received_at").cast("timestamp_ntz"))
    day = F.to_date(utc)
    return (outcomes.groupBy("route", day.alias("day"))
                    .agg(F.count(F.lit(1)).alias("requests"),
                         F.count_if(F.col("outcome") == F.lit(RQ.ACCEPTED)).alias("accepted")))


def daily_request_volume_query(spark: SparkSession, root: str) -> DataFrame:
    return daily_volume(all_outcomes(ingest_all(spark, root)))


def quarantine_report(ingestor: Ingestor) -> DataFrame:
    """Rejected requests per route and reason, read back from the stored
    quarantine: how many, and the first and last request ids and receive
    times, so an operator can find the bodies to fix and resend."""
    return ingestor.quarantine().groupBy("route", "reason").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("request_id").alias("first_request_id"),
        F.max("request_id").alias("last_request_id"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"))


def quarantine_report_query(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_report(ingest_all(spark, root))
