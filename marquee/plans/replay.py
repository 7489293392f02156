"""Replaying the three request logs in arrival order, as the live service saw them.

The live service handled requests one at a time as they arrived, so a link
request could name a film created by an add-film request a moment earlier.
Arrival order is ``received_at``; requests arriving at the same instant are
ordered films, then actors, then links, then by request_id.

Film and actor rules look at nothing but the request, so those routes are
judged as in the batch jobs; accepted films and actors are numbered in
arrival order and remember when they were created.  A link then passes its
foreign keys when each parent either was stored before the replay or was
created by a request that arrived before the link.  Among links that pass,
the first to arrive with a pair is accepted, unless the pair was already
stored; every later one is a primary-key rejection.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.constraints import assign_dense_ids, first_of_key, max_key
from marquee.plans import requests as RQ
from marquee.session import materialize
from marquee.sources.tables import read_table

ROUTE_RANK = {"films": 0, "actors": 1, "film_actors": 2}


def _arrival(route: str) -> list[Column]:
    """Sortable arrival key: (received_at in microseconds, route rank, request_id)."""
    return [F.unix_micros(F.col("received_at")).alias("_t"),
            F.lit(ROUTE_RANK[route]).alias("_r"), F.col("request_id").alias("_q")]


def _numbered(judged: DataFrame, route: str, base: int, id_col: str) -> DataFrame:
    keyed = judged.select("*", *_arrival(route))
    numbered = assign_dense_ids(keyed, ["_t", "_r", "_q"], base, id_col,
                                only=F.col("outcome") == F.lit(RQ.ACCEPTED))
    return numbered


def _parents(existing: DataFrame, created: DataFrame, key: str) -> DataFrame:
    """Parent keys with the arrival key of their creation; stored parents
    come first of all (NULL arrival)."""
    before = existing.select(F.col(key)).where(F.col(key).isNotNull()).distinct().select(
        key, F.lit(None).cast("long").alias("_pt"), F.lit(None).cast("int").alias("_pr"),
        F.lit(None).cast("long").alias("_pq"))
    made = created.select(key, F.col("_t").alias("_pt"), F.col("_r").alias("_pr"), F.col("_q").alias("_pq"))
    # New ids lie above every stored one, so the union stays unique by key.
    return before.unionByName(made)


def _exists_before(prefix: str) -> Column:
    t, r, q = F.col(f"{prefix}_pt"), F.col(f"{prefix}_pr"), F.col(f"{prefix}_pq")
    earlier = (t < F.col("_t")) | ((t == F.col("_t")) & ((r < F.col("_r")) | ((r == F.col("_r")) & (q < F.col("_q")))))
    return F.col(f"{prefix}_found") & (t.isNull() | earlier)


def live_api_replay(film_log: DataFrame, actor_log: DataFrame, link_log: DataFrame,
                    films: DataFrame, actors: DataFrame, film_actors: DataFrame) -> DataFrame:
    """Outcome of every request when the logs are replayed in arrival order.

    Columns: route, request_id, received_at, outcome, new_id (the id given
    to an accepted film or actor) and, for accepted links, film_id and
    actor_id.
    """
    new_films = materialize(_numbered(RQ.judge_films(film_log), "films",
                                      max_key(films, "film_id"), "film_id"), "replay-films")
    new_actors = materialize(_numbered(RQ.judge_actors(actor_log), "actors",
                                       max_key(actors, "actor_id"), "actor_id"), "replay-actors")
    film_parents = _parents(films, new_films.where(F.col("film_id").isNotNull()), "film_id")
    actor_parents = _parents(actors, new_actors.where(F.col("actor_id").isNotNull()), "actor_id")

    f = RQ.link_fields(link_log)
    pre = (F.when(F.col("status") != F.lit("ok"), F.col("status"))
            .when(F.col("missing").isNotNull(), F.lit("missing_field"))
            .when(F.col("_bad_number"), F.lit("bad_number"))
            .when(F.col("_null_id"), F.lit("not_null")))
    links = materialize(f.select("request_id", "received_at", pre.alias("_pre"), "film_id", "actor_id",
                                 *_arrival("film_actors")), "replay-links")
    fp = film_parents.select("film_id", *[F.col(c).alias(f"f{c}") for c in ("_pt", "_pr", "_pq")],
                             F.lit(True).alias("f_found"))
    ap = actor_parents.select("actor_id", *[F.col(c).alias(f"a{c}") for c in ("_pt", "_pr", "_pq")],
                              F.lit(True).alias("a_found"))
    checked = links.join(fp, "film_id", "left")
    checked = checked.join(ap, "actor_id", "left")
    fk_ok = F.coalesce(_exists_before("f"), F.lit(False)) & F.coalesce(_exists_before("a"), F.lit(False))
    checked = materialize(checked.select("request_id", "received_at", "_pre", "film_id", "actor_id",
                                         "_t", "_r", "_q", fk_ok.alias("_fk_ok")), "replay-checked")
    candidates = checked.where(F.col("_pre").isNull() & F.col("_fk_ok"))
    # The first arrival of each pair: order by the packed arrival key.
    order = F.struct("_t", "_r", "_q")
    ranked = candidates.withColumn("_order", order)
    winners = first_of_key(ranked, ["film_id", "actor_id"], "_order", film_actors)
    judged = ranked.join(winners, "_order", "left")
    link_outcome = (F.when(F.col("_first").isNull() | F.col("_stored"), F.lit("primary_key"))
                     .otherwise(F.lit(RQ.ACCEPTED)))
    link_rows = (checked.where(~(F.col("_pre").isNull() & F.col("_fk_ok")))
                        .select("request_id", "received_at",
                                F.coalesce(F.col("_pre"), F.lit("foreign_key")).alias("outcome"),
                                F.lit(None).cast("bigint").alias("film_id"),
                                F.lit(None).cast("bigint").alias("actor_id"))
                 .unionByName(judged.select("request_id", "received_at", link_outcome.alias("outcome"),
                                            F.when(link_outcome == RQ.ACCEPTED, F.col("film_id")).alias("film_id"),
                                            F.when(link_outcome == RQ.ACCEPTED, F.col("actor_id")).alias("actor_id"))))
    parts = [
        new_films.select(F.lit("films").alias("route"), "request_id", "received_at", "outcome",
                         F.col("film_id").alias("new_id"), F.lit(None).cast("bigint").alias("film_id"),
                         F.lit(None).cast("bigint").alias("actor_id")),
        new_actors.select(F.lit("actors").alias("route"), "request_id", "received_at", "outcome",
                          F.col("actor_id").alias("new_id"), F.lit(None).cast("bigint").alias("film_id"),
                          F.lit(None).cast("bigint").alias("actor_id")),
        link_rows.select(F.lit("film_actors").alias("route"), "request_id", "received_at", "outcome",
                         F.lit(None).cast("bigint").alias("new_id"), "film_id", "actor_id"),
    ]
    return reduce(DataFrame.unionByName, parts)


def live_api_replay_query(spark: SparkSession, root: str) -> DataFrame:
    t = lambda n: read_table(spark, root, n)
    return live_api_replay(t("film_requests"), t("actor_requests"), t("link_requests"),
                           t("films"), t("actors"), t("film_actors"))
