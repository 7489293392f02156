"""Ingest jobs: outcomes, ids, appends, reruns and batch equivalence."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from marquee.plans import ingest as I
from marquee.sources.destination import Destination
from marquee.sources.tables import read_table
from tests import brute as B
from tests.test_requests import _logs


@pytest.fixture(scope="module")
def small(sf001):
    return sf001, _logs(sf001)


def test_ingest_films_ids_and_target(spark, small):
    root, (fr, *_r, films, _a, _p) = small
    rows = I.ingest_films_query(spark, root).collect()
    exp, nxt = {}, max(films)
    for rid in sorted(fr):
        oc, v = B.judge_film(fr[rid])
        if oc == "accepted":
            nxt += 1
            exp[rid] = (oc, nxt) + tuple(v[k] for k in B.FILM_FIELDS)
        else:
            exp[rid] = (oc, None) + (None,) * 5
    assert {r[0]: tuple(r[1:]) for r in rows} == exp


def test_ingest_all_routes_links_see_new_parents(spark, small):
    root, (fr, ar, lr, films, actors, pairs) = small
    ingestor = I.ingest_all(spark, root)
    out = I.all_outcomes(ingestor).collect()
    by_route = collections.defaultdict(dict)
    for r in out:
        by_route[r.route][r.request_id] = r
    new_films = {r.new_id for r in by_route["films"].values() if r.outcome == "accepted"}
    new_actors = {r.new_id for r in by_route["actors"].values() if r.outcome == "accepted"}
    expected = B.judge_links(list(lr.items()), films | new_films, actors | new_actors, pairs)
    assert {k: r.outcome for k, r in by_route["film_actors"].items()} == {k: v[0] for k, v in expected.items()}
    # accepted plus rejected is every distinct request, per route
    assert len(by_route["films"]) == len(fr) and len(by_route["actors"]) == len(ar)
    # the targets grew by exactly the accepted rows
    dest = ingestor.dest
    assert dest.table("films").count() == len(films) + len(new_films)
    accepted_links = sum(1 for v in expected.values() if v[0] == "accepted")
    assert dest.table("film_actors").count() == len(pairs) + accepted_links
    quarantined = dest.table(I.QUARANTINE).groupBy("route").count().collect()
    rejected = {route: sum(1 for r in rows.values() if r.outcome != "accepted") for route, rows in by_route.items()}
    assert {r.route: r["count"] for r in quarantined} == {k: v for k, v in rejected.items() if v}


def test_rerun_appends_nothing(spark, sf001):
    dest = Destination.fresh(spark, "rerun")
    dest.load("films", read_table(spark, sf001, "films"))
    ingestor = I.Ingestor(dest)
    log = read_table(spark, sf001, "film_requests")
    ingestor.run("films", log, "first")
    after_first = dest.table("films").count()
    second = ingestor.run("films", log, "second")
    assert second.count() == 0
    assert dest.table("films").count() == after_first
    # repeating a load id is a replay: nothing is judged or appended again
    ingestor.run("films", log, "first")
    assert dest.table("films").count() == after_first


def test_rejected_request_changes_no_other_row(spark, sf001):
    log = read_table(spark, sf001, "actor_requests")
    base = {r.request_id: (r.outcome, r.actor_name) for r in I.RQ.judge_actors(log).collect()}
    rejected = sorted(k for k, v in base.items() if v[0] != "accepted")[:5]
    trimmed = log.where(~F.col("request_id").isin(rejected))
    again = {r.request_id: (r.outcome, r.actor_name) for r in I.RQ.judge_actors(trimmed).collect()}
    assert again == {k: v for k, v in base.items() if k not in rejected}


def test_split_loads_equal_one_load_for_links(spark, sf001):
    log = read_table(spark, sf001, "link_requests")

    def final_pairs(parts):
        dest = Destination.fresh(spark, "split")
        for name in ("films", "actors", "film_actors"):
            dest.load(name, read_table(spark, sf001, name))
        ingestor = I.Ingestor(dest)
        for i, part in enumerate(parts):
            ingestor.run("film_actors", part, f"part-{i}")
        return sorted(tuple(r) for r in dest.table("film_actors").collect())

    whole = final_pairs([log])
    split = final_pairs([log.where("request_id % 3 = 0"), log.where("request_id % 3 <> 0")])
    assert whole == split


def test_ids_stay_unique_when_a_load_is_judged_but_not_applied(spark, sf001):
    dest = Destination.fresh(spark, "unapplied")
    dest.load("actors", read_table(spark, sf001, "actors"))
    ingestor = I.Ingestor(dest)
    log = read_table(spark, sf001, "actor_requests")
    first = log.where("request_id % 2 = 0")
    second = log.where("request_id % 2 = 1")
    ingestor.judge_load_by_name("actors", first, "a")          # stopped before its append
    ingestor.run("actors", second, "b")
    ingestor.apply_load_by_name("actors", "a")                  # resumed later
    ids = [r.actor_id for r in dest.table("actors").collect()]
    assert len(ids) == len(set(ids))
