"""Loads into a destination with ids of its own, and second chances for links."""

from __future__ import annotations

import pytest

from marquee.plans import retry
from marquee.plans.ingest import Ingestor
from marquee.schema import REQUEST_SCHEMA, SOURCE_TABLES
from marquee.sources import merge_load
from marquee.sources.destination import Destination
from marquee.sources.replicate import read_sources
from marquee.sources.tables import read_table
from tests import brute
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_first_load_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    want = duck(root).execute(merge_load.INCREMENTAL_LOAD_ALL_TABLES_SQL).fetchall()
    assert_same_rows(merge_load.incremental_load_all_tables_query(spark, root).collect(), want)


def tables(spark, films, actors, links, tags):
    def film(i, title):
        return i, title, None, None, None, None
    rows = {"films": [film(*f) for f in films], "actors": actors, "film_actors": links, "film_category": tags, "users": []}
    return {s.name: spark.createDataFrame(rows[s.name], s.schema) for s in SOURCE_TABLES}


def test_moved_rows_keep_their_links_and_held_ones_follow_later(spark):
    # Invented tables: film 2 and actor 1 are others in the destination.
    dest = Destination.fresh(spark, "moved")
    for name, df in tables(spark, [(1, "a"), (2, "own")], [(1, "own")], [(1, 1)], []).items():
        dest.load(name, df)
    films, actors = [(1, "a"), (2, "b"), (3, "c")], [(1, "x"), (2, "y")]
    links = [(1, 1), (2, 1), (2, 2), (3, 2), (4, 2), (1, 2)]
    tags = [(1, 2, "Drama"), (2, None, "Loose"), (3, 4, "Early")]
    source = tables(spark, films, actors, links, tags)

    def stored():
        return {s.name: sorted(tuple(r)[:3] for r in dest.table(s.name).collect()) for s in SOURCE_TABLES}

    merge_load.load_gains(source, dest)
    first = stored()
    assert [r[:2] for r in first["films"]] == [(1, "a"), (2, "own"), (3, "c"), (4, "b")]
    assert first["actors"] == [(1, "own"), (2, "y"), (3, "x")]
    assert first["film_actors"] == [(1, 1), (1, 2), (3, 2), (4, 2), (4, 3)]
    assert first["film_category"] == [(1, 4, "Drama"), (2, None, "Loose")]
    assert [tuple(r) for r in dest.table("held_film_actors").collect()] == [(4, 2)]
    merge_load.load_gains(source, dest)
    assert stored() == first

    # The missing film arrives.  Its id has gone to film 2 meanwhile.
    merge_load.load_gains(tables(spark, [*films, (4, "d")], actors, links, tags), dest)
    after = stored()
    assert after["films"][-1][:2] == (5, "d") and (5, 2) in after["film_actors"] and (3, 5, "Early") in after["film_category"]
    assert dest.table("held_film_actors").count() == 0


def test_retry_accepts_links_whose_parents_came(spark, sf001):
    dest = Destination.fresh(spark, "retry-test")
    for name, df in read_sources(spark, sf001).items():
        dest.load(name, df)
    ingestor = Ingestor(dest)
    # Some invented requests beside the stored ones: two ask for the same pair.
    extra = spark.createDataFrame([(10**6 + i, None, f'{{"film_id": {f}, "actor_id": 1}}') for i, f in enumerate((9001, 9001, 9002))],
                                  REQUEST_SCHEMA)
    log = read_table(spark, sf001, "link_requests").unionByName(extra)
    ingestor.run("film_actors", log, "one")
    ingestor.run("actors", read_table(spark, sf001, "actor_requests"), "one")
    before = {r.request_id: r.reason for r in ingestor.quarantine().where("route = 'film_actors'").collect()}
    others = ingestor.quarantine().where("route = 'actors'").count()
    dest.insert(spark.sql("SELECT 9001L film_id, 'late' title, date(null) release_date, null price, null rating, null user_rating"), "films")

    bodies = {r.request_id: r.payload for r in log.collect()}
    want = brute.judge_links([(i, bodies[i]) for i, reason in before.items() if reason == "foreign_key"],
                             *[{r[0] for r in dest.table(t).collect()} for t in ("films", "actors")],
                             {tuple(r) for r in dest.table("film_actors").collect()})
    links = dest.table("film_actors").count()
    got = {r.request_id: r.outcome for r in retry.retry_rejected_links(ingestor, "again").collect()}
    assert got == {i: outcome for i, (outcome, _) in want.items()}
    assert [got[10**6 + i] for i in range(3)] == ["accepted", "primary_key", "foreign_key"]
    accepted = {i for i, outcome in got.items() if outcome == "accepted"}

    def state():
        held = ingestor.quarantine().where("route = 'film_actors'").collect()
        return dest.table("film_actors").count(), {r.request_id: r.reason for r in held}

    assert state() == (links + len(accepted), {i: got.get(i, r) for i, r in before.items() if i not in accepted})
    assert ingestor.quarantine().where("route = 'actors'").count() == others
    # A retry that was stopped before its end is finished by calling it again.
    done = state()
    dest.withdraw_marker("retry-applied:again")
    retry.retry_rejected_links(ingestor, "again")
    assert state() == done
    assert retry.retry_rejected_links(ingestor, "later").where("outcome = 'accepted'").count() == 0
