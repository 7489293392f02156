"""Rebuilding a destination and merging repeated films."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marquee.plans import ingest as I
from marquee.plans import models
from marquee.plans import rebuild as R
from marquee.schema import FILM_COLUMNS
from marquee.sources.destination import Destination
from marquee.sources.replicate import LOADED_MARKER, read_sources
from marquee.sources.tables import read_table
from marquee.streaming import ingest_stream as S
from tests.conftest import assert_same_rows


def test_rebuild_equals_the_ingested_tables(spark, sf001):
    ingested = I.ingest_all(spark, sf001).dest
    expected = models.film_ratings(*[ingested.table(t) for t in ("films", "film_actors", "actors")])
    assert_same_rows(R.rebuild_destination_query(spark, sf001).collect(), expected.collect())


def test_rebuild_marks_completion_last_and_wants_a_new_place(spark, sf001):
    dest = Destination.fresh(spark, "rebuild-test")
    broken = {"films": read_table(spark, sf001, "film_requests").withColumn("payload", F.raise_error(F.lit("lost")))}
    with pytest.raises(Exception, match="lost"):
        R.rebuild_destination(read_sources(spark, sf001), broken, dest)
    assert not dest.has_marker(LOADED_MARKER)
    with pytest.raises(ValueError):
        R.rebuild_destination(read_sources(spark, sf001), {}, dest)


def test_merge_keeps_every_copys_cast_and_tags(spark, sf001):
    dest = I.ingest_all(spark, sf001).dest
    dest.load("film_category", read_table(spark, sf001, "film_category"))
    films, links, tags = ([tuple(r) for r in dest.table(t).collect()] for t in ("films", "film_actors", "film_category"))
    groups = defaultdict(list)
    for film in films:
        groups[(film[1], film[2]) if film[2] is not None else film[0]].append(film)
    kept = {film[0]: min(group)[0] for group in groups.values() for film in group}
    cast = defaultdict(set)
    for film_id, actor_id in links:
        cast[kept.get(film_id, film_id)].add(actor_id)
    expected = [(*min(g, key=lambda f: f[0]), len(g), sorted(cast[min(g)[0]])) for g in groups.values()]
    assert len(expected) < len(films)
    assert_same_rows(R.merge_duplicate_films(dest).collect(), expected)
    assert_same_rows(dest.table("film_category").collect(), [(c, kept.get(f, f), n) for c, f, n in tags])
    merged = {(film, to) for film, to in kept.items() if film != to}
    assert {tuple(r) for r in dest.table(R.MERGED).collect()} == merged
    again = R.merge_duplicate_films(dest)
    assert again.where("copies > 1").isEmpty() and again.count() == len(expected)
    assert dest.count(R.MERGED) == len(merged)


def test_streamed_links_show_in_the_mart(spark, sf001):
    batch = Destination.fresh(spark, "cast-batch")
    for table in ("films", "actors", "film_actors"):
        batch.load(table, read_table(spark, sf001, table))
    I.Ingestor(batch).run("film_actors", read_table(spark, sf001, "link_requests"), "all")
    expected = models.film_ratings(*[batch.table(t) for t in ("films", "film_actors", "actors")])
    got = S.stream_cast_refresh_query(spark, sf001)
    assert got.columns == [*FILM_COLUMNS, "rating_category", "actors"]
    assert_same_rows(got.collect(), expected.collect())
