"""Loads that fail midway, and incremental loads by keys of several columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.plans import analytics, ingest, rebuild
from marquee.sources import replicate
from marquee.sources.destination import Destination
from marquee.sources.tables import read_table
from tests.conftest import assert_same_rows


def failing(df, column):
    """The frame with a column whose last rows can't be computed."""
    return df.withColumn(column, F.when(F.monotonically_increasing_id() < 3, F.col(column))
                         .otherwise(F.raise_error(F.lit("lost")).cast(df.schema[column].dataType)))


def test_failed_load_keeps_the_old_rows(spark, sf001):
    films = read_table(spark, sf001, "films")
    dest = Destination.fresh(spark, "failed-load")
    dest.load("films", films.limit(5))
    before = dest.table("films").collect()
    for load in (lambda df: replicate.full_refresh_load(df, dest, "films"), lambda df: dest.load("films", df),
                 lambda df: dest.insert(df, "films", overwrite=True)):
        with pytest.raises(Exception, match="lost"):
            load(failing(films, "title"))
        assert dest.table("films").collect() == before
    # A process that opens the folder afterwards sees the same rows.
    again = Destination(spark, f"{dest.database}_again", dest.location)
    assert_same_rows(again.table("films").collect(), before)
    dest.load("films", films)
    assert dest.count("films") == films.count()
    assert Destination(spark, f"{dest.database}_third", dest.location).count("films") == films.count()


def test_failed_merge_is_finished_by_the_next(spark, sf001, monkeypatch):
    dest = ingest.ingest_all(spark, sf001).dest
    dest.load("film_category", read_table(spark, sf001, "film_category"))
    films, load = dest.count("films"), Destination.load

    def stop_at_films(self, table, df, schema=None):
        return load(self, table, failing(df, "title") if table == "films" else df, schema)

    monkeypatch.setattr(Destination, "load", stop_at_films)
    with pytest.raises(Exception, match="lost"):
        rebuild.merge_duplicate_films(dest)
    monkeypatch.setattr(Destination, "load", load)
    assert dest.count("films") == films
    merged = rebuild.merge_duplicate_films(dest)
    assert merged.agg(F.sum("copies")).first()[0] == films and merged.count() < films


def test_views_follow_a_replaced_table(spark):
    dest = Destination.fresh(spark, "replaced")
    dest.load("numbers", spark.range(3))
    spark.sql(f"CREATE VIEW {dest.name('doubled')} AS SELECT 2 * id AS n FROM {dest.name('numbers')}")
    old = dest.table("numbers")
    assert dest.table("doubled").count() == 3
    dest.load("numbers", spark.range(7))
    assert (dest.table("doubled").count(), old.count()) == (7, 3)
    dest.insert(dest.table("numbers"), "numbers")
    assert dest.table("doubled").count() == 14


def test_links_load_by_both_columns(spark):
    dest, columns = Destination.fresh(spark, "links"), "film_id bigint, actor_id bigint"
    dest.load("film_actors", spark.createDataFrame([(1, 1), (2, 1)], columns))
    source = spark.createDataFrame([(1, 1), (1, 2), (3, 1)], columns)
    key = ("film_id", "actor_id")
    for added in ("appended", "kept"):
        got = replicate.incremental_load(source, dest, "film_actors", key)
        assert {tuple(r) for r in got.collect()} == {(1, 1, "kept"), (2, 1, "kept"), (1, 2, added), (3, 1, added)}


def test_cast_drift_loads_before_comparing(spark, sf001):
    drift = analytics.cast_drift_query(spark, sf001)
    assert drift.count() > 0 and drift.where("source_actors <=> destination_actors").isEmpty()


def test_each_source_is_read_once(spark, sf001):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(value):
        reads.add(1)
        return value

    source = spark.range(100).select(counted.asNondeterministic()("id").alias("id"))
    loaded = replicate.replicate_all_tables({"numbers": source}, Destination.fresh(spark, "read-once")).collect()
    assert [tuple(r) for r in loaded] == [("numbers", 100)] and reads.value == 100
