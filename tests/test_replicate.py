"""Replication, loads, publishing and the scheduled run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.plans import pipeline as P
from marquee.sources import constrained_load as CL
from marquee.sources import replicate as RP
from marquee.sources.destination import Destination
from marquee.sources.tables import read_table
from tests.conftest import assert_same_rows, duck

QUERY_SQL = [
    (RP.snapshot_extract_query, RP.SNAPSHOT_EXTRACT_SQL),
    (RP.replicate_all_tables_query, RP.REPLICATE_ALL_TABLES_SQL),
    (RP.replicate_once_query, RP.REPLICATE_ONCE_SQL),
    (RP.full_refresh_load_query, RP.FULL_REFRESH_LOAD_SQL),
    (RP.load_once_query, RP.LOAD_ONCE_SQL),
    (RP.incremental_load_query, RP.INCREMENTAL_LOAD_SQL),
    (RP.table_create_load_query, RP.TABLE_CREATE_LOAD_SQL),
    (CL.load_with_constraints_query, CL.LOAD_WITH_CONSTRAINTS_SQL),
    (P.build_models_query, P.BUILD_MODELS_SQL),
    (P.view_materialize_query, P.VIEW_MATERIALIZE_SQL),
    (P.check_suite_query, P.CHECK_SUITE_SQL),
    (P.scheduled_load_and_build_query, P.SCHEDULED_LOAD_AND_BUILD_SQL),
    (P.table_probe_query, P.TABLE_PROBE_SQL),
]


@pytest.mark.parametrize("query,sql", QUERY_SQL, ids=[q.__name__ for q, _ in QUERY_SQL])
def test_query_matches_sql(spark, odd, query, sql):
    assert_same_rows(query(spark, odd).collect(), duck(odd).execute(sql).fetchall())


def test_replica_equals_source_and_reruns(spark, sf001):
    sources = RP.read_sources(spark, sf001)
    dest = Destination.fresh(spark, "replica-test")
    first = RP.replicate_once(sources, dest).collect()
    assert all(r.loaded for r in first)
    for name, df in sources.items():
        stored = dest.table(name)
        assert stored.schema == df.schema
        assert stored.exceptAll(df).count() == 0 and df.exceptAll(stored).count() == 0
    # a film added after the load survives the second run
    extra = dest.table("films").limit(1).withColumn("film_id", F.lit(10 ** 9))
    dest.insert(extra, "films")
    second = {r.table_name: r for r in RP.replicate_once(sources, dest).collect()}
    assert not any(r.loaded for r in second.values())
    assert second["films"].row_count == sources["films"].count() + 1


def test_failed_load_writes_no_marker(spark, sf001):
    sources = RP.read_sources(spark, sf001)
    sources["users"] = sources["users"].withColumn("id", F.col("id") / F.lit(0))  # fails under ANSI
    dest = Destination.fresh(spark, "replica-fail")
    with pytest.raises(RP.LoadError):
        RP.replicate_all_tables(sources, dest)
    assert not dest.has_marker(RP.LOADED_MARKER)


def test_schema_replicate_recreates_empty(spark, sf001):
    out = RP.schema_replicate_query(spark, sf001).collect()
    assert {r.row_count for r in out} == {0}
    films = [(r.position, r.column_name, r.data_type) for r in out if r.table_name == "films"]
    assert sorted(films) == [(1, "film_id", "bigint"), (2, "title", "string"), (3, "release_date", "date"),
                             (4, "price", "decimal(5,2)"), (5, "rating", "string"), (6, "user_rating", "decimal(2,1)")]


def test_incremental_second_run_appends_nothing(spark, sf001):
    dest = Destination.fresh(spark, "incr-test")
    dest.load("films", read_table(spark, sf001, "dest_films"))
    src = read_table(spark, sf001, "films")
    first = RP.incremental_load(src, dest, "films", "film_id")
    appended = first.where("status = 'appended'").count()
    first_count = first.count()
    assert appended > 0
    second = RP.incremental_load(src, dest, "films", "film_id")
    assert second.where("status = 'appended'").count() == 0
    assert second.count() == first_count


def test_snapshot_rerun_replaces(spark, sf001):
    staging = Destination.fresh(spark, "staging-test")
    sources = RP.read_sources(spark, sf001)
    once = RP.snapshot_extract(sources, staging).collect()
    twice = RP.snapshot_extract(sources, staging).collect()
    assert sorted(once) == sorted(twice)


def test_views_follow_appends(spark, sf001):
    dest = Destination.fresh(spark, "views-test")
    for name in ("films", "actors", "film_actors"):
        dest.load(name, read_table(spark, sf001, name))
    views = P.publish_models(spark, dest.database, prefix="t_")
    before = spark.table(views["films_view"]).count()
    dest.insert(dest.table("films").limit(1).withColumn("film_id", F.lit(10 ** 9)), "films")
    assert spark.table(views["films_view"]).count() == before + 1
    assert spark.table(views["film_ratings"]).count() == before + 1


def test_table_probe_missing_table(spark, sf001, tmp_path):
    rows = P.table_probe(spark, {"films": f"{sf001}/films.parquet", "nope": str(tmp_path / "nope.parquet")})
    got = {r.table_name: (r.readable, r.has_rows) for r in rows.collect()}
    assert got == {"films": (True, True), "nope": (False, False)}


def test_create_and_load_enforces_lengths(spark):
    from marquee.schema import USERS
    rows = spark.createDataFrame([
        (1, "A" * 50 + "   ", "B", "a@example.com", None),   # cut to 50
        (2, "A" * 51, "B", None, None),                       # too long: quarantined
        (3, None, None, " x@example.com ", None),            # stored unchanged
    ], "id bigint, first_name string, last_name string, email string, date_of_birth date")
    dest = Destination.fresh(spark, "create-load-test")
    stored = {r.id: r for r in RP.create_and_load(rows.select("email", "id", "last_name", "first_name",
                                                              "date_of_birth"), dest, USERS).collect()}
    assert set(stored) == {1, 3}
    assert stored[1].first_name == "A" * 50 and stored[3].email == " x@example.com "
    assert [r.id for r in dest.table("users_rejected").collect()] == [2]


def test_constrained_load_rejects_the_children_of_rejected_rows(spark):
    rows = {
        "films": ([(1, "kept" + " " * 300, "G", 3.0), (2, "x" * 256, "G", 9.0), (3, "score", "G", 5.5), (4, None, None, None)],
                  "film_id long, title string, rating string, user_rating double"),
        "actors": ([(1, "a"), (2, "b" * 256)], "actor_id long, actor_name string"),
        "film_actors": ([(1, 1), (2, 1), (1, 2), (9, 1)], "film_id long, actor_id long"),
        "film_category": ([(1, 3, "Drama"), (2, None, "Drama"), (3, 3, "y" * 51)],
                          "category_id long, film_id long, category_name string"),
    }
    sources = {n: spark.createDataFrame(*r) for n, r in rows.items()}
    sources["films"] = sources["films"].selectExpr(
        "film_id", "title", "cast(null as date) release_date", "cast(1 as decimal(5,2)) price", "rating",
        "cast(user_rating as decimal(2,1)) user_rating")
    dest = Destination.fresh(spark, "constrained-test")
    for _ in range(2):
        rejected = CL.load_with_constraints(sources, dest)
        assert {tuple(r) for r in rejected.collect()} == {
            ("films", 2, None, "too_long"), ("films", 3, None, "check"), ("actors", 2, None, "too_long"),
            ("film_actors", 2, 1, "foreign_key"), ("film_actors", 1, 2, "foreign_key"),
            ("film_actors", 9, 1, "foreign_key"), ("film_category", 1, None, "foreign_key"),
            ("film_category", 3, None, "too_long")}
        for name, df in sources.items():
            assert dest.count(name) + rejected.where(F.col("table_name") == name).count() == df.count()
    assert dest.table("films").where("film_id = 1").first().title == ("kept" + " " * 300)[:255]
