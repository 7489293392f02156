"""Plan shape: pushdown, pruning, no Python in the hot path, balanced joins."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.operators.constraints import assign_dense_ids
from marquee.plans import analytics, ingest, models
from marquee.plans import requests as RQ
from marquee.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_title_filter_and_pruning_reach_the_scan(spark, sf01):
    plan = _plan(models.specific_movie_query(spark, sf01))
    assert "PushedFilters: [IsNotNull(title), EqualTo(title,Lanterns Over Halden)]" in plan
    plan = _plan(analytics.status_mapping_query(spark, sf01))
    assert "ReadSchema: struct<o_orderkey:bigint,o_orderstatus:string>" in plan


def test_no_python_udfs_in_plans(spark, sf01):
    frames = [models.film_ratings_query(spark, sf01),
              RQ.judge_films(read_table(spark, sf01, "film_requests")),
              RQ.judge_links(read_table(spark, sf01, "link_requests"), read_table(spark, sf01, "films"),
                             read_table(spark, sf01, "actors"), read_table(spark, sf01, "film_actors"))]
    for df in frames:
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-10**12, max_value=10**12), min_size=1, max_size=300, unique=True),
       st.integers(min_value=0, max_value=10**6))
def test_dense_ids_are_ranks(spark, ids, start):
    df = spark.createDataFrame([(i,) for i in ids], "k bigint").repartition(5)
    got = {r.k: r.n for r in assign_dense_ids(df, "k", start, "n").collect()}
    assert got == {k: start + i + 1 for i, k in enumerate(sorted(ids))}


def test_ingest_summaries(spark, sf001):
    ingestor = ingest.ingest_all(spark, sf001)
    outcomes = ingest.all_outcomes(ingestor)
    summary = ingest.outcome_summary(outcomes).collect()
    volume = ingest.daily_volume(outcomes).collect()
    per_route = {}
    for r in summary:
        per_route[r.route] = per_route.get(r.route, 0) + r.requests
    for route, table in (("films", "film_requests"), ("actors", "actor_requests"), ("film_actors", "link_requests")):
        assert per_route[route] == read_table(spark, sf001, table).select("request_id").distinct().count()
        assert sum(r.requests for r in volume if r.route == route) == per_route[route]
    days = read_table(spark, sf001, "film_requests").select(F.to_date("received_at").alias("d")).distinct().count()
    assert len([r for r in volume if r.route == "films"]) == days
    report = {(r.route, r.reason): r.requests for r in ingest.quarantine_report(ingestor).collect()}
    rejected = {(r.route, r.outcome): r.requests for r in summary if r.outcome != "accepted"}
    assert report == rejected


def test_models_read_each_table_once(spark, sf001):
    def scans(df, table):
        return sum("FileScan" in line and f"/{table}.parquet" in line for line in _plan(df).splitlines())

    for query in (models.join_link_actors_query, models.film_ratings_query):
        assert scans(query(spark, sf001), "film_actors") == 1
    for query in (models.films_without_cast_query, models.film_rating_stats_query, models.join_film_links_query):
        assert scans(query(spark, sf001), "films") == 1
