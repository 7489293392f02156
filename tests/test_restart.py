"""A destination keeps its state when the process that wrote it is gone."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from marquee.plans import analytics
from marquee.sources import replicate
from marquee.sources.destination import Destination
from marquee.sources.tables import read_table
from marquee.streaming import ingest_stream as S
from marquee.streaming.mart import MART

HERE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
START = """
import os, sys
from pyspark.sql import SparkSession, functions as F
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").config("spark.checkpoint.dir", sys.argv[2] + "/ckpt").getOrCreate())
from marquee.plans.ingest import Ingestor
from marquee.sources import replicate
from marquee.sources.destination import Destination
from marquee.sources.tables import read_table
from marquee.streaming import ingest_stream as S
from marquee.streaming.mart import MART
root, work = sys.argv[1:3]
dest = Destination(spark, "catalogue", work + "/dest")
"""


def in_new_process(root: str, work: str, body: str) -> str:
    """The last line that ``body`` prints in a process of its own."""
    env = os.environ | {"PYTHONPATH": HERE}
    done = subprocess.run([sys.executable, "-c", START + body, root, work], env=env, cwd=work, timeout=300,
                          capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-3000:]
    return done.stdout.strip().splitlines()[-1]


def test_load_and_ingest_survive_a_restart(sf001):
    work = tempfile.mkdtemp(prefix="restart-")
    load = "print([tuple(r) for r in replicate.replicate_once(replicate.read_sources(spark, root), dest).collect()])"
    first, second = in_new_process(sf001, work, load), in_new_process(sf001, work, load)
    assert "True" in first and second == first.replace("True", "False")
    ingest = """
Ingestor(dest).run("films", read_table(spark, root, "film_requests"), "{}")
print(dest.count("films"))"""
    assert in_new_process(sf001, work, ingest.format("a")) == in_new_process(sf001, work, ingest.format("b"))


def test_stream_survives_a_restart(sf001):
    work = tempfile.mkdtemp(prefix="restart-")
    # One made-up request, then the same request delivered again in a second file.
    step = """
if not dest.exists("actors"):
    dest.load("actors", read_table(spark, root, "actors").limit(0))
row = spark.createDataFrame([(1, '{"actor_name": "Ann"}')], "request_id bigint, payload string")
row.withColumn("received_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(work + "/log")
S.stream_ingest_table(spark, "actors", work + "/log", dest, work + "/stream")
print(dest.count("actors"))"""
    assert [in_new_process(sf001, work, step) for _ in range(2)] == ["1", "1"]


def test_two_logs_land_in_one_destination(spark):
    work, dest = tempfile.mkdtemp(prefix="logs-"), Destination.fresh(spark, "two-logs")
    dest.load("actors", spark.createDataFrame([], "actor_id bigint, actor_name string"))
    for k in (1, 2):
        rows = spark.createDataFrame([(k, f'{{"actor_name": "Made up {k}"}}')], "request_id bigint, payload string")
        rows.withColumn("received_at", F.current_timestamp()).write.parquet(f"{work}/log{k}")
        S.stream_ingest_table(spark, "actors", f"{work}/log{k}", dest, f"{work}/stream{k}")
    assert sorted(r.actor_name for r in dest.table("actors").collect()) == ["Made up 1", "Made up 2"]


def test_parallel_writers_keep_all_partitions(spark):
    dest = Destination.fresh(spark, "parallel")
    schema = spark.createDataFrame([], "n bigint, part string").schema
    dest.create("counts", schema, partition_by=("part",))
    frames = [spark.createDataFrame([(i, f"p{i}")], schema) for i in range(18)]
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(lambda df: dest.insert(df, "counts", overwrite=True), frames))
    assert dest.table("counts").count() == 18


def test_failed_refresh_leaves_no_marker(spark):
    dest, good = Destination.fresh(spark, "marker"), spark.createDataFrame([(1,)], "id bigint")
    replicate.replicate_all_tables({"a": good, "b": good}, dest)
    broken = good.select(F.raise_error(F.lit("lost")).cast("bigint").alias("id"))
    with pytest.raises(replicate.LoadError):
        replicate.replicate_all_tables({"a": good, "b": broken}, dest)
    assert not dest.has_marker(replicate.LOADED_MARKER)
    assert {r.loaded for r in replicate.replicate_once({"a": good, "b": good}, dest).collect()} == {True}


def test_mart_follows_new_cast_links(spark, sf001):
    dest = Destination.fresh(spark, "mart")
    for name in ("films", "film_actors", "actors"):
        dest.load(name, read_table(spark, sf001, name))
    S.refresh_mart(dest)
    film = dest.table("films").join(dest.table("film_actors"), "film_id", "left_anti").first().film_id
    actor = dest.table("actors").first()
    dest.insert(spark.createDataFrame([(film, actor.actor_id)], dest.table("film_actors").schema), "film_actors")
    S.refresh_mart(dest)
    mart = dest.table(MART)
    assert mart.where(F.col("film_id") == film).first().actors == actor.actor_name
    assert mart.count() == mart.select("film_id").distinct().count() == dest.count("films")


def test_cast_drift_finds_a_stale_list(spark):
    def side(name):
        return (spark.createDataFrame([(1, "A"), (2, "B")], "film_id bigint, title string"),
                spark.createDataFrame([(1, 7), (2, 8)], "film_id bigint, actor_id bigint"),
                spark.createDataFrame([(7, name), (8, "Bo")], "actor_id bigint, actor_name string"))

    assert [tuple(r) for r in analytics.cast_drift(side("New"), side("Old")).collect()] == [(1, "New", "Old")]
    assert analytics.cast_drift(side("New"), side("New")).isEmpty()
    assert analytics.cast_drift(side("New"), tuple(t.limit(0) for t in side("Old"))).isEmpty()
