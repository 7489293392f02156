"""Streaming ingest: restarts, redeliveries and replays change nothing."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from marquee.plans import ingest as I
from marquee.plans import models
from marquee.schema import FILM_COLUMNS
from marquee.sources.destination import Destination
from marquee.sources.tables import read_table
from marquee.streaming import ingest_stream as S
from marquee.streaming.mart import MART


def _split_log(spark, log, folder, parts=4):
    """Write the log as ``parts`` files; each later file also redelivers a
    few requests of the one before it."""
    ids = [r.request_id for r in log.select("request_id").distinct().orderBy("request_id").collect()]
    bounds = [ids[len(ids) * k // parts] for k in range(parts)] + [ids[-1] + 1]
    paths = []
    for k in range(parts):
        chunk = log.where((F.col("request_id") >= bounds[k]) & (F.col("request_id") < bounds[k + 1]))
        if k > 0:
            prev = log.where((F.col("request_id") >= bounds[k - 1]) & (F.col("request_id") < bounds[k]))
            chunk = chunk.unionByName(prev.orderBy("request_id").limit(3))
        path = os.path.join(folder, f"part-{k}")
        chunk.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _dest(spark, root, tables):
    dest = Destination.fresh(spark, "stream-test")
    for t in tables:
        dest.load(t, read_table(spark, root, t))
    return dest


def _land(src_dirs, landing):
    """Move written part files into the watched folder, one file per part."""
    os.makedirs(landing, exist_ok=True)
    for d in src_dirs:
        for name in os.listdir(d):
            if name.endswith(".parquet"):
                os.rename(os.path.join(d, name), os.path.join(landing, f"{os.path.basename(d)}-{name}"))


def test_stream_with_restart_equals_batch(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    log = read_table(spark, sf001, "actor_requests")
    parts = _split_log(spark, log, scratch)
    landing = os.path.join(scratch, "landing")
    dest = _dest(spark, sf001, ("actors",))
    ckpt = os.path.join(scratch, "ckpt")
    _land(parts[:2], landing)
    S.stream_ingest_table(spark, "actors", landing, dest, ckpt, max_files_per_trigger=1)
    _land(parts[2:], landing)  # the job stopped; more files arrive; it restarts
    final = S.stream_ingest_table(spark, "actors", landing, dest, ckpt, max_files_per_trigger=1)

    batch = _dest(spark, sf001, ("actors",))
    I.Ingestor(batch).run("actors", log, "once")
    expected = batch.table("actors")
    base = read_table(spark, sf001, "actors")
    top = base.agg(F.max("actor_id")).first()[0]
    got_names = sorted((r.actor_name,) for r in final.where(F.col("actor_id") > top).collect())
    exp_names = sorted((r.actor_name,) for r in expected.where(F.col("actor_id") > top).collect())
    assert got_names == exp_names
    ids = [r.actor_id for r in final.collect()]
    assert len(ids) == len(set(ids))
    assert final.where(F.col("actor_id") <= top).count() == base.count()


def test_replayed_batch_writes_nothing_twice(spark, sf001):
    dest = _dest(spark, sf001, ("films", "actors", "film_actors"))
    ingestor = I.Ingestor(dest)
    log = read_table(spark, sf001, "link_requests")
    ingestor.judge_load_by_name("film_actors", log, "stream-7")
    ingestor.apply_load_by_name("film_actors", "stream-7")
    after = dest.table("film_actors").count()
    # the same batch again, as after a failure between the sink write and the commit
    ingestor.judge_load_by_name("film_actors", log, "stream-7")
    ingestor.apply_load_by_name("film_actors", "stream-7")
    assert dest.table("film_actors").count() == after
    pairs = dest.table("film_actors")
    assert pairs.count() == pairs.distinct().count() + (
        read_table(spark, sf001, "film_actors").count() - read_table(spark, sf001, "film_actors").distinct().count())


def test_stream_refresh_mart_equals_batch(spark, sf001):
    dest = _dest(spark, sf001, ("films", "actors", "film_actors"))
    scratch = tempfile.mkdtemp(prefix="stream-mart-", dir="/tmp")
    mart = S.stream_ingest_refresh(spark, f"{sf001}/film_requests.parquet", dest, os.path.join(scratch, "ckpt"))
    batch = _dest(spark, sf001, ("films", "actors", "film_actors"))
    I.Ingestor(batch).run("films", read_table(spark, sf001, "film_requests"), "once")
    expected = models.film_ratings(batch.table("films"), batch.table("film_actors"), batch.table("actors"))
    cols = FILM_COLUMNS[1:] + ["rating_category", "actors"]
    assert sorted(map(tuple, mart.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, expected.select(*cols).collect()), key=repr)
    ids = [r.film_id for r in mart.collect()]
    assert ids == sorted(ids)


def test_outcome_counts_stream(spark, sf001):
    counts = {(r.route, r.outcome): r.requests for r in S.stream_outcome_counts_query(spark, sf001).collect()}
    dest = _dest(spark, sf001, ("films", "actors", "film_actors"))
    ingestor = I.Ingestor(dest, apply=False)
    expected = {}
    for route, table in (("films", "film_requests"), ("actors", "actor_requests"), ("film_actors", "link_requests")):
        for r in ingestor.run(route, read_table(spark, sf001, table), "once").groupBy("outcome").count().collect():
            expected[(route, r.outcome)] = r["count"]
    assert counts == expected


def test_failed_refresh_keeps_inserts(spark, sf001, monkeypatch):
    dest = _dest(spark, sf001, ("films", "actors", "film_actors"))
    real = S.refresh_mart
    calls = {"n": 0}

    def flaky(d, mart=MART):
        calls["n"] += 1
        if calls["n"] == 2:  # the refresh right after the first batch fails
            raise RuntimeError("refresh failed")
        real(d, mart)

    monkeypatch.setattr(S, "refresh_mart", flaky)
    scratch = tempfile.mkdtemp(prefix="stream-flaky-", dir="/tmp")
    mart = S.stream_ingest_refresh(spark, f"{sf001}/film_requests.parquet", dest, os.path.join(scratch, "ckpt"))
    assert calls["n"] >= 3
    films = dest.table("films")
    assert mart.count() == films.count()
    assert films.count() > read_table(spark, sf001, "films").count()


def test_link_stream_with_restart_equals_batch(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-links-", dir="/tmp")
    log = read_table(spark, sf001, "link_requests")
    parts = _split_log(spark, log, scratch, parts=3)
    landing = os.path.join(scratch, "landing")
    dest = _dest(spark, sf001, ("films", "actors", "film_actors"))
    ckpt = os.path.join(scratch, "ckpt")
    _land(parts[:1], landing)
    S.stream_ingest_table(spark, "film_actors", landing, dest, ckpt, max_files_per_trigger=1)
    _land(parts[1:], landing)
    final = S.stream_ingest_table(spark, "film_actors", landing, dest, ckpt, max_files_per_trigger=1)
    batch = _dest(spark, sf001, ("films", "actors", "film_actors"))
    I.Ingestor(batch).run("film_actors", log, "once")
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, batch.table("film_actors").collect()))
