"""The change log stream and the mart it keeps, however the log is cut."""

from __future__ import annotations

import json
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from marquee.plans import ingest, models
from marquee.schema import SOURCE_TABLES, SPECS
from marquee.sources.destination import Destination
from marquee.sources.tables import read_table
from marquee.streaming import change_stream, mart
from tests.conftest import assert_same_rows


def copied(spark, root):
    dest = Destination.fresh(spark, "changes-test")
    for spec in SOURCE_TABLES:
        dest.load(spec.name, read_table(spark, root, spec.name))
    return dest


def replayed(tables, changes):
    """The tables as dictionaries after all committed changes, in log order."""
    commits = {c.txn_id for c in changes if c.op == "commit"}
    for c in sorted(set(changes), key=lambda c: c.change_id):
        if c.txn_id in commits and c.op != "commit" and c.table_name and c.row:
            row, spec = json.loads(c.row), SPECS[c.table_name]
            key = tuple(row[k] for k in spec.primary_key)
            tables[c.table_name].pop(key, None)
            if c.op == "upsert":
                tables[c.table_name][key] = tuple(row[k] for k in spec.columns)
    return tables


def test_stream_equals_replaying_the_log(spark, sf001):
    log = read_table(spark, sf001, "source_changes")
    changes = log.collect()
    random.Random(3).shuffle(changes)
    folder, dest = tempfile.mkdtemp(prefix="changes-"), copied(spark, sf001)
    before = {s.name: {tuple(r[k] for k in s.primary_key): tuple(r) for r in dest.table(s.name).collect()} for s in SOURCE_TABLES}
    for part in range(3):
        # Each run stops once it has drained the folder, and starts again from its checkpoint.
        spark.createDataFrame(changes[part::3], log.schema).coalesce(1).write.mode("append").parquet(f"{folder}/log")
        got = change_stream.stream_replicate_changes(spark, f"{folder}/log", dest, f"{folder}/checkpoint")
    want = replayed(before, changes)
    for spec in SOURCE_TABLES:
        stored = dest.table(spec.name).select(*[F.col(c).cast("string") for c in spec.columns]).collect()
        rows = [tuple(None if v is None else str(v) for v in row) for row in want[spec.name].values()]
        number = {"price", "user_rating"}
        shown = [[tuple(float(v) if v and c in number else v for c, v in zip(spec.columns, r)) for r in side] for side in (stored, rows)]
        assert sorted(shown[0], key=repr) == sorted(shown[1], key=repr), spec.name
    whole = models.film_ratings(dest.table("films"), dest.table("film_actors"), dest.table("actors"))
    assert_same_rows(got.collect(), whole.collect())
    # A batch that is replayed changes nothing.
    load = dest.table(change_stream.LOG).first().load_id
    rows = dest.table(change_stream.LOG).where(F.col("load_id") == load).select(*log.columns).collect()
    change_stream.apply_batch(spark.createDataFrame(rows, log.schema), dest, load)
    mart.refresh_mart(dest)
    assert_same_rows(mart.read_mart(dest).collect(), whole.collect())


def test_new_mart_is_written_in_one_pass(spark, sf001, monkeypatch):
    dest = copied(spark, sf001)
    monkeypatch.setattr(mart, "materialize", lambda df, label: pytest.fail(f"{label} written besides the mart"))
    mart.refresh_mart(dest)
    whole = models.film_ratings(dest.table("films"), dest.table("film_actors"), dest.table("actors"))
    assert_same_rows(mart.read_mart(dest).collect(), whole.collect())


def test_refresh_reads_only_changed_films_and_catches_up(spark, sf001, monkeypatch):
    dest = copied(spark, sf001)
    mart.refresh_mart(dest)
    schema = "film_id bigint, load_id string"
    dest.create("changed", spark.createDataFrame([], schema).schema, partition_by=("load_id",))
    first, second = [r.film_id for r in dest.table("films").orderBy("film_id").limit(2).collect()]
    dest.insert(dest.table("films").withColumn("title", F.lit("new")), "films", overwrite=True)
    for film, load in ((first, "a"), (second, "b")):
        # The refresh after the first load was missed.
        mart.note_changes(dest, "changed", load)
        dest.insert(spark.createDataFrame([(film, load)], schema), "changed")
    seen, build = [], models.film_ratings
    monkeypatch.setattr(models, "film_ratings", lambda films, *rest: (seen.append(films), build(films, *rest))[1])
    mart.refresh_mart(dest)
    assert {r.film_id for r in mart.read_mart(dest).where("title = 'new'").collect()} == {first, second}
    plan = seen[0]._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(film_id,0), LessThanOrEqual(film_id,99999)" in plan
    assert not mart.refresh_is_due(dest)
    mart.refresh_mart(dest)
    assert mart.read_mart(dest).where("title != 'new'").isEmpty()


def test_small_load_reads_neither_target_nor_log(spark, sf001, monkeypatch):
    dest = copied(spark, sf001)
    ingestor, log = ingest.Ingestor(dest), read_table(spark, sf001, "film_requests")
    middle = log.agg(F.percentile_approx("request_id", 0.5)).first()[0]
    ingestor.run("films", log.where(F.col("request_id") < middle), "first")
    scanned, largest = [], ingest.max_key
    monkeypatch.setattr(ingest, "max_key", lambda df, column: (scanned.extend(df.inputFiles()), largest(df, column))[1])
    later = log.where(F.col("request_id") >= middle)
    earlier = ingestor._judged_before(ingest.FILM_ROUTE, later, "second")
    assert "FileScan" not in earlier._jdf.queryExecution().executedPlan().toString()
    ingestor.run("films", later, "second")
    assert scanned and all("load_id=second" in path for path in scanned)
    # Requests delivered again, however late, count once, and ids go on without a gap.
    assert ingestor.run("films", log, "again").isEmpty()
    once = copied(spark, sf001)
    ingest.Ingestor(once).run("films", log, "whole")
    assert_same_rows(dest.table("films").collect(), once.table("films").collect())
    # Films that others add are noticed.
    dest.insert(dest.table("films").limit(1).withColumn("film_id", F.lit(10**9)), "films")
    assert dest.last_id("films") is None


@pytest.mark.parametrize("wins", ["upsert", "delete"])
def test_late_change_of_a_committed_transaction(spark, wins):
    dest = Destination.fresh(spark, "late-change")
    for spec in SOURCE_TABLES:
        dest.create(spec.name, spec.schema)
    dest.create(change_stream.LOG, change_stream._LOG_SCHEMA, partition_by=("load_id",))
    dest.create(change_stream.CHANGED_FILMS, change_stream._FILMS_SCHEMA, partition_by=("load_id",))
    # Rows made up for the test.
    row, lower, higher = '{"actor_id": 1, "actor_name": "Ann"}', *((1, 5) if wins == "upsert" else (5, 1))
    batches = [[(9, 1, "commit", None, None), (lower, 1, "delete", "actors", '{"actor_id": 1}')],
               [(higher, 1, "upsert", "actors", row), (7, 2, "upsert", "actors", row.replace("Ann", "Never"))]]
    for number, batch in enumerate(batches):
        change_stream.apply_batch(spark.createDataFrame(batch, SPECS["source_changes"].schema), dest, f"b{number}")
    assert [r.actor_name for r in dest.table("actors").collect()] == (["Ann"] if wins == "upsert" else [])
