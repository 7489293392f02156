"""Versions of films, and films with similar casts."""

from __future__ import annotations

import pytest

from marquee.plans import history
from marquee.schema import FILMS, SOURCE_CHANGES
from marquee.sources.tables import read_table
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_matches_sql_whatever_the_block(spark, request, folder):
    root = request.getfixturevalue(folder)
    want = duck(root).execute(history.FILM_HISTORY_SQL).fetchall()
    films, changes = read_table(spark, root, "films"), read_table(spark, root, "source_changes")
    assert_same_rows(history.film_history(films, changes).collect(), want)
    assert_same_rows(history.film_history(films, changes.unionByName(changes), block=7).collect(), want)


def test_history_of_one_film(spark):
    def row(title):
        return f'{{"film_id": 1, "title": "{title}", "release_date": null, "price": 2.50, "rating": null, "user_rating": null}}'

    # An invented log: the film is left as it was, renamed twice at once, deleted twice and brought back.
    log = [(1, 1, "upsert", "films", row("a")), (2, 1, "commit", None, None),
           (3, 2, "upsert", "films", row("b")), (4, 2, "upsert", "films", row("c")), (5, 2, "commit", None, None),
           (6, 3, "upsert", "films", row("never committed")), (7, 4, "delete", "films", row("c")), (8, 4, "commit", None, None),
           (9, 5, "delete", "films", row("c")), (10, 5, "commit", None, None),
           (11, 6, "upsert", "films", row("c")), (12, 6, "upsert", "films", None), (13, 6, "commit", None, None)]
    films = spark.sql("SELECT 1L film_id, 'a' title, date(null) release_date, 2.50BD price, string(null) rating, null user_rating")
    films = films.select(*[films[f.name].cast(f.dataType) for f in FILMS.schema.fields])
    for block in (1, 3, 100):
        got = history.film_history(films, spark.createDataFrame(log, SOURCE_CHANGES.schema), block)
        assert sorted((r.version, r.title, r.valid_from, r.valid_to) for r in got.collect()) == [
            (1, "a", None, 4), (2, "c", 4, 7), (3, "c", 11, None)]
