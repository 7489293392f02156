"""The staging models and the film_ratings mart."""

from __future__ import annotations

from decimal import Decimal

import pytest

from marquee.plans import models
from tests.conftest import assert_same_rows, duck

FILMS = "film_id bigint, title string, release_date date, price decimal(5,2), rating string, user_rating decimal(2,1)"

MODEL_SQL = [
    (models.film_ratings_query, models.FILM_RATINGS_SQL),
    (models.films_view_query, models.FILMS_VIEW_SQL),
    (models.actors_view_query, models.ACTORS_VIEW_SQL),
    (models.film_actors_view_query, models.FILM_ACTORS_VIEW_SQL),
    (models.join_film_links_query, models.JOIN_FILM_LINKS_SQL),
    (models.join_link_actors_query, models.JOIN_LINK_ACTORS_SQL),
    (models.join_back_cast_query, models.JOIN_BACK_CAST_SQL),
    (models.cast_string_agg_query, models.CAST_STRING_AGG_SQL),
    (models.actor_count_query, models.ACTOR_COUNT_SQL),
    (models.film_rating_stats_query, models.FILM_RATING_STATS_SQL),
    (models.films_without_cast_query, models.FILMS_WITHOUT_CAST_SQL),
    (models.specific_movie_query, models.SPECIFIC_MOVIE_SQL),
]


@pytest.mark.parametrize("query,sql", MODEL_SQL, ids=[q.__name__ for q, _ in MODEL_SQL])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_model_matches_sql(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(query(spark, root).collect(), duck(root).execute(sql).fetchall())


def test_film_ratings_sorted_and_one_row_per_film(spark, sf01):
    rows = models.film_ratings_query(spark, sf01).collect()
    ids = [r.film_id for r in rows]
    assert ids == sorted(ids) and len(ids) == len(set(ids))
    assert models.order_by_key_query(spark, sf01).collect() == sorted(
        models.order_by_key_query(spark, sf01).collect(), key=lambda r: r.film_id)


def _tiny(spark):
    films = spark.createDataFrame([
        (1, "A", None, None, None, Decimal("4.5")),
        (2, "B", None, None, None, Decimal("4.4")),
        (3, "C", None, None, None, Decimal("4.0")),
        (4, "D", None, None, None, Decimal("3.9")),
        (5, "E", None, None, None, Decimal("3.0")),
        (6, "F", None, None, None, Decimal("2.9")),
        (7, "G", None, None, None, None),
    ], FILMS)
    actors = spark.createDataFrame([(1, "Zed"), (2, "Ann"), (3, "Ann"), (4, "Comma, Name")],
                                   "actor_id bigint, actor_name string")
    links = spark.createDataFrame([(1, 3), (1, 1), (1, 2), (2, 99), (3, 4), (3, 4), (42, 1)],
                                  "film_id bigint, actor_id bigint")
    return films, links, actors


def test_film_ratings_edge_cases(spark):
    films, links, actors = _tiny(spark)
    rows = {r.film_id: r for r in models.film_ratings(films, links, actors).collect()}
    assert [rows[i].rating_category for i in range(1, 8)] == [
        "Excellent", "Good", "Good", "Average", "Average", "Poor", "Poor"]
    assert rows[1].actors == "Zed, Ann, Ann"            # actor_id order, repeats kept
    assert rows[2].actors is None                       # only a link to a missing actor
    assert rows[3].actors == "Comma, Name, Comma, Name"  # a repeated link counts twice
    assert rows[4].actors is None and 42 not in rows    # no links; orphan link ignored


def test_actor_count_and_stats_edge_cases(spark):
    films, links, actors = _tiny(spark)
    stats = {r.film_id: r for r in models.film_rating_stats(films, links).collect()}
    assert stats[1].actor_count == 3 and stats[2].actor_count == 1 and stats[4].actor_count == 0
    assert stats[7].average_rating is None and stats[1].average_rating == 4.5
    without = {r.film_id: r.links for r in models.films_without_cast(films, links, actors).collect()}
    assert without == {2: 1, 4: 0, 5: 0, 6: 0, 7: 0}


def test_specific_movie_is_exact(spark):
    films = spark.createDataFrame([
        (1, "Lanterns Over Halden", None, None, None, None),
        (2, "lanterns over halden", None, None, None, None),
        (3, "Lanterns Over Halden ", None, None, None, None),
        (4, "It's", None, None, None, None),
        (5, "Lanterns Over Halden", None, None, None, None),
    ], FILMS)
    assert sorted(r.film_id for r in models.specific_movie(films, "Lanterns Over Halden").collect()) == [1, 5]
    assert [r.film_id for r in models.specific_movie(films, "It's").collect()] == [4]


def test_published_view_matches_the_model(spark, sf01):
    from marquee.plans import publish
    via_view = publish.film_ratings_view_query(spark, sf01).collect()
    direct = models.film_ratings_query(spark, sf01).collect()
    assert via_view == direct


def test_link_joins_with_hot_keys(spark):
    films, links, actors = _tiny(spark)
    got = sorted(map(tuple, models.join_film_links(films, links).collect()), key=repr)
    plain = sorted(map(tuple, films.select("film_id", "title").join(links, "film_id", "left").collect()), key=repr)
    assert got == plain
    got = sorted(map(tuple, models.join_link_actors(links, actors).collect()), key=repr)
    plain = sorted(map(tuple, links.join(actors, "actor_id", "left")
                       .select("film_id", "actor_id", "actor_name").collect()), key=repr)
    assert got == plain
