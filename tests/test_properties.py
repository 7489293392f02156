"""Properties of the ingest rules on generated request logs.

The bodies are made up for the test: valid, broken and edge-case JSON
mixed at random, with redeliveries.
"""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.plans import requests as RQ
from tests import brute as B

SCHEMA = "request_id bigint, received_at timestamp, payload string"

titles = st.one_of(st.text(max_size=12), st.just(" " * 300), st.just("x" * 256 + "   "), st.none(),
                   st.integers(-5, 5))
dates = st.sampled_from(["2020-01-05", "2021-02-30", "2020-1-5", "0000-01-01", "1999-12-31", None, 20200105])
prices = st.one_of(st.sampled_from(["12.99", "abc", " 1.5", None, True, 999.994, 999.995, -1.005, 1e9, 13]),
                   st.decimals(min_value=-1000, max_value=1000, allow_nan=False, places=3).map(float))
ratings = st.sampled_from(["G", "PG-13", "PG-13      ", "PG-13 (US)X", "", None, 7])
scores = st.sampled_from([0.94, 0.95, 4.45, 5.04, 5.05, 9.95, 3, "4.5", None, False])


@st.composite
def film_body(draw):
    fields = {"title": titles, "release_date": dates, "price": prices, "rating": ratings,
              "user_rating": scores}
    body = {}
    for key, strategy in fields.items():
        if draw(st.integers(0, 9)) > 0:
            body[key] = draw(strategy)
    if draw(st.booleans()):
        body["source"] = "feed"
    text = json.dumps(body)
    damage = draw(st.integers(0, 9))
    if damage == 0:
        text = text[: max(1, len(text) // 2)]
    elif damage == 1:
        text = draw(st.sampled_from(["{}", "[]", "null", '"film"', "", '{"title": "a", "title": "b"}']))
    return text


logs = st.lists(film_body(), min_size=1, max_size=25)


@settings(max_examples=6, deadline=None)
@given(logs, st.integers(0, 3))
def test_films_judge_matches_sequential_rules(spark, bodies, copies):
    rows = [(i + 1, None, b) for i, b in enumerate(bodies)]
    rows += rows[:copies]  # redeliveries of the first requests
    log = spark.createDataFrame(rows, SCHEMA)
    got = {r.request_id: (r.outcome, r.title, r.release_date, r.price, r.rating, r.user_rating)
           for r in RQ.judge_films(log.repartition(3)).collect()}
    expected = {}
    for rid, _ts, payload in rows:
        oc, v = B.judge_film(payload)
        expected[rid] = (oc,) + (tuple(v[k] for k in B.FILM_FIELDS) if v else (None,) * 5)
    assert got == expected
    assert len(got) == len(bodies)  # every distinct request has exactly one outcome


link_ids = st.one_of(st.integers(1, 6), st.sampled_from(["3", "x", None, 2.5, 2.0, -1, True, 10**20]))


@st.composite
def link_body(draw):
    body = {}
    if draw(st.integers(0, 9)) > 0:
        body["film_id"] = draw(link_ids)
    if draw(st.integers(0, 9)) > 0:
        body["actor_id"] = draw(link_ids)
    return json.dumps(body) if draw(st.integers(0, 9)) else '{"film_id": 1'


@settings(max_examples=6, deadline=None)
@given(st.lists(link_body(), min_size=1, max_size=30))
def test_links_batch_equals_one_at_a_time(spark, bodies):
    rows = [(i + 1, None, b) for i, b in enumerate(bodies)]
    log = spark.createDataFrame(rows, SCHEMA)
    films = spark.createDataFrame([(i,) for i in (1, 2, 3, 4)], "film_id bigint")
    actors = spark.createDataFrame([(i,) for i in (1, 2, 3, 5)], "actor_id bigint")
    stored = spark.createDataFrame([(1, 1), (2, 3)], "film_id bigint, actor_id bigint")
    got = {r.request_id: (r.outcome, (r.film_id, r.actor_id) if r.outcome == "accepted" else None)
           for r in RQ.judge_links(log, films, actors, stored).collect()}
    expected = B.judge_links([(rid, p) for rid, _t, p in rows], {1, 2, 3, 4}, {1, 2, 3, 5}, {(1, 1), (2, 3)})
    assert got == expected
