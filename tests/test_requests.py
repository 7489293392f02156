"""Request parsing, coercion and constraint rules against a brute force."""

from __future__ import annotations

from decimal import Decimal

import pytest

from marquee.plans import request_rules as R
from marquee.plans import requests as RQ
from marquee.sources.tables import read_table
from tests import brute as B
from tests.conftest import duck


def _logs(root):
    con = duck(root)
    get = lambda t: dict(con.execute(f"SELECT request_id, payload FROM {t}").fetchall())
    films = {r[0] for r in con.execute("SELECT film_id FROM films").fetchall()}
    actors = {r[0] for r in con.execute("SELECT actor_id FROM actors").fetchall()}
    pairs = {tuple(r) for r in con.execute("SELECT film_id, actor_id FROM film_actors").fetchall()}
    return get("film_requests"), get("actor_requests"), get("link_requests"), films, actors, pairs


@pytest.fixture(scope="module", params=["sf01", "odd"])
def logs(request):
    root = request.getfixturevalue(request.param)
    return root, _logs(root)


def _by_id(rows):
    return {r[0]: tuple(r[1:]) for r in rows}


def test_request_parse(spark, logs):
    root, (fr, *_rest) = logs
    exp = {}
    for rid, p in fr.items():
        st, o = B.parse(p)
        exp[rid] = (st,) + tuple((B.text(o.get(k)) if st == "ok" else None) for k in B.FILM_FIELDS)
    assert _by_id(R.request_parse_query(spark, root).collect()) == exp


def test_required_and_single_rules(spark, logs):
    root, (fr, *_rest) = logs
    req, dates, prices, titles, nulls, checks = {}, {}, {}, {}, {}, {}
    for rid, p in fr.items():
        st, o = B.parse(p)
        if st == "ok":
            req[rid] = (next((k for k in B.FILM_FIELDS if k not in o), None),)
            if "title" in o:
                nulls[rid] = (o["title"] is None,)
        if not B.is_object(p):
            continue
        d = o.get("release_date")
        if isinstance(d, str) and not isinstance(d, B._Num):
            dates[rid] = (d, B.iso_date(d))
        if o.get("price") is not None:
            v = B.to_decimal(o["price"], 5, 2)
            prices[rid] = (v, v is not None)
        t = o.get("title")
        if isinstance(t, str) and not isinstance(t, B._Num):
            titles[rid] = (B.fit(t, 255), B.too_long(t, 255))
        if "user_rating" in o:
            v = B.to_decimal(o["user_rating"], 2, 1)
            if o["user_rating"] is None or v is not None:
                checks[rid] = (v, v is None or Decimal(1) <= v <= Decimal(5))
    assert _by_id(R.required_fields_query(spark, root).collect()) == req
    assert _by_id(R.parse_iso_date_query(spark, root).collect()) == dates
    assert _by_id(R.coerce_decimal_query(spark, root).collect()) == prices
    assert _by_id(R.enforce_varchar_query(spark, root).collect()) == titles
    assert _by_id(R.enforce_not_null_query(spark, root).collect()) == nulls
    assert _by_id(R.enforce_check_query(spark, root).collect()) == checks


def test_link_key_rules(spark, logs):
    root, (_fr, _ar, lr, films, actors, pairs) = logs
    pk, fk, seen = {}, {}, set()
    for rid, p in sorted(lr.items()):
        st, o = B.parse(p)
        if not B.is_object(p):
            continue
        f, a = o.get("film_id"), o.get("actor_id")
        if B.whole(f) is not None and B.whole(a) is not None:
            pair = (B.whole(f), B.whole(a))
            pk[rid] = pair + (pair in pairs or pair in seen,)
            seen.add(pair)
        if "film_id" in o and "actor_id" in o and (f is None or B.whole(f) is not None) \
                and (a is None or B.whole(a) is not None):
            wf, wa = B.whole(f), B.whole(a)
            mf, ma = wf is not None and wf not in films, wa is not None and wa not in actors
            fk[rid] = (wf, wa, mf, ma, mf or ma)
    assert _by_id(R.enforce_primary_key_query(spark, root).collect()) == pk
    assert _by_id(R.enforce_foreign_key_query(spark, root).collect()) == fk


def test_serial_keys(spark, logs):
    root, (_fr, ar, _lr, _f, actors, _p) = logs
    exp = {rid: (max(actors) + i + 1,) for i, rid in enumerate(sorted(ar))}
    assert _by_id(R.serial_keys_query(spark, root).collect()) == exp


def test_serial_keys_empty_target_and_rerun(spark):
    log = spark.createDataFrame([(30, None, "{}"), (10, None, "x"), (10, None, "x"), (20, None, "[]")],
                                "request_id bigint, received_at timestamp, payload string")
    empty = spark.createDataFrame([], "actor_id bigint")
    first = sorted(tuple(r) for r in R.serial_keys(log, empty, "actor_id").collect())
    assert first == [(10, 1), (20, 2), (30, 3)]
    assert sorted(tuple(r) for r in R.serial_keys(log, empty, "actor_id").collect()) == first


def test_judges_match_brute_force(spark, logs):
    root, (fr, ar, lr, films, actors, pairs) = logs
    got = {r.request_id: (r.outcome, r.title, r.release_date, r.price, r.rating, r.user_rating)
           for r in RQ.judge_films(read_table(spark, root, "film_requests")).collect()}
    exp = {}
    for rid, p in fr.items():
        oc, v = B.judge_film(p)
        exp[rid] = (oc,) + (tuple(v[k] for k in B.FILM_FIELDS) if v else (None,) * 5)
    assert got == exp
    got = {r.request_id: (r.outcome, r.actor_name)
           for r in RQ.judge_actors(read_table(spark, root, "actor_requests")).collect()}
    assert got == {rid: B.judge_actor(p) for rid, p in ar.items()}
    got = {r.request_id: (r.outcome, (r.film_id, r.actor_id) if r.outcome == "accepted" else None)
           for r in RQ.judge_links(read_table(spark, root, "link_requests"), read_table(spark, root, "films"),
                                   read_table(spark, root, "actors"),
                                   read_table(spark, root, "film_actors")).collect()}
    assert got == B.judge_links(list(lr.items()), films, actors, pairs)


# Bodies below are made up for the test: each probes one rule.
FILM_EDGES = [
    ('{"title": "T", "release_date": "2020-01-05", "price": null, "rating": "R", "user_rating": 3}', "accepted"),
    ('{"title": "T", "release_date": "2020-01-05", "rating": "R", "user_rating": 3}', "missing_field"),
    ('{"title": "T", "release_date": "2020-01-05", "price": 1, "rating": "R", "user_rating": 3, "x": [1]}', "accepted"),
    ('{"title": "T", "release_date": "2020-01-05", "price": 1, "rating": "R", "user_rating": 0.94}', "check"),
    ('{"title": "T", "release_date": "2020-01-05", "price": 1, "rating": "R", "user_rating": 0.95}', "accepted"),
    ('{"title": "T", "release_date": "2020-01-05", "price": 1, "rating": "R", "user_rating": 5.04}', "accepted"),
    ('{"title": "T", "release_date": "2020-01-05", "price": 1, "rating": "R", "user_rating": 5.05}', "check"),
    ('{"title": "T", "release_date": "2020-01-05", "price": 1, "rating": "R", "user_rating": 9.95}', "bad_number"),
    ('{"title": "T", "release_date": "2020-01-05", "price": 999.995, "rating": "R", "user_rating": 3}', "bad_number"),
    ('{"title": "T", "release_date": "2020-01-05", "price": "abc", "rating": "R", "user_rating": 3}', "bad_number"),
    ('{"title": "T", "release_date": "2020-1-5", "price": 1, "rating": "R", "user_rating": 3}', "bad_date"),
    ('{"title": "T", "release_date": "2021-02-30", "price": 1, "rating": "R", "user_rating": 3}', "bad_date"),
    ('{"title": "T", "release_date": "0000-01-01", "price": 1, "rating": "R", "user_rating": 3}', "bad_date"),
    ('{"title": "T", "release_date": null, "price": 1, "rating": "R", "user_rating": 3}', "bad_date"),
    ('{"title": null, "release_date": "2020-01-05", "price": 1, "rating": "R", "user_rating": 3}', "not_null"),
    ('{"title": "T", "release_date": "2020-01-05", "price": 1, "rating": "PG-13      ", "user_rating": 3}', "accepted"),
    ('{"title": "T", "release_date": "2020-01-05", "price": 1, "rating": "PG-13 (US)X", "user_rating": 3}', "too_long"),
    ('{"title": "T", "title": "U", "release_date": "2020-01-05", "price": 1, "rating": "R", "user_rating": 3}', "malformed_json"),
    ('{"title": "T", "release_date": "2020-01-05"', "malformed_json"),
    ("{}", "empty_body"), ("[]", "empty_body"), ("null", "empty_body"), ('"film"', "empty_body"),
]


def test_film_rule_edges(spark):
    rows = [(i, None, p) for i, (p, _) in enumerate(FILM_EDGES)]
    log = spark.createDataFrame(rows, "request_id bigint, received_at timestamp, payload string")
    got = {r.request_id: r for r in RQ.judge_films(log).collect()}
    for i, (payload, outcome) in enumerate(FILM_EDGES):
        assert got[i].outcome == outcome, payload
        assert B.judge_film(payload)[0] == outcome, payload
    assert got[4].user_rating == Decimal("1.0") and got[5].user_rating == Decimal("5.0")
    assert got[15].rating == "PG-13     "


def test_text_after_a_body_and_odd_numbers_are_refused(spark):
    # Bodies made up for the test.
    film = '{"title": "T", "release_date": "2020-01-02", "price": %s, "rating": "G", "user_rating": 3}'
    log = spark.createDataFrame([
        (1, None, film % 1 + " x"), (2, None, film % 1 + "}"), (3, None, film % '"12.99\\n"'), (4, None, film % 12.99),
        (5, None, '{"x": {"title": 1.50}, "title": 1.5, "release_date": "2020-01-02", "price": 1, "rating": "G", "user_rating": 3}'),
    ], "request_id bigint, received_at timestamp, payload string")
    got = {r.request_id: r for r in RQ.judge_films(log).collect()}
    assert [got[i].outcome for i in range(1, 6)] == ["malformed_json", "malformed_json", "bad_number", "accepted", "accepted"]
    assert got[5].title == "1.5"
    ids = ['"1\\n"', "1.00000000001", "1e-12", "1e-25", "1.0"]
    links = spark.createDataFrame([(i, None, '{"film_id": %s, "actor_id": 1}' % x) for i, x in enumerate(ids)],
                                  "request_id bigint, received_at timestamp, payload string")
    one = spark.createDataFrame([(1, 1)], "film_id bigint, actor_id bigint")
    got = {r.request_id: r.outcome for r in RQ.judge_links(
        links, one.select("film_id"), one.select("actor_id"), one.limit(0)).collect()}
    assert [got[i] for i in range(5)] == ["bad_number"] * 4 + ["accepted"]


def test_numbers_stay_as_written(spark):
    # Bodies made up for the test.
    bodies = {
        '{"x": {"title": 1}, "title": 1.50}': "1.50",
        '{"title": 1E+9, "y": "\\"title\\": 2.0"}': "1E+9",
        '{"y": "a 7, \\\\", "z": [1.0, {"title": 3}], "title":-0.0}': "-0.0",
        '{"2": 1.10, "title" : 12345678901234567890123456789012345678901234567890.10 }':
            "12345678901234567890123456789012345678901234567890.10",
        '{"title": "007.0"}': "007.0",
        '{"title": {"a": "1 b"}}': '{"a":"1 b"}',
        '{"long": "' + "\\\\n 1" * 100_000 + '", "title": 2.00}': "2.00",
    }
    log = spark.createDataFrame([(i, None, body) for i, body in enumerate(bodies)],
                                "request_id bigint, received_at timestamp, payload string")
    got = {r.request_id: r.title_text for r in RQ.film_fields(log).collect()}
    assert [got[i] for i in range(len(bodies))] == list(bodies.values())
