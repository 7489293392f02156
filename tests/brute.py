"""Brute-force, one-request-at-a-time versions of the ingest rules.

Plain Python over collected rows: slow, obvious, and independent of the
Spark plans the tests compare them with.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation


class _Num(str):
    """A JSON number kept as written."""


class _Dup(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(pairs)


def _bad_constant(name):
    raise ValueError(name)


def parse(payload):
    """('malformed_json' | 'empty_body' | 'ok', object or None)."""
    try:
        obj = json.loads(payload, object_pairs_hook=_pairs, parse_float=_Num,
                         parse_int=_Num, parse_constant=_bad_constant)
    except (ValueError, _Dup):
        return "malformed_json", None
    if not isinstance(obj, dict):
        return "empty_body", obj
    if not obj:
        return "empty_body", obj
    return "ok", obj


def is_object(payload):
    status, obj = parse(payload)
    return status != "malformed_json" and isinstance(obj, dict)


def text(v):
    if v is None:
        return None
    if isinstance(v, _Num):
        return str(v)
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def to_decimal(v, precision, scale):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, _Num):
        s = str(v)
    elif isinstance(v, str):
        if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v):
            return None
        s = v
    else:
        return None
    try:
        d = Decimal(s).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    if abs(d) >= Decimal(10) ** (precision - scale):
        return None
    return d


def iso_date(v):
    if not isinstance(v, str) or isinstance(v, _Num) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return None
    try:
        d = dt.date(int(v[:4]), int(v[5:7]), int(v[8:10]))
    except ValueError:
        return None
    return d


def whole(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, _Num):
        try:
            d = Decimal(str(v))
        except InvalidOperation:
            return None
        if d != d.to_integral_value():
            return None
        n = int(d)
    elif isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        n = int(v)
    else:
        return None
    return n if -(2 ** 63) <= n < 2 ** 63 else None


def too_long(s, limit):
    return s is not None and len(s.rstrip(" ")) > limit


def fit(s, limit):
    return None if s is None or too_long(s, limit) else s[:limit]


FILM_FIELDS = ["title", "release_date", "price", "rating", "user_rating"]


def judge_film(payload):
    """(outcome, stored values dict or None)."""
    status, o = parse(payload)
    if status != "ok":
        return status, None
    for k in FILM_FIELDS:
        if k not in o:
            return "missing_field", None
    date = iso_date(o["release_date"])
    if date is None:
        return "bad_date", None
    title, rating = text(o["title"]), text(o["rating"])
    price = to_decimal(o["price"], 5, 2)
    score = to_decimal(o["user_rating"], 2, 1)
    if too_long(title, 255):
        return "too_long", None
    if o["price"] is not None and price is None:
        return "bad_number", None
    if too_long(rating, 10):
        return "too_long", None
    if o["user_rating"] is not None and score is None:
        return "bad_number", None
    if o["title"] is None:
        return "not_null", None
    if score is not None and not (Decimal(1) <= score <= Decimal(5)):
        return "check", None
    return "accepted", dict(title=fit(title, 255), release_date=date, price=price,
                            rating=fit(rating, 10), user_rating=score)


def judge_actor(payload):
    status, o = parse(payload)
    if status != "ok":
        return status, None
    if "actor_name" not in o:
        return "missing_field", None
    name = text(o["actor_name"])
    if too_long(name, 255):
        return "too_long", None
    if o["actor_name"] is None:
        return "not_null", None
    return "accepted", fit(name, 255)


def judge_links(requests, films, actors, stored_pairs):
    """Sequential judge: ``requests`` as (request_id, payload), one per id."""
    stored = set(stored_pairs)
    out = {}
    for rid, payload in sorted(requests):
        status, o = parse(payload)
        if status != "ok":
            out[rid] = (status, None)
            continue
        if "film_id" not in o or "actor_id" not in o:
            out[rid] = ("missing_field", None)
            continue
        f, a = o["film_id"], o["actor_id"]
        wf, wa = whole(f), whole(a)
        if (f is not None and wf is None) or (a is not None and wa is None):
            out[rid] = ("bad_number", None)
            continue
        if f is None or a is None:
            out[rid] = ("not_null", None)
            continue
        if wf not in films or wa not in actors:
            out[rid] = ("foreign_key", None)
            continue
        if (wf, wa) in stored:
            out[rid] = ("primary_key", None)
            continue
        stored.add((wf, wa))
        out[rid] = ("accepted", (wf, wa))
    return out


def replay_live(film_reqs, actor_reqs, link_reqs, films, actors, stored_pairs):
    """Sequential replay of the three logs in arrival order.

    Each log is ``{request_id: (received_at, payload)}``; returns
    ``{(route, request_id): (outcome, new_id, pair)}``.
    """
    rank = {"films": 0, "actors": 1, "film_actors": 2}
    events = []
    for route, reqs in (("films", film_reqs), ("actors", actor_reqs), ("film_actors", link_reqs)):
        for rid, (ts, payload) in reqs.items():
            events.append((ts, rank[route], rid, route, payload))
    events.sort()
    films, actors, pairs = set(films), set(actors), set(stored_pairs)
    next_film, next_actor = max(films, default=0), max(actors, default=0)
    out = {}
    for _ts, _r, rid, route, payload in events:
        if route == "films":
            oc, _v = judge_film(payload)
            new = None
            if oc == "accepted":
                next_film += 1
                new = next_film
                films.add(new)
            out[(route, rid)] = (oc, new, None)
        elif route == "actors":
            oc, _v = judge_actor(payload)
            new = None
            if oc == "accepted":
                next_actor += 1
                new = next_actor
                actors.add(new)
            out[(route, rid)] = (oc, new, None)
        else:
            res = judge_links([(rid, payload)], films, actors, pairs)[rid]
            if res[0] == "accepted":
                pairs.add(res[1])
            out[(route, rid)] = (res[0], None, res[1])
    return out
