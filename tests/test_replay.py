"""Arrival-order replay of the three logs against a sequential simulation."""

from __future__ import annotations

import pytest

from marquee.plans import replay
from tests import brute as B
from tests.conftest import duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_replay_matches_sequential_simulation(spark, request, folder):
    root = request.getfixturevalue(folder)
    con = duck(root)
    logs = {t: {rid: (ts, p) for rid, ts, p in
                con.execute(f"SELECT request_id, received_at, payload FROM {t}").fetchall()}
            for t in ("film_requests", "actor_requests", "link_requests")}
    films = {r[0] for r in con.execute("SELECT film_id FROM films").fetchall()}
    actors = {r[0] for r in con.execute("SELECT actor_id FROM actors").fetchall()}
    pairs = {tuple(r) for r in con.execute("SELECT film_id, actor_id FROM film_actors").fetchall()}
    expected = B.replay_live(logs["film_requests"], logs["actor_requests"], logs["link_requests"],
                             films, actors, pairs)
    got = {}
    for r in replay.live_api_replay_query(spark, root).collect():
        pair = (r.film_id, r.actor_id) if r.film_id is not None else None
        got[(r.route, r.request_id)] = (r.outcome, r.new_id, pair)
    assert got == expected
