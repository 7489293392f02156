"""Placement, mixing, URL rules and vector search on small rows built here."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import mixing, placement, url_rules, vector_search

SHARDS = [f"s{i}" for i in range(7)]


def test_shards_share_slots_evenly_and_keep_most_when_one_leaves():
    table = placement.lookup_table(SHARDS, 1009)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    names = [SHARDS[i] for i in table]
    fewer = [SHARDS[i] for i in placement.lookup_table(SHARDS[:-1], 1009)]
    moved = sum(a != b for a, b in zip(names, fewer) if a != SHARDS[-1])
    assert moved < 0.2 * 1009
    for bad in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            placement.lookup_table(bad, 1009)


def test_equal_keys_share_a_shard_and_nothing_is_lost(spark):
    rows = spark.createDataFrame([(i % 50 if i % 3 else None, i, "old") for i in range(300)],
                                 "doc_id bigint, n bigint, shard string")
    got = placement.place(rows, F.col("doc_id"), SHARDS, 1009).collect()
    assert len(got) == 300 and {r.shard for r in got} <= set(SHARDS)
    of_key = {}
    for r in got:
        if r.doc_id is not None:
            assert of_key.setdefault(r.doc_id, r.shard) == r.shard
    assert len({r.shard for r in got if r.doc_id is None}) > 1


def test_shortages_go_to_siblings_before_other_branches(spark):
    leaves = spark.createDataFrame([("a", "en", "x", 10), ("a", "en", "y", 1000), ("b", "en", "z", 1000), ("b", "de", "z", 5)],
                                   "domain string, lang string, source string, tokens bigint")
    weights = {"domain": {"a": 0.5, "b": 0.5}, "lang": {"en": 1, "de": 1}, "source": {}}
    got = {(r.domain, r.lang, r.source): r.budget
           for r in mixing.leaf_budgets(leaves, weights, total=400, max_epochs=1).collect()}
    assert got == {("a", "en", "x"): 10, ("a", "en", "y"): 190, ("b", "en", "z"): 195, ("b", "de", "z"): 5}
    short = mixing.leaf_budgets(leaves.where("source != 'y'"), weights, total=400, max_epochs=1).collect()
    assert sum(r.budget for r in short) == 400


def test_mix_takes_a_prefix_of_the_last_epoch(spark):
    docs = spark.createDataFrame([(i, "one two three four", "en" if i % 2 else None, "s") for i in range(400)],
                                 "doc_id bigint, text string, lang string, source string")
    weights = {"domain": {}, "lang": {"en": 3, "": 1}, "source": {}}
    taken = mixing.epochs_of(docs, F.lit("d"), weights, total=1602, max_epochs=4).collect()
    tokens = Counter()
    for r in taken:
        tokens[r.lang] += 4 * r._epochs
    # 1201 and 400 tokens: whole documents that still fit.
    assert tokens == {"en": 1200, None: 400}
    assert {r._epochs for r in taken if r.lang} == {1, 2}
    mixed = mixing.mix_sources(docs, F.lit("d"), weights, total=1602, max_epochs=4)
    assert mixed.columns == docs.columns and mixed.count() == 400
    assert mixing.mix_sources(docs.limit(0), F.lit("d"), weights).count() == 0


def test_url_rules(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}
    urls = ["http://A.Example.ORG/es/1?q#x", "https://example.org/fr", "http://xorg/", "http://a.com/de/?", None, "none",
            "http://example.org", "x://y://z/p"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages, rules, []).collect()}
    assert got[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert got[1] == ("example.org", "/fr", "org/", "allow")
    assert got[2][2:] == (None, "allow") and got[3][2:] == ("com/de/", "block")
    assert got[4] == got[5] == ("", "", None, "allow") and got[6] == ("example.org", "", None, "allow")
    assert got[7][:2] == ("y:", "//z/p")


def test_mined_rules_block_unwanted_combinations(spark):
    rows = [(f"http://shop.pills.example.net/buy/{i}", True) for i in range(40)]
    rows += [(f"http://www.news.example.net/buy/{i}", False) for i in range(40)]
    rows += [(f"http://shop.books.example.net/read/{i}", False) for i in range(40)] + [(None, True)]
    labelled = spark.createDataFrame(rows, "url string, unwanted boolean")
    mined = url_rules.mine_rules(labelled, min_support=0.05)
    assert ["name:pills"] in mined and ["section:buy", "sub:shop"] in mined
    got = labelled.select("unwanted", url_rules.fits_mined_rule(F.col("url"), mined).alias("hit")).where("url is not null")
    assert all(r.unwanted == r.hit for r in got.collect())
    assert url_rules.mine_rules(labelled.where("not unwanted")) == []


def test_mined_rules_use_every_part_of_a_url(spark):
    # Urls made up for the test; each host occurs once, and the long path would have 2**30 combinations.
    deep = "/".join("abcdefghijklmnopqrstuvwxyzäöüß")
    rows = [(f"http://casino-{chr(97 + i)}x.example.net/en/{i}", True) for i in range(20)]
    rows += [(f"http://h{i}.example.net/en/pills/offers/{i}", True) for i in range(20)]
    rows += [(f"http://h{i}.example.net/en/{i}?page=1&spam={i}", True) for i in range(20)]
    rows += [(f"http://h{i}.example.net/{deep}/{i}", i % 2 == 0) for i in range(40)]
    rows += [(f"http://h{i}.example.net/en/news/{i}?page={i}", False) for i in range(60)]
    mined = url_rules.mine_rules(spark.createDataFrame(rows, "url string, unwanted boolean"), min_support=0.05)
    assert {("word:casino",), ("section:pills",), ("section:offers",), ("query:spam",)} <= set(map(tuple, mined))
    urls = ["https://casino-royal.example.org/", "http://a.b/x/pills/7", "http://a.b/?a=1&spam", "http://a.b/en/news/1"]
    new = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r.hit for r in new.select(url_rules.fits_mined_rule(F.col("url"), mined).alias("hit")).collect()] == [
        True, True, True, False]


@pytest.mark.parametrize("blocks", [(4096, 2048), (16, 3)])
def test_nearest_vectors_equal_brute_force(spark, blocks):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(200, 6)).round(1)
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [1.0, None] + [0.0] * 4), (1002, [float("nan")] * 6), (1003, [float("inf")] * 6), rows[7]]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    got = vector_search.nearest(frame, F.col("vec_id") % 10 == 0, 5, 256, *blocks).collect()
    whole = np.floor(vectors.astype(np.float32).astype(float) * 256).astype(int)
    want = set()
    for q in range(0, 200, 10):
        scores = whole @ whole[q]
        ranked = sorted((i for i in range(200) if i != q), key=lambda i: (-scores[i], i))[:5]
        want |= {(q, k, i, int(scores[i])) for k, i in enumerate(ranked, 1)}
    assert {tuple(r) for r in got} == want
    assert vector_search.nearest(frame.limit(0), F.lit(True)).count() == 0
