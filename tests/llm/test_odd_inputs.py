"""Inputs that once gave wrong results: huge vectors, other scripts, repetitive texts, columns with internal names."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm import decontamination, main_text, mixing, near_copies, placement, token_files, url_rules, vector_search

# Prose made up for the tests of pages.
PROSE = "It was the end of the day and they had to go on to the town with all of it. " * 2


def test_large_vectors_take_part(spark):
    rows = [(0, [1.0, 1.0]), (1, [9_000_000.0, 0.0]), (2, [1.0, 2.0]), (3, [-1e300, 1e300]), (4, [0.5, 0.5])]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = [(r.rank, r.vec_id, r.score) for r in vector_search.nearest(frame, F.col("vec_id") == 0).orderBy("rank").collect()]
    assert got == [(1, 1, 589_824_000_000), (2, 2, 3 * 65536), (3, 4, 65536), (4, 3, 0)]


def test_signs_after_every_letter_keep_their_ids():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    tokenizer = Tokenizer.from_str(definition)
    letters = [chr(c) for c in range(128, 0x3100) if chr(c).isalpha()]
    texts = [f"a{letter}{sign}" for letter in letters for sign in token_files._AFTER] + ["BELEDİYESİ."]
    encoder = token_files._Encoder(definition, "<u4", 1)
    plain = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    got = [memoryview(ids).cast("I").tolist() for text in texts for ids in encoder([text])]
    assert got == [[*e.ids, 1] for e in plain]


def test_anchors_without_target_are_no_links():
    story = f"<p>{PROSE}<p>Short.<p>{PROSE}"
    want = " ".join(f"{PROSE} Short. {PROSE}".split())
    assert main_text.main_text(f'<article><a name="top">{story}</article>') == want
    assert main_text.main_text(f'<div><a name="top">{story}</div>') == want


@pytest.mark.parametrize("sentence", ["Кошка спит на тёплой печи, а за окном тихо падает снег и темнеет лес. ",
                                      "猫は暖かいストーブの上で眠り、窓の外では静かに雪が降っている。"])
def test_pages_in_other_scripts(sentence):
    menu = "<ul><li><a href=1>Один</a><li><a href=2>Два</a></ul>"
    page = f"<body><nav>Меню</nav>{menu}<div><p>{sentence * 3}<p>{sentence * 4}</div><footer>© 2024</footer>"
    assert main_text.main_text(page) == " ".join(f"{sentence * 3} {sentence * 4}".split())


@pytest.mark.parametrize("name", ["commentlist", "user-reviews", "discussion", "responses"])
def test_reader_comments_are_left_out(name):
    # Comments made up for the test.
    for comments in (f'<div class="{name}"><p>{PROSE}</div>', f'<section class="{name}"><article><p>{PROSE}</article></section>',
                     f'<ol class="box {name}"><li>{PROSE}</ol>'):
        for page in (f"<article><p>Story. {PROSE}{comments}</article>", f"<article><p>Story. {PROSE}</article>{comments}",
                     f"<div><p>Story. {PROSE}</div>{comments}"):
            assert main_text.main_text(page) == f"Story. {PROSE}".strip()
    chapter = f'<article><section id="discussion"><h2>Discussion</h2><p>{PROSE}</section></article>'
    assert main_text.main_text(chapter) == f"Discussion {PROSE}".strip()


def test_url_rules_need_evidence(spark):
    # Urls made up for the test; their labels are chance, but for one section.
    rng = random.Random(1)
    rows = [(f"http://h{rng.randrange(40)}.example.net/{rng.choice('abcdefgh')}/{i}", rng.random() < 0.3) for i in range(2000)]
    chance = spark.createDataFrame(rows, "url string, unwanted boolean")
    assert url_rules.mine_rules(chance) == []
    planted = chance.unionByName(spark.createDataFrame([(f"http://h{i}.example.net/pills/{i}", True) for i in range(30)], chance.schema))
    assert url_rules.mine_rules(planted) == [["section:pills"]]
    assert url_rules.mine_rules(chance.limit(0)) == []
    pages = spark.createDataFrame([], "page_id bigint, url string")
    assert url_rules.judge_urls(pages, {"org/": "allow"}, [["section:pills"]]).count() == 0


def test_repetitive_texts_are_tiled_alike(monkeypatch):
    rng = random.Random(2)
    items = [" ".join(rng.choices("abcd", k=rng.randint(5, 40))) for _ in range(20)]
    texts = [" ".join(rng.choices("abcd", k=rng.randint(0, 80))) for _ in range(20)]
    index = decontamination.Benchmark(list(range(20)), items)
    listed = index.matches(texts, 0.3)
    monkeypatch.setattr(decontamination, "LISTED", 0)
    assert index.matches(texts, 0.3) == listed and len(listed) > 20
    assert decontamination.Benchmark([1], ["word " * 1000]).matches(["word " * 100_000]) == [(0, 1, 1.0, 1)]


def test_short_benchmark_items():
    index = decontamination.Benchmark([1, 2], ["Alpha, beta gamma", "yes"])
    found = index.matches(["x alpha beta gamma y", "Yes!", "yes no", "alpha beta x gamma", None])
    assert [(text, item) for text, item, *_ in found] == [(0, 1), (1, 2)]


def test_columns_with_internal_names_stay(spark):
    names = ["slot", "_slot", "row", "key", "row_key", "_row_key", "_domain", "_lang", "_whole", "_key", "_epoch", "_epochs", "part", "n"]
    texts = ["one two three four", "five six seven eight", "one two three four"]
    rows = [(i, t, "en", "s", *[f"{name}{i}" for name in names]) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    weights = {"domain": {}, "lang": {}, "source": {}}
    assert {tuple(r)[:-1] for r in placement.place(frame, F.col("doc_id"), ["a", "b"], 101).collect()} == set(rows)
    mixed = mixing.mix_sources(frame, F.lit("d"), weights)
    assert mixed.columns == frame.columns and {tuple(r) for r in mixed.collect()} == set(rows)
    kept = near_copies.drop_near_copies(frame)
    assert kept.columns == frame.columns and {tuple(r) for r in kept.collect()} == set(rows[:2])
    assert placement.place(frame.limit(0), F.col("doc_id"), ["a", "b"], 101).count() == 0
