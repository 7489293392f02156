"""Text operators against brute force, exact round trips and held-out labels."""

from __future__ import annotations

import os
import random
import tempfile
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm import components, decontamination, labelled, main_text, near_copies, quality, token_files, toxicity
from marquee.llm.fingerprints import simhash

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint, fingerprint string"
WORDS = "the river runs past old mills and quiet farms where children learn to fish with long poles".split()


def documents(spark, texts, ids=None):
    """Documents with a column whose name an operator also uses."""
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, None, "s", None, "mine") for i, t in zip(ids, texts)], DOCUMENT)


def test_simhash_counts_every_shingle():
    text = "One two\u00a0x THREE\tfour É five one two\n" * 3
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash(text) == want
    assert simhash(None) == simhash(" \n") == 0
    assert simhash("Two words") == xxhash.xxh64_intdigest(b"two words", 42)


@pytest.mark.parametrize("crowd", [2048, 3])
def test_fingerprint_links_equal_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(near_copies, "CROWD", crowd)
    rng, values = random.Random(3), {0, 7}
    for _ in range(12):
        base = rng.getrandbits(64)
        for _ in range(12):
            value = base
            for bit in rng.sample(range(64), rng.randint(0, 5)):
                value ^= 1 << bit
            values.add(value)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    got = {tuple(r) for r in near_copies.linked_fingerprints(frame).collect()}
    mask = (1 << 64) - 1
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= 3}


def test_one_document_of_each_group_stays(spark):
    texts = [" ".join(random.Random(k).choices(WORDS, k=60)) for k in range(3)]
    rows = [texts[0], texts[0], texts[1], texts[2], None, "", " ", texts[1]]
    frame = documents(spark, rows, [5, 3, 8, None, 9, 11, 12, 8])
    groups = sorted((r.doc_id or 0, r.component_id or 0) for r in near_copies.near_copy_groups(frame).collect())
    assert groups == [(0, 0), (3, 3), (5, 3), (8, 8), (8, 8), (9, 9), (11, 9), (12, 9)]
    kept = near_copies.drop_near_copies(frame)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 8, 9]
    assert near_copies.drop_near_copies(frame.limit(0)).count() == 0


def joined_plans(monkeypatch):
    """The plans of all tables that near-copies are found with, as they are written."""
    plans, write = [], near_copies.materialize

    def noted(df, label):
        plans.append(plan_of(df))
        return write(df, label)

    for module in (near_copies, components):
        monkeypatch.setattr(module, "materialize", noted)
    return plans


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_near_copies_are_broadcast_to_leave_one_of_each(spark, monkeypatch):
    plans = joined_plans(monkeypatch)
    text = " ".join(random.Random(1).choices(WORDS, k=200))
    plans.append(plan_of(near_copies.drop_near_copies(documents(spark, [text, text + " once", "other"]))))
    assert sum("SortMergeJoin" in p for p in plans) >= 3
    assert not [p for p in plans if "Broadcast" in p]


def test_no_near_copies_are_broadcast_to_name_their_groups(spark, monkeypatch):
    plans = joined_plans(monkeypatch)
    text = " ".join(random.Random(1).choices(WORDS, k=200))
    plans.append(plan_of(near_copies.near_copy_groups(documents(spark, [text, text + " once", "other"]))))
    assert sum("SortMergeJoin" in p for p in plans) >= 3
    assert not [p for p in plans if "Broadcast" in p]


def test_toxicity_learns_held_out_labels(spark):
    # Insults made up for the test.
    rng = random.Random(5)
    texts = [" ".join(rng.choices(WORDS, k=40) + ["blorghead"] * (i % 4 == 0)) for i in range(400)]
    frame = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id bigint, toxic int")
    model = toxicity.train_toxicity(frame, labels, labelled.fold(F.col("doc_id"), 5) != 0)
    kept = toxicity.drop_toxic(frame, model)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i in range(402) if i % 4 or i >= 400]
    assert 0 < len(model[0]) < 50
    nothing = toxicity.train_toxicity(frame, labels.limit(0), F.lit(True))
    assert toxicity.score(["a", None], nothing).tolist() == [0.5, 0.5]


def test_quality_learns_and_scores_pairs_in_linear_time():
    rng = random.Random(5)
    good = [" ".join(rng.choices(WORDS, k=40)) for _ in range(150)]
    bad = [" ".join([rng.choice(WORDS)] * 40) + "!!!" for _ in range(150)]
    texts, labels = good + bad, [1] * 150 + [0] * 150
    model = quality.fit(texts[::2], labels[::2])
    odd = texts[1::2] + [None, "", "word " * 300_000]
    scores = quality.score(odd, np.array([len(t or "") for t in odd]), model)
    assert ((scores[:150] >= 0.5) == np.array(labels[1::2])).all() and ((0 <= scores) & (scores <= 1)).all()
    # The same margin from every pair of features, one by one.
    bucket, value, shares = (quality.word_counts(odd[:1])[k] for k in (1, 2, 3))
    table = model.scaled(quality.text_statistics(odd[:1], shares, np.array([len(odd[0])])))[0]
    at = np.concatenate([bucket, np.arange(quality.STATISTICS) + (1 << quality.WORD_BITS)])
    x = np.concatenate([value, table])
    pairs = sum(model.factors[at[i]] @ model.factors[at[j]] * x[i] * x[j] for i in range(len(at)) for j in range(i))
    assert np.isclose(scores[0], 1 / (1 + np.exp(-(model.intercept + model.weights[at] @ x + pairs))))


def test_benchmark_items_are_found_in_any_order(spark):
    item = [f"w{i}" for i in range(30)]
    shuffled = " ".join(item[20:] + ["x"] + item[10:20] + ["y"] + item[:10])
    texts = [f"before {' '.join(item).upper()}, after", shuffled, " ".join(item[:20]), None, "",
             " ".join(item[i] for i in range(0, 30, 2)), " ".join(WORDS)]
    frame = documents(spark, texts)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "two words"), (1, " ".join(item))],
                                      "item_id bigint, text string")
    for limit in (1 << 20, 1):
        found = decontamination.benchmark_matches(frame, benchmark, pass_characters=limit).collect()
        assert sorted((r.doc_id, r.item_id, r.tiles) for r in found) == [(0, 1, 1), (1, 1, 3)]
        kept = decontamination.drop_contaminated(frame, benchmark, pass_characters=limit)
        assert kept.columns == frame.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5, 6]
    assert decontamination.benchmark_matches(frame, benchmark.limit(0)).count() == 0


def test_long_partial_copies_of_benchmark_items_are_found():
    item = [f"w{i}" for i in range(90)]
    phrases = " x ".join(" ".join(item[i:i + 6]) for i in range(0, 90, 10))
    texts = [" ".join(item[:60]), " ".join(item[40:55] + ["x"] + item[:15]), " ".join(item[:20]), phrases]
    found = decontamination.Benchmark([1], [" ".join(item)]).matches(texts)
    assert [(text, tiles) for text, _, _, tiles in found] == [(0, 1), (1, 2)]


@pytest.mark.parametrize("limits", [{}, {"records": 3, "characters": 20}, {"records": 2, "characters": 1}])
def test_token_files_round_trip(spark, limits):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    texts = ["Hello, World. a.b ... it's", None, "", "ΣΊΣΥΦΟΣ İstanbul É e\u0301 \t\x1c x", "x" * 50_000,
             "same", "same", "<|endoftext|> 123 4.5,", "no id",
             "J\u030c H\u0331 T\u0308 W\u030a \u03aa\u0301 J\u030cH\u0331a.", "The <|ENDOFTEXT|> End"]
    ids = [7, 3, 9, -4, 1 << 40, 5, 5, 6, None, 10, 11]
    folder = tempfile.mkdtemp(prefix="tokens-") + "/files"
    token_files.write_token_files(documents(spark, texts, ids), folder, definition, 1, **limits)
    tokenizer, start = Tokenizer.from_str(definition), 0
    want = []
    for doc_id, text in sorted(zip(ids, texts), key=lambda r: (r[0] is not None, r[0] or 0)):
        tokens = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        want.append((doc_id, start, len(tokens), zlib.crc32(tokens.tobytes())))
        start += len(tokens)
    assert sorted(map(tuple, token_files.read_token_files(spark, folder).collect()), key=lambda r: r[1]) == want
    files, bases = token_files.open_folder(folder)
    mapped = [(int(base + (f.ends[i - 1] if i else 0)), len(f.document(i))) for f, base in zip(files, bases)
              for i in range(len(f.ends))]
    assert mapped == [(r[1], r[2]) for r in want]
    if limits.get("records") == 2:
        assert sum(len(f.doc_ids) > 0 for f in files) == len(texts)
    empty = tempfile.mkdtemp(prefix="tokens-") + "/files"
    token_files.write_token_files(documents(spark, texts, ids).limit(0), empty, definition, 1)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_main_text_leaves_the_page_around_it():
    # A page made up for the test.
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site name</header>
      <nav><a href=/>Home</a><nav>inner</nav></nav><div class="cookie-notice">We use cookies</div>
      <article><h1>Fish &amp; chips</h1><p>First&nbsp;<b>par</b>t<br>second <a href=x>link</a><p>Short.
      <script>var a = "</p>";</script><aside>Read more</aside><form>Mail <input></form></article>
      <section id="comments"><p>Nice article, I liked it</p></section><footer>&copy; us"""
    assert main_text.main_text(page) == "Fish & chips First part second link Short."
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<p> </p>") == ""
    body = "<p>" + "It was the end of the day and they had to go on to the town with all of it. " * 4
    plain = f"<div><a href=1>One</a> <a href=2>Two</a></div>{body}<p>So it goes.{body}<div><a href=3>Next</a></div>"
    assert main_text.main_text(plain).count("So it goes.") == 1
    assert "One" not in main_text.main_text(plain) and "Next" not in main_text.main_text(plain)
    assert main_text.main_text("<p>" * 20_000 + "deep") == ""


# Prose made up for the tests of pages.
PROSE = "It was the end of the day and they had to go on to the town with all of it. " * 2


def test_main_text_judges_blocks_inside_an_article():
    # Adverts and listings made up for the test.
    advert = "Cheap pills! Mega sale! Top brands! Fast delivery! Order today! " * 3 + "<a href=1>Buy cheap pills here and now</a>"
    page = f"""<article><h1><a href=/1>Going home</a></h1><p>{PROSE}<p>Short.<p>{PROSE}<p>{PROSE}
      <div>{advert}</div><ul><li><a href=2>Next story</a><li><a href=3>Old story</a></ul>
      </article>"""
    assert main_text.main_text(page) == " ".join(f"Going home {PROSE} Short. {PROSE} {PROSE}".split())
    listing = "x = f(y); " * 40
    assert main_text.main_text(f"<article><p>{PROSE}<pre>{listing}</pre></article>").endswith(listing.strip())
    assert main_text.main_text("<article><p>Кошка спит.</article>") == "Кошка спит."


def test_main_text_outside_an_article():
    # Pages made up for the test.
    cards = "<article><h3><a href=1>Other news</a></h3><p>Read on.</article>" * 3
    story = f"<div><p>{PROSE}<p>Short.<p>{PROSE}</div>"
    want = " ".join(f"{PROSE} Short. {PROSE}".split())
    assert main_text.main_text(f"<div>Site name</div><nav>Home</nav>{story}{cards}") == want
    assert main_text.main_text(f"<div>Site name</div><article>{story}</article><div>Imprint</div>") == want
    for around in ("<section id=comments>{}</section>", "<div class='box related-posts'>{}</div>", "<aside>{}</aside>"):
        assert main_text.main_text(f"<article>{story}</article>" + around.format(f"<article><p>{PROSE}</article>")) == want
    assert main_text.main_text(f"<nav><div class=ad>Buy<article>{story}</article>") == want


def test_main_text_keeps_chapters_named_after_their_topic():
    # A page made up for the test.
    chapters = f"""<section id="side-effects"><h2>Side effects</h2><p>{PROSE}<p>None else.</section>
      <h2 id="related-work">Related work</h2><p>{PROSE}<div class="section" id="search-algorithms"><p>{PROSE}</div>"""
    links = '<section class="share"><a href=1>Post it</a></section><section class="ad">Buy</section><div class="ad">Buy</div>'
    want = " ".join(f"Side effects {PROSE} None else. Related work {PROSE} {PROSE}".split())
    assert main_text.main_text(f"<article>{chapters}{links}</article>") == want
    assert main_text.main_text(f"<div>{chapters}{links}</div>") == want
    assert main_text.main_text(f"<article><section class=notice><p>{PROSE}</section></article>") == PROSE.strip()
    assert main_text.main_text(f"<section class=cookies>{PROSE}</section><article>Short.</article>") == "Short."
