"""Near-duplicates, spelling variants and token alignment against brute force on small rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm import duplicates, spelling, token_alignment
from marquee.llm.word_automaton import Acceptor, one_edit_pairs

DOCUMENT = "doc_id bigint, text string, content bigint, root string"
WORDS = "the river runs past old mills and quiet farms where children learn to fish with long poles".split()


def documents(spark, rows):
    """Documents with columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, 1, "mine") for i, t in rows], DOCUMENT)


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}


def smallest_reachable(ids, links):
    least = {i: i for i in ids}
    while True:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
        if not changed:
            return least


@pytest.mark.parametrize("block", [512, 5])
def test_duplicate_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(duplicates, "BLOCK_DOCUMENTS", block)
    rng, rows = random.Random(4), []
    for base in range(6):
        words = rng.choices(WORDS, k=80 + 20 * base)
        for _ in range(30):
            copy = list(words)
            for at in rng.sample(range(len(copy)), rng.randint(0, 7)):
                copy[at] = rng.choice("abcdefgh") * 3
            rows.append(" ".join(copy))
    rows += ["Two words", "two\u000bWORDS", "two words", "", None, " \n", rows[0], "x" * 3_000_000 + " y z", "É a b c", "é a b c"]
    ids = list(range(7, 7 + len(rows)))
    rng.shuffle(ids)
    sets = {i: shingles(t, 4) for i, t in zip(ids, rows)}
    links = [(a, b) for a in ids for b in ids if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert len({a for a, _ in links}) > 60
    least = smallest_reachable(ids, links)
    got = duplicates.duplicate_groups(documents(spark, zip(ids, rows)), shingle_words=4).collect()
    assert {tuple(r) for r in got} == {(i, len(sets[i]), least[i]) for i in ids} and len(got) == len(ids)


def test_duplicates_with_odd_ids(spark):
    text = " ".join(WORDS)
    rows = [(5, text), (5, text), (5, "another text under the same id"), (None, text), (9, text), (None, None)]
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in duplicates.duplicate_groups(documents(spark, rows)).collect())
    assert got == [(0, 0, None), (0, 13, None), (5, 2, 5), (5, 13, 5), (5, 13, 5), (9, 13, 5)]
    assert duplicates.duplicate_groups(documents(spark, []).limit(0)).count() == 0


def test_min_max_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    common = rng.integers(0, 2**63, 800, dtype=np.uint64)
    one, other = (np.concatenate((common, rng.integers(0, 2**63, 100, dtype=np.uint64))) for _ in range(2))
    a, b = duplicates.min_max_signatures([one, other])
    assert abs((a == b).mean() - 0.8) < 0.12


def one_edit(a, b):
    a, b = sorted((a, b), key=len, reverse=True)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


@pytest.mark.parametrize("seed", range(8))
def test_composed_automaton_accepts_every_pair_once(seed):
    rng = random.Random(seed)
    words = sorted({"".join(rng.choices("aabcé"[:rng.randint(2, 5)], k=rng.randint(1, 8))) for _ in range(150)})
    acceptor = Acceptor.of(words)
    assert len(acceptor.final) < len({w[:i] for w in words for i in range(len(w) + 1)})
    found = [tuple(sorted((words[i], words[j]))) for i, j in one_edit_pairs(acceptor).T]
    back = sorted(w[::-1] for w in words)
    found += [tuple(sorted((back[i][::-1], back[j][::-1]))) for i, j in one_edit_pairs(Acceptor.of(back), True).T]
    assert sorted(found) == [(a, b) for i, a in enumerate(words) for b in words[i + 1:] if one_edit(a, b)]


@pytest.mark.parametrize("task_words", [100_000, 40])
def test_spelling_variants_equal_brute_force(spark, task_words):
    rng = random.Random(7)
    counts = {"".join(rng.choices("abñ", k=rng.randint(4, 7))): 2 ** rng.randint(0, 9) for _ in range(250)}
    near = defaultdict(list)
    for a in counts:
        near[a] = sorted((b for b in counts if a != b and one_edit(a, b)), key=lambda b: (-counts[b], b))
    form = {w: near[w][0] if near[w] and counts[near[w][0]] >= 2 * counts[w] else None for w in counts}

    def root(word):
        return word if form[word] is None else root(form[word])

    frame = spark.createDataFrame([*counts.items(), (None, 3), ("", 9)], "word string, n bigint")
    got = {tuple(r) for r in spelling.spelling_variants(frame, task_words=task_words).collect()}
    assert got == {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert spelling.spelling_variants(frame.limit(0)).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    texts = ["Straße STRASSE Ärger ärger", "straße-straße don't", None, "", "ÄrgerĀÄrger straßeжstrasse ÷÷÷÷÷"]
    counted = spelling.count_words(documents(spark, enumerate(texts)), min_length=5, min_count=2).collect()
    assert {tuple(r) for r in counted} == {("straße", 4), ("strasse", 2), ("Ärger", 3)}


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return definition, file.read()


@pytest.mark.parametrize("slice_pairs", [1 << 20, 30])
def test_alignment_equals_brute_force(spark, tokenizers, slice_pairs):
    texts = ["The unbelievable  river\n runs, <|endoftext|> </s> and 12345 fish.", None, "", " ", "Überraschung! naïve café 漢字 😀 x",
             "The river", "The river", "tab\there  \r\n two", " leading and trailing ", "a b ​c é", "<0x41> ▁low line▁",
             "xylophonequartz" * 200]
    a, b = Tokenizer.from_str(tokenizers[0]), sentencepiece.SentencePieceProcessor(model_proto=tokenizers[1])
    a.encode_special_tokens = True
    bytes_a, bytes_b = token_alignment.byte_level_tokens(a), token_alignment.piece_tokens(b)
    rows, linked = [], []
    for text in texts:
        ids_a, ids_b = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        ends = [np.cumsum([len(table[i]) for i in ids]).tolist() for table, ids in ((bytes_a, ids_a), (bytes_b, ids_b))]
        whole = (" " + (text or "")).encode()
        if any(b"".join(table[i] for i in ids) != whole for table, ids in ((bytes_a, ids_a), (bytes_b, ids_b))):
            ids_a, ids_b, ends = [], [], ([], [])
        spans = [list(zip([0, *e], e)) for e in ends]
        linked.append([(x, y) for x, (s, e) in zip(ids_a, spans[0]) for y, (t, f) in zip(ids_b, spans[1]) if s < f and t < e])
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = ["|".join(",".join(str(i) for i, end in zip(ids, e) if lo < end <= hi) for ids, e in ((ids_a, ends[0]), (ids_b, ends[1])))
                  for lo, hi in zip([0, *cuts], cuts)]
        rows.append((len(ids_a), len(ids_b), len(cuts), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    counts = Counter(pair for pairs in linked for pair in pairs)
    most = defaultdict(int)
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    want = {(i, *row[:3], len(pairs), sum(counts[p] == most[p[1]] for p in pairs), sum(counts[p] for p in pairs), row[3])
            for i, (row, pairs) in enumerate(zip(rows, linked))}
    assert sum(row[0] > 0 for row in rows) >= 8
    frame = documents(spark, enumerate(texts))
    got = token_alignment.align_tokenizers(frame, *tokenizers, slice_pairs=slice_pairs)
    assert {tuple(r) for r in got.collect()} == want
    assert token_alignment.align_tokenizers(frame.limit(0), *tokenizers).count() == 0
    assert token_alignment.align_tokenizers(frame.where(F.col("doc_id").isin(1, 2)), *tokenizers).count() == 2
