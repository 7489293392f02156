"""Toxicity scores from a sparse linear model over word patterns."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.labelled import sample_texts, trained_once
from marquee.llm.word_hashes import hash_words, in_chunks, mix, split_words

# Labelled texts of each class that training takes at most.
SAMPLE_PER_CLASS = 4000
# Word beginnings that stand in for inflected forms, in bytes.
STEMS = (4, 6)
_TABLE_BITS = 22


def text_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of the texts, and the text each belongs to.

    Features are words, word beginnings, pairs of neighbours and pairs with
    one word skipped.  Each kind has hashes of its own.
    """
    words = split_words(texts)
    owner = words.text_of_word()
    whole, *stems = hash_words(words, STEMS)
    features, owners = [whole, *stems], [owner] * (1 + len(stems))
    for gap in (1, 2):
        left, right = whole[:-gap], whole[gap:]
        same = owner[:-gap] == owner[gap:]
        pair = mix(left * np.uint64(2 * gap + 1) + right)
        features.append(pair[same])
        owners.append(owner[:-gap][same])
    return np.concatenate(features), np.concatenate(owners)


def fit(texts: list[str | None], labels: list[int], alpha: float = 2.0, beta: float = 1.0,
        l1: float = 3.0, l2: float = 1.0, epochs: int = 4, min_texts: int = 3) -> tuple[np.ndarray, np.ndarray, float]:
    """Train by follow-the-regularised-leader with a learning rate per feature.

    A feature counts once a text, however often it occurs, so one insult
    weighs the same in a short and a long text.  Features of fewer than
    ``min_texts`` texts are left out.  Returns the hashes with a weight other
    than zero in ascending order, their weights, and the intercept.
    """
    by_text = []
    for chunk in in_chunks(texts):
        features, owners = text_features(chunk)
        cuts = np.argsort(owners, kind="stable")
        parts = np.split(features[cuts], np.cumsum(np.bincount(owners, minlength=len(chunk)))[:-1])
        by_text += [np.unique(p) for p in parts]
    # A coarse count first: most features are rare and need not be sorted.
    coarse, shift = np.zeros(1 << 24, dtype=np.uint16), np.uint64(40)
    for own in by_text:
        coarse[own >> shift] += 1
    by_text = [own[coarse[own >> shift] >= min_texts] for own in by_text]
    known, texts_with = np.unique(np.concatenate([*by_text, np.empty(0, np.uint64)]), return_counts=True)
    known = known[texts_with >= min_texts]
    if not len(known):
        share = (sum(labels) + 1) / (len(labels) + 2)
        return np.empty(0, np.uint64), np.empty(0), float(np.log(share / (1 - share)))
    rows = []
    for own in by_text:
        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
        # The last coordinate is the intercept.
        rows.append(np.append(at[known[at] == own], len(known)))
    z, n = np.zeros(len(known) + 1), np.zeros(len(known) + 1)
    penalty = np.full(len(z), l1)
    penalty[-1] = 0.0

    def weights(at):
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -pull / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(1)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at = rows[i]
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            grown = n[at] + slope * slope
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    final = weights(np.arange(len(z)))
    used = np.flatnonzero(final[:-1])
    return known[used], final[used], float(final[-1])


def score(texts: list[str | None], model: tuple[np.ndarray, np.ndarray, float]) -> np.ndarray:
    """Probability of toxicity for each text."""
    known, weights, intercept = model
    shift = np.uint64(64 - _TABLE_BITS)
    maybe = np.zeros(1 << _TABLE_BITS, dtype=bool)
    maybe[known >> shift] = True
    out = []
    for chunk in in_chunks(texts):
        sums = np.full(len(chunk), intercept)
        if len(known):
            features, owners = text_features(chunk)
            near = np.flatnonzero(maybe[features >> shift])
            features, owners = features[near], owners[near]
            at = np.minimum(np.searchsorted(known, features), len(known) - 1)
            hit = known[at] == features
            once = np.unique(owners[hit] * len(known) + at[hit])
            np.add.at(sums, once // len(known), weights[once % len(known)])
        out.append(1 / (1 + np.exp(-np.clip(sums, -35, 35))))
    return np.concatenate([*out, np.empty(0)])


def train_toxicity(documents: DataFrame, labels: DataFrame, usable: Column,
                   per_class: int = SAMPLE_PER_CLASS) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit on a sample of the labelled documents for which ``usable`` holds.

    At most ``per_class`` toxic and as many other documents are taken, by a
    hash of their id, and one task trains on them.  The model it returns
    grows with that sample only.
    """
    return trained_once(sample_texts(documents, labels, "toxic", usable, per_class), fit)


def toxicity_score(text: Column, model: tuple[np.ndarray, np.ndarray, float]) -> Column:
    """Score column, 0 to 1.  Null and empty texts get the score of a text without words."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(score(texts.tolist(), model))

    return scores(text)


def drop_toxic(documents: DataFrame, model: tuple[np.ndarray, np.ndarray, float],
               threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with their columns as they were."""
    return documents.where(toxicity_score(F.col("text"), model) < threshold)
