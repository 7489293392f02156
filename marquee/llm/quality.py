"""Text quality scores from a factorisation machine."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.labelled import sample_texts, trained_once
from marquee.llm.word_hashes import hash_words, in_chunks, split_words

# Labelled texts of each class that training takes at most.
SAMPLE_PER_CLASS = 4000
WORD_BITS = 16
FACTORS = 8
# Statistics of a text's structure and size; see text_statistics.
STATISTICS = 11

_CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "space": b" \t", "line": b"\n",
            "stop": b".,;:?'\"()-", "symbol": b"!#$%&*+/<=>@[\\]^_`{|}~"}
_IN_CLASS = np.array([np.isin(np.arange(256), np.frombuffer(members, np.uint8)) for members in _CLASSES.values()])


def word_counts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, bucket and count of every word bucket a text has, and the shares of
    words that are distinct, and that repeat the word before."""
    words = split_words(texts)
    hashes, = hash_words(words)
    owner = words.text_of_word()
    total = np.maximum(np.diff(words.first), 1)
    keys, counts = np.unique((owner << WORD_BITS) | (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64),
                             return_counts=True)
    again = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    of_text = keys >> WORD_BITS
    shares = np.column_stack([np.diff(words.first), np.bincount(of_text, minlength=len(texts)) / total,
                              np.bincount(owner[1:][again], minlength=len(texts)) / total])
    return of_text, keys & ((1 << WORD_BITS) - 1), counts / np.sqrt(total)[of_text], shares


def text_statistics(texts: list[str | None], shares: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One row of structure statistics per text: stated size, words, letters per
    word, shares of distinct and of repeating words, and of each character class."""
    encoded = [(t or "").encode("utf-8", "replace") + b"\n" for t in texts]
    length = np.array([len(e) for e in encoded])
    data = np.frombuffer(b"".join(encoded), dtype=np.uint8)
    begin = np.cumsum(length) - length
    of_class = [np.add.reduceat(member[data], begin, dtype=np.int64) / length for member in _IN_CLASS]
    return np.column_stack([np.log1p(np.maximum(sizes, 0)), np.log1p(shares[:, 0]),
                            length / (shares[:, 0] + 1), shares[:, 1], shares[:, 2], *of_class])


@dataclass
class FactorModel:
    """Weights and factors of the word buckets, then of the statistics."""

    intercept: float
    weights: np.ndarray
    factors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    def scaled(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip((statistics - self.centre) / self.spread, -4, 4)


def fit(texts: list[str | None], labels: list[int], epochs: int = 6, rate: float = 0.05,
        decay: float = 1e-5) -> FactorModel:
    """Train on logistic loss, one text at a time, with a step size per coordinate."""
    buckets, values, statistics = [], [], []
    for chunk in in_chunks(texts):
        of_text, bucket, value, shares = word_counts(chunk)
        cuts = np.searchsorted(of_text, np.arange(1, len(chunk)))
        buckets += np.split(bucket, cuts)
        values += np.split(value, cuts)
        statistics.append(text_statistics(chunk, shares, np.array([len(t or "") for t in chunk])))
    table = np.concatenate([*statistics, np.empty((0, STATISTICS))])
    random = np.random.default_rng(1)
    size = (1 << WORD_BITS) + STATISTICS
    model = FactorModel(0.0, np.zeros(size), random.normal(0, 0.01, (size, FACTORS)),
                        table.mean(axis=0) if len(table) else np.zeros(STATISTICS),
                        (table.std(axis=0) if len(table) else np.zeros(STATISTICS)) + 1e-6)
    table = model.scaled(table)
    tail = np.arange(1 << WORD_BITS, size)
    w, v = model.weights, model.factors
    seen_w, seen_v, seen_0 = np.full(size, 1e-2), np.full((size, FACTORS), 1e-2), 1e-2
    for _ in range(epochs):
        for i in random.permutation(len(buckets)):
            at, x = np.concatenate([buckets[i], tail]), np.concatenate([values[i], table[i]])
            own = v[at] * x[:, None]
            sums = own.sum(axis=0)
            margin = model.intercept + w[at] @ x + 0.5 * (sums @ sums - (own * own).sum())
            slope = 1 / (1 + np.exp(-np.clip(margin, -35, 35))) - labels[i]
            step_w = slope * x + decay * w[at]
            step_v = slope * x[:, None] * (sums - own) + decay * v[at]
            seen_0 += slope * slope
            seen_w[at] += step_w * step_w
            seen_v[at] += step_v * step_v
            model.intercept -= rate * slope / np.sqrt(seen_0)
            w[at] -= rate * step_w / np.sqrt(seen_w[at])
            v[at] -= rate * step_v / np.sqrt(seen_v[at])
    return model


def score(texts: list[str | None], sizes: np.ndarray, model: FactorModel) -> np.ndarray:
    """Probability of good quality, in time linear in the words.

    All pairwise interactions of a text come from half the difference between
    the squared sum of its factors and the sum of their squares.
    """
    out, done = [], 0
    for chunk in in_chunks(texts):
        of_text, bucket, value, shares = word_counts(chunk)
        table = model.scaled(text_statistics(chunk, shares, sizes[done:done + len(chunk)]))
        done += len(chunk)
        tail_w, tail_v = model.weights[1 << WORD_BITS:], model.factors[1 << WORD_BITS:]
        margin = model.intercept + table @ tail_w + np.bincount(
            of_text, model.weights[bucket] * value, minlength=len(chunk))
        for k in range(FACTORS):
            own = model.factors[bucket, k] * value
            sums = np.bincount(of_text, own, minlength=len(chunk)) + table @ tail_v[:, k]
            squares = np.bincount(of_text, own * own, minlength=len(chunk)) + (table * table) @ (tail_v[:, k] ** 2)
            margin += 0.5 * (sums * sums - squares)
        out.append(1 / (1 + np.exp(-np.clip(margin, -35, 35))))
    return np.concatenate([*out, np.empty(0)])


def train_quality(documents: DataFrame, labels: DataFrame, usable: Column,
                  per_class: int = SAMPLE_PER_CLASS) -> FactorModel:
    """Fit on a sample of the labelled documents for which ``usable`` holds.

    At most ``per_class`` good and as many bad documents are taken, by a hash
    of their id, and one task trains on them.  The model has a fixed size.
    """
    sample = sample_texts(documents, labels, "quality", usable, per_class)
    return FactorModel(**trained_once(sample, lambda texts, known: vars(fit(texts, known))))


def quality_score(text: Column, n_chars: Column, model: FactorModel) -> Column:
    """Score column, 0 to 1.  A null text counts as empty, a null size as the text's own."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series(score(texts.tolist(), sizes.to_numpy(dtype=float), model))

    return scores(text, F.coalesce(n_chars, F.length(text), F.lit(0)).cast("double"))
