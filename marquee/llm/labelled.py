"""Bounded samples of labelled texts, and models trained on them in one task."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def sample_texts(documents: DataFrame, labels: DataFrame, target: str, usable: Column,
                 per_class: int) -> DataFrame:
    """``(text, label)`` of up to ``per_class`` documents for label 0 and for label 1.

    ``usable`` is a condition on ``labels``.  Documents are taken in the order
    of a hash of their id.  A repeated id counts once, with its larger label
    and one of its texts; ids or labels that are null are left out.
    """
    known = (labels.where(usable & F.col("doc_id").isNotNull() & F.col(target).isin(0, 1))
             .groupBy("doc_id").agg(F.max(target).alias("label")))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = [known.where(F.col("label") == value).orderBy(*order).limit(per_class) for value in (0, 1)]
    # At most 2 * per_class ids, so they always fit a broadcast.
    ids = chosen[0].unionByName(chosen[1])
    return (documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
            .groupBy("doc_id").agg(F.max("text").alias("text"), F.max("label").alias("label"))
            .select("text", "label"))


def trained_once(sample: DataFrame, fit: Callable[[list, list], Any]) -> Any:
    """``fit(texts, labels)`` run in one task over a bounded sample, which may be empty."""

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"text": [], "label": []}), *batches])
        rows = rows.sort_values(["label", "text"], kind="stable")
        yield pd.DataFrame({"model": [pickle.dumps(fit(rows["text"].tolist(), rows["label"].astype(int).tolist()))]})

    trained = sample.repartition(1).mapInPandas(train, "model binary").first()
    return pickle.loads(trained["model"]) if trained else fit([], [])
