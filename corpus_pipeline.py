"""The corpus pipeline: from raw documents to token files for training.

Each stage takes the session, the documents the stage before kept, and the
folder of tables it may read besides.  All but the last return documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import decontamination, mixing, near_copies, queries, toxicity
from marquee.llm.batches import small_batches
from marquee.session import checkpoint_root


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents the toxicity model rejects."""
    small_batches(spark)
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir, docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    small_batches(spark)
    return near_copies.drop_near_copies(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    small_batches(spark)
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixing.mix_sources(docs, queries.domain_of(F.col("source")), queries.MIX_WEIGHTS)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the corpus as token files; one row per document in them."""
    small_batches(spark)
    return queries.tokens_of(spark, docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near copies", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to ``documents``, writing what each returns before the next reads it."""
    folder = f"{checkpoint_root(spark)}/marquee-corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
