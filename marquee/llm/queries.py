"""The operators with production parameters, over a folder of tables.

Each function takes the session and a folder holding ``<table>.parquet`` and
returns a DataFrame over every row of its table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (decontamination, duplicates, labelled, main_text, mixing, near_copies, placement, quality,
                         token_alignment, token_files, toxicity, url_rules, vector_search)
from marquee.llm.batches import small_batches
from marquee.session import checkpoint_root

SHARDS = [f"shard-{i:03d}" for i in range(64)]

# The hot crawl, curated sources and the rest, by source name.
CRAWL, CURATED = ["src0"], ["src1", "src2", "src3", "src4"]
MIX_WEIGHTS = {
    "domain": {"crawl": 0.35, "curated": 0.25, "community": 0.4},
    "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
}

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
             "com/de/": "block"}

TOKENIZER_FILE = "word_bpe_49k.json"
ALIGNED_FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"
END_ID = 1


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    text = main_text.main_text_column(F.col("html"))
    return _read(spark, folder, "pages").select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    documents = _read(spark, folder, "documents").select("doc_id", "lang", "source", "n_chars")
    return placement.place(documents, F.col("doc_id"), SHARDS)


def toxicity_model(spark: SparkSession, folder: str, documents: DataFrame):
    """The toxicity model, trained without the documents held out for testing."""
    return toxicity.train_toxicity(documents, _read(spark, folder, "labels"), labelled.fold(F.col("doc_id"), 5) != 0)


def _judged(documents: DataFrame, held_out: Column, score: Column) -> DataFrame:
    return documents.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    documents = _read(spark, folder, "documents")
    model = toxicity_model(spark, folder, documents)
    return _judged(documents, labelled.fold(F.col("doc_id"), 5) == 0, toxicity.toxicity_score(F.col("text"), model))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document."""
    documents, held_out = _read(spark, folder, "documents"), labelled.fold(F.col("doc_id"), 3) == 1
    model = quality.train_quality(documents, _read(spark, folder, "labels"), ~held_out)
    return _judged(documents, held_out, quality.quality_score(F.col("text"), F.col("n_chars"), model))


def domain_of(source: Column) -> Column:
    """The domain a source belongs to in the mix."""
    return (F.when(source.isin(CRAWL), "crawl").when(source.isin(CURATED), "curated").otherwise("community"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents the training mix takes, and in how many epochs."""
    taken = mixing.epochs_of(_read(spark, folder, "documents"), domain_of(F.col("source")), MIX_WEIGHTS)
    return taken.select("doc_id", F.col("_domain").alias("domain"), "lang", "source",
                        mixing.token_count(F.col("text")).alias("n_tokens"), F.col("_epochs").alias("epochs"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's url.

    Urls end in the number of the document they show, whose labels say
    whether it was wanted; rules are mined from those.
    """
    pages = _read(spark, folder, "pages").select("page_id", "url")
    shown = F.regexp_extract(url_rules.path_of(F.col("url")), "/([0-9]{1,18})", 1).try_cast("long")
    unwanted = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels = (_read(spark, folder, "labels").where("doc_id is not null").groupBy("doc_id")
              .agg(F.max(unwanted).alias("unwanted")))
    seen = pages.select("url", shown.alias("doc_id")).join(labels, "doc_id")
    return url_rules.judge_urls(pages, URL_RULES, url_rules.mine_rules(seen))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-copy group of every document."""
    return near_copies.near_copy_groups(_read(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return decontamination.benchmark_matches(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def tokenizer_definition(folder: str | None = None) -> str:
    """The tokenizer's definition, read on the Spark driver and sent along."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def tokens_of(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Write the documents as token files and read back one row for each."""
    folder = f"{checkpoint_root(spark)}/marquee-tokens/{uuid.uuid4().hex}"
    token_files.write_token_files(documents, folder, tokenizer_definition(), END_ID)
    return token_files.read_token_files(spark, folder)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document lies in the token files, and a checksum of its ids."""
    return tokens_of(spark, _read(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return vector_search.nearest(_read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document among those that share four fifths of their four-word shingles."""
    found = duplicates.duplicate_groups(_read(spark, folder, "documents"), shingle_words=4, percent=80)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizers, ALIGNED_FILES[0]), encoding="utf-8") as file:
        definition = file.read()
    with open(os.path.join(tokenizers, ALIGNED_FILES[1]), "rb") as file:
        model = file.read()
    return token_alignment.align_tokenizers(_read(spark, folder, "documents"), definition, model)
