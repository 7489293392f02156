"""How much text Spark hands to a Python worker at once."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_BYTES = "8m"


def small_batches(spark: SparkSession) -> None:
    """Hand texts over a few megabytes at a time, for the rest of the session.

    Spark's own limit lets a worker hold 64 MB of text several times over, and
    workers keep that memory between stages.  Results don't depend on it.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
