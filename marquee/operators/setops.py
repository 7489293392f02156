"""Set operations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_shards(shards: list[DataFrame]) -> DataFrame:
    """Concatenate shards by column position, keeping duplicates (UNION ALL)."""
    if not shards:
        raise ValueError("no shards to union")
    return reduce(DataFrame.union, shards)
