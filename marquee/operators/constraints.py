"""Write-time constraints as set-based operators.

Parquet tables enforce no keys or checks, so each rule here tags the rows
that break it instead of failing a write.  None of them uses a window
partitioned by a user key: a key that many requests share is reduced with a
partial aggregate first and the result is joined back on a unique column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import materialize, release

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def assign_dense_ids(df: DataFrame, order_by: str | list[str], start: int, alias: str,
                     only: Column | None = None) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ascending ``order_by`` order.

    ``order_by`` (one column or several) must be unique.  With ``only``,
    just the rows where it holds are numbered (densely, in the same order)
    and the others get NULL; the frame is still read once.

    The input is written out first, so it is computed once although range
    sampling and partitioning both read it.  The rows are then
    range-partitioned and sorted within each partition; a row's id is the
    number of rows in earlier partitions plus its position in its own.  The
    partitioned, sorted rows are written out too, fixing their layout while
    the per-partition counts are taken, and those counts (one row per
    partition) are joined back by broadcast.  No step moves all rows into
    one task.
    """
    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    if only is not None:
        df = df.withColumn("_skip", ~F.coalesce(only, F.lit(False)))
        keys = ["_skip"] + keys
    # Sampling for the range bounds and the partitioning itself must see the
    # same rows in the same order, so the input is fixed first.
    fixed = materialize(df, "ids-input")
    ranged = (fixed.repartitionByRange(*[F.col(k) for k in keys])
                .sortWithinPartitions(*[F.col(k) for k in keys])
                .withColumn("_mono", F.monotonically_increasing_id()))
    tagged = ranged.select("*",
                           F.shiftright("_mono", _POS_BITS).alias("_part"),
                           F.col("_mono").bitwiseAND((1 << _POS_BITS) - 1).alias("_pos"))
    tagged = materialize(tagged.drop("_mono"), "ids-ranked")
    release(fixed)  # everything below reads the ranked copy
    # One row per partition: ordering the counts in a single window is cheap.
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    numbered = (tagged.join(F.broadcast(offsets), "_part")
                      .withColumn(alias, (F.lit(start) + F.col("_offset") + F.col("_pos") + 1).cast("bigint"))
                      .drop("_part", "_pos", "_offset"))
    if only is not None:
        numbered = numbered.withColumn(alias, F.when(~F.col("_skip"), F.col(alias))).drop("_skip")
    return numbered


def max_key(df: DataFrame, column: str) -> int:
    """Largest value of an id column, 0 for an empty table (a single scalar)."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def check_violation(value: Column | str, low, high) -> Column:
    """True when a non-NULL value lies outside ``[low, high]``; NULL passes."""
    v = F.col(value) if isinstance(value, str) else value
    return ~F.coalesce(v.between(low, high), F.lit(True))


def flag_missing_parent(child: DataFrame, key: str, parent: DataFrame, parent_key: str,
                        flag: str) -> DataFrame:
    """Add ``flag``: true when the child's non-NULL ``key`` has no parent row.

    The child's distinct keys are matched against the parent with a semi
    join (the parent is only scanned, and may hold a key more than once),
    and the found keys are joined back.  Rows without a key skip that join,
    so they never gather in one task.
    """
    wanted = child.select(key).where(F.col(key).isNotNull()).distinct()
    found = (wanted.join(parent.select(F.col(parent_key).alias(key)), key, "left_semi")
                   .withColumn("_found", F.lit(True)))
    named = child.where(F.col(key).isNotNull()).join(found, key, "left")
    unnamed = child.where(F.col(key).isNull()).withColumn(flag, F.lit(False))
    return named.withColumn(flag, F.col("_found").isNull()).drop("_found").unionByName(unnamed)


def first_of_key(candidates: DataFrame, keys: list[str], order_by: str,
                 existing: DataFrame | None) -> DataFrame:
    """The earliest candidate of each key: ``(order_by, _stored, _first)``.

    Candidates are reduced to one row per key with the smallest
    ``order_by`` (a partial aggregate, so a key named by many rows is
    combined map-side), and only that row is checked against the stored
    keys.  Joining the result back on the unique ``order_by`` column keeps
    every join balanced.
    """
    first = candidates.groupBy(*keys).agg(F.min(order_by).alias(order_by))
    winners = first.select(order_by, F.lit(True).alias("_first"))
    if existing is None:
        return winners.withColumn("_stored", F.lit(False))
    # Semi join: the stored table is scanned, never de-duplicated or shuffled
    # whole when the candidates are few.
    stored = (first.join(existing.select(*keys), keys, "left_semi")
                   .select(order_by, F.lit(True).alias("_stored")))
    return (winners.join(stored, order_by, "left")
                   .select(order_by, F.coalesce("_stored", F.lit(False)).alias("_stored"), "_first"))


def flag_repeated_keys(candidates: DataFrame, keys: list[str], order_by: str,
                       existing: DataFrame | None, flag: str) -> DataFrame:
    """Add ``flag``: true when the key is already stored, or when an earlier
    candidate (smaller ``order_by``) has the same key; the earliest wins.

    Candidates are reduced to one row per key with the earliest
    ``order_by`` (a partial aggregate, so a key named by many rows is
    combined map-side); that row alone is checked against stored keys, and
    the verdict is joined back on the unique ``order_by`` column.
    """
    winners = first_of_key(candidates, keys, order_by, existing)
    joined = candidates.join(winners, order_by, "left")
    return (joined.withColumn(flag, F.col("_first").isNull() | F.col("_stored"))
                  .drop("_first", "_stored"))
