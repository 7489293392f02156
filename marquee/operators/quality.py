"""Declarative data-quality checks.

Each check has two forms: a finder returning the violating rows, and a
counter returning one report row ``(relation, column_name, check_name,
failures, passed)``.  A check passes when it finds nothing.  Counters over
one relation are fused into a single aggregate, so a table is scanned once
for all of its not-null checks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


REPORT_SCHEMA = T.StructType([
    T.StructField("relation", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


# -- finders -----------------------------------------------------------------

def find_not_null(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row ``(key, column_name)`` per row and checked column that is NULL."""
    flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return (df.select(F.col(key), F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("column_name")))


def find_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring in more than one row, with their row count."""
    return (df.where(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("value"))
              .agg(F.count(F.lit(1)).alias("occurrences"))
              .where(F.col("occurrences") > 1))


def find_relationships(child: DataFrame, fks: list[tuple[str, DataFrame, str]],
                       keep: list[str]) -> DataFrame:
    """Child rows whose non-NULL key has no parent, once per failing key."""
    parts = []
    for column, parent, parent_column in fks:
        keys = parent.select(F.col(parent_column).alias(column))
        orphans = child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")
        parts.append(orphans.select(*keep, F.lit(column).alias("column_name")))
    return reduce(DataFrame.unionByName, parts)


# -- counters ---------------------------------------------------------------

@dataclass(frozen=True)
class Check:
    relation: str
    column_name: str | None
    check_name: str


def _report(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("relation").cast("string"), F.col("column_name").cast("string"),
        F.col("check_name").cast("string"), F.col("failures").cast("bigint"),
        (F.col("failures") == 0).alias("passed"))


def count_not_null(df: DataFrame, relation: str, columns: list[str]) -> DataFrame:
    """All not-null checks of one relation in one aggregate, then unpivoted."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in columns
    ])).alias("s")).select("s.*")
    return _report(stacked.select(F.lit(relation).alias("relation"), "column_name",
                                  F.lit("not_null").alias("check_name"), "failures"))


def count_unique(df: DataFrame, relation: str, column: str) -> DataFrame:
    repeated = find_unique(df, column).agg(F.count(F.lit(1)).alias("failures"))
    return _report(repeated.select(F.lit(relation).alias("relation"), F.lit(column).alias("column_name"),
                                   F.lit("unique").alias("check_name"), "failures"))


def count_relationship(child: DataFrame, relation: str, column: str,
                       parent: DataFrame, parent_column: str) -> DataFrame:
    orphans = find_relationships(child.select(column), [(column, parent, parent_column)], [column])
    failures = orphans.agg(F.count(F.lit(1)).alias("failures"))
    return _report(failures.select(F.lit(relation).alias("relation"), F.lit(column).alias("column_name"),
                                   F.lit("relationships").alias("check_name"), "failures"))


def equal_rowcount(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: both full row counts, their absolute difference, and passed."""
    tagged = (left.select(F.lit(1).alias("_l"), F.lit(0).alias("_r"))
                  .unionByName(right.select(F.lit(0).alias("_l"), F.lit(1).alias("_r"))))
    both = tagged.agg(F.coalesce(F.sum("_l"), F.lit(0)).cast("bigint").alias("left_rows"),
                      F.coalesce(F.sum("_r"), F.lit(0)).cast("bigint").alias("right_rows"))
    return both.select("left_rows", "right_rows",
                       F.abs(F.col("left_rows") - F.col("right_rows")).alias("difference"),
                       (F.col("left_rows") == F.col("right_rows")).alias("passed"))


def count_equal_rowcount(left: DataFrame, right: DataFrame, relation: str) -> DataFrame:
    diff = equal_rowcount(left, right)
    return _report(diff.select(F.lit(relation).alias("relation"),
                               F.lit(None).cast("string").alias("column_name"),
                               F.lit("equal_rowcount").alias("check_name"),
                               F.col("difference").alias("failures")))


def union_reports(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)
