"""Aggregations: ordered string lists, link counts, averages and metric sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordered_string_agg(value: str, order_by: str, separator: str = ", ") -> Column:
    """Join a group's values with ``separator`` in ``order_by`` order.

    Repeats are kept and NULL values skipped; a group with no values gives
    NULL rather than an empty string.  The aggregate is partial: each task
    combines its own rows before the shuffle.
    """
    sep = separator.replace("\\", "\\\\").replace("'", "\\'")
    return F.expr(f"listagg(`{value}`, '{sep}') WITHIN GROUP (ORDER BY `{order_by}`)")


def string_agg_by(df: DataFrame, keys: list[str], value: str, order_by: str,
                  separator: str = ", ", alias: str = "agg") -> DataFrame:
    return df.groupBy(*keys).agg(ordered_string_agg(value, order_by, separator).alias(alias))


def exact_mean(c: str, scale: int = 2) -> Column:
    """Mean of the non-NULL values as a double: the exact decimal sum divided
    by the count, so the result does not depend on summation order.  The sum
    has all 38 digits, so it holds any number of rows; ``scale`` must cover the
    column's own, as two places do for prices and scores."""
    return F.sum(F.col(c).cast(f"decimal(38,{scale})")).cast("double") / F.count(F.col(c))


def average_by(df: DataFrame, keys: list[str], score: str = "user_rating",
               alias: str = "average_rating") -> DataFrame:
    """Rows, scored rows and mean score per group; NULL keys form one group."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("films"),
        F.count(F.col(score)).alias("rated"),
        exact_mean(score).alias(alias),
    )


def sum_metrics(df: DataFrame, metrics: list[str], by: str = "date",
                prefix: str = "total_") -> DataFrame:
    """Sum each metric per ``by`` value as ``<prefix><metric>``.

    Sums are exact (decimal and bigint), NULLs are skipped, and a total is
    NULL only when every value of the group is NULL.
    """
    return df.groupBy(by).agg(*[F.sum(F.col(m)).alias(f"{prefix}{m}") for m in metrics])


def count_links(parent: DataFrame, links: DataFrame, key: str, counted: str,
                alias: str) -> DataFrame:
    """For every parent row, the number of link rows with a non-NULL
    ``counted`` column; 0, never NULL, for parents without links.

    Links are pre-aggregated per key before joining back, so the join is
    one-to-one and the aggregation combines map-side.
    """
    counts = links.where(F.col(counted).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(alias))
    return (parent.select(key).join(counts, key, "left")
                  .select(key, F.coalesce(F.col(alias), F.lit(0)).cast("bigint").alias(alias)))
