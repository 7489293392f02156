"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import materialize, release


def _hook_larger(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (both.join(least.hint("merge"), "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _hook_smaller(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least.hint("merge"), "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                           F.bit_xor(F.xxhash64("b", "a"))).first())


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node, as ``(node, root)``.

    ``links`` has two columns of node ids; ``root`` is the smallest id that
    can be reached.  Links are re-hung on ever smaller neighbours until every
    component is a star, which takes a number of passes that grows with the
    logarithm of the largest component.  Each pass is written to the shared
    checkpoint folder, so a lost executor repeats one pass at most.  A node
    linked only to itself, and null ids, do not appear.  Links are joined by
    merging: the files of stars are so small for their rows that Spark would
    broadcast many millions of them.
    """
    a, b = links.columns
    stars = materialize(links.where(F.col(a) != F.col(b))
                        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    seen = _digest(stars)
    while True:
        hung = materialize(_hook_smaller(_hook_larger(stars)), "links")
        release(stars)
        stars, before = hung, seen
        seen = _digest(stars)
        if seen == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
