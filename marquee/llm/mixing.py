"""Mixing sources to target weights over a tree of domains, languages and sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import materialize

LEVELS = ("domain", "lang", "source")
# Ranges that an epoch's order is cut into; only one of them is ever sorted.
RANGES = 4096


def token_count(text: Column) -> Column:
    """Words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _weight(level: str, weights: dict[str, dict[str, float]], default: float) -> Column:
    listed = F.lit(None).cast("double")
    for name, weight in weights.get(level, {}).items():
        listed = F.when(F.col(level) == name, F.lit(float(weight))).otherwise(listed)
    return F.coalesce(listed, F.lit(float(default)))


def _shared(nodes: DataFrame, parent: list[str], weight: Column) -> DataFrame:
    """Split each parent's ``budget`` among its children as ``granted``.

    Children get tokens in proportion to their weights until they can hold no
    more; what a full child leaves goes to its siblings in the same proportion.
    With children in the order they fill up, the common level is the largest
    of what is left over the weights still open.
    """
    nodes = nodes.withColumn("weight", weight)
    fills_at = F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight"))
    siblings = Window.partitionBy(*parent)
    order = siblings.orderBy(fills_at.asc_nulls_last(), *LEVELS[:len(parent) + 1])
    filled = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    still_open = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (nodes.withColumn("level", F.when(F.col("weight") > 0, (F.col("budget") - filled) / still_open))
            .withColumn("level", F.max("level").over(siblings))
            .withColumn("granted", F.coalesce(F.least("capacity", F.col("weight") * F.col("level")), F.lit(0.0))))


def leaf_budgets(leaves: DataFrame, weights: dict[str, dict[str, float]], total: int | None = None,
                 max_epochs: int = 4, default: float = 0.05) -> DataFrame:
    """Tokens for each leaf of the tree.

    ``leaves`` has the three levels and ``tokens``.  The total, by default all
    tokens there are, is divided by domain, then within each domain by language,
    then by source.  A node holds at most ``max_epochs`` times its tokens, so a
    shortage is made up by siblings first and reaches other branches only when
    the whole branch is short.  Returns the levels, ``tokens`` and ``budget``.
    """
    given = F.lit(float(total)) if total is not None else F.sum("tokens").over(Window.partitionBy())
    tree = leaves.withColumn("budget", given.cast("double"))
    for depth, level in enumerate(LEVELS):
        path, parent = list(LEVELS[:depth + 1]), list(LEVELS[:depth])
        nodes = tree.groupBy(*path).agg((F.sum("tokens") * float(max_epochs)).alias("capacity"),
                                        F.max("budget").alias("budget"))
        granted = _shared(nodes, parent, _weight(level, weights, default)).select(*path, "granted")
        tree = tree.join(granted, path).withColumn("budget", F.col("granted")).drop("granted")
    return tree.select(*LEVELS, "tokens", F.floor(F.col("budget") + 1e-6).alias("budget"))


def _taken(documents: DataFrame, domain: Column, weights: dict[str, dict[str, float]], total: int | None = None,
           max_epochs: int = 4, default: float = 0.05, seed: int = 1) -> DataFrame:
    """``row``, a struct of a document's columns, with ``_domain`` and ``_epochs``.

    A leaf whose budget covers its tokens several times is taken whole as
    often; of the last, partial epoch it gives the documents at the front of a
    seeded order whose tokens still fit.  Rows that repeat id and text stay
    together.  Null domains, languages and sources count as the name ''.

    The order of an epoch is a hash.  Tokens are summed by ranges of it, and
    only the range in which a leaf's budget ends is sorted, so a source with
    a third of the corpus is no burden to a single task.
    """
    names = {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}
    levels = [F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in names.items()]
    key = F.xxhash64("doc_id", "text")
    rows = materialize(documents.select(*levels, key.alias("key"), token_count(F.col("text")).alias("n")), "mix")
    budgets = leaf_budgets(rows.groupBy(*LEVELS).agg(F.sum("n").alias("tokens")), weights, total, max_epochs, default)
    leaves = materialize(budgets.withColumn("whole", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens")))
                                            .otherwise(1).cast("int"))
                         .withColumn("rest", F.col("budget") - F.col("whole") * F.col("tokens")), "leaves")
    order = F.xxhash64(F.lit(seed), "whole", "key")
    front = F.floor(F.shiftrightunsigned("place", 1) / (2.0 ** 63 / RANGES))
    placed = (rows.join(leaves, list(LEVELS)).where("rest > 0").withColumn("place", order).withColumn("range", front))
    before = Window.partitionBy(*LEVELS).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ends = (placed.groupBy(*LEVELS, "range").agg(F.sum("n").alias("in_range"), F.max("rest").alias("rest"))
            .withColumn("earlier", F.coalesce(F.sum("in_range").over(before), F.lit(0)))
            .where("earlier <= rest and earlier + in_range > rest").select(*LEVELS, "range", "earlier"))
    # Equal places are peers, so repeated rows are taken or left together.
    sofar = Window.partitionBy(*LEVELS).orderBy(F.col("place")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inside = (placed.join(ends, [*LEVELS, "range"]).withColumn("place", F.shiftrightunsigned("place", 1))
              .withColumn("fits", F.col("earlier") + F.sum("n").over(sofar) <= F.col("rest")))
    cuts = inside.groupBy(*LEVELS).agg(F.max("range").alias("cut_range"),
                                       F.max(F.when(F.col("fits"), F.col("place"))).alias("cut_place"))
    plan = materialize(leaves.join(cuts, list(LEVELS), "left").select(
        *[F.col(c).alias(f"_{c}") for c in LEVELS], F.col("whole").alias("_whole"), F.col("rest").alias("_rest"),
        F.col("cut_range").alias("_cut_range"), F.col("cut_place").alias("_cut_place")), "plan")
    marked = documents.select(F.struct("*").alias("row"), *[c.alias(f"_{n}") for c, n in zip(levels, LEVELS)], key.alias("_key"))
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_whole", "_key"), 1)
    in_front = F.floor(place / (2.0 ** 63 / RANGES)) < F.col("_cut_range")
    partial = (F.col("_rest") > 0) & (F.coalesce(in_front, F.lit(False)) | F.coalesce(place <= F.col("_cut_place"), F.lit(False)))
    return (marked.join(plan, [f"_{c}" for c in LEVELS])
            .withColumn("_epochs", F.col("_whole") + partial.cast("int")).where("_epochs > 0")
            .select("row", "_domain", "_epochs"))


def epochs_of(documents: DataFrame, domain: Column, weights: dict[str, dict[str, float]], **options) -> DataFrame:
    """The documents with ``_domain`` and ``_epochs``: how often the mix takes each.

    Columns of the documents that have one of these two names are replaced.
    """
    taken = _taken(documents, domain, weights, **options)
    kept = [F.col("row").getField(c).alias(c) for c in documents.columns if c not in ("_domain", "_epochs")]
    return taken.select(*kept, "_domain", "_epochs")


def mix_sources(documents: DataFrame, domain: Column, weights: dict[str, dict[str, float]], **options) -> DataFrame:
    """The mixed corpus: each document, with its columns as they were, as often as :func:`epochs_of` takes it."""
    taken = _taken(documents, domain, weights, **options)
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("_epochs")))).select("row.*")
