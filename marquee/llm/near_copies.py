"""Near-copies of documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import components
from marquee.llm.fingerprints import simhash_column
from marquee.session import materialize

# Buckets with more members than this are cut again before pairs are compared.
CROWD = 2048


def _variants(rows: DataFrame, width: int) -> DataFrame:
    """One row per fingerprint, segment and wildcard bit.

    The ``2 * width`` bits from ``shift`` on are cut into two segments.  Up to
    three differing bits leave one segment with at most one, so the two
    fingerprints share that segment with the differing bit masked.  The other
    segment is what a further cut starts from.
    """
    segment = F.expr(f"shiftrightunsigned(fingerprint, shift + part * {width}) & {(1 << width) - 1}L")
    return (rows.withColumn("part", F.explode(F.array(F.lit(0), F.lit(1))))
            .withColumn("segment", segment)
            .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(width - 1))))
            .select("fingerprint",
                    F.xxhash64("bucket", "part", "bit",
                               F.expr("segment & ~shiftleft(1L, bit)")).alias("bucket"),
                    (F.col("shift") + (1 - F.col("part")) * width).alias("shift")))


def linked_fingerprints(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints at most ``max_distance`` bits apart.

    Buckets of equal variants that hold one member are dropped before any
    join.  A bucket above :data:`CROWD` members is cut again on the bits it
    leaves open; after the third cut 53 bits agree, so no bucket can hold more
    than 2048 fingerprints.  Every link is found, and each is checked on all
    64 bits.

    Every join here is a merge join.  Spark judges a table by the size of its
    files, which doesn't show that each fingerprint has 64 variants, and would
    broadcast them through the driver.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("two segments find links of 0 to 3 differing bits")
    rows = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("bucket"), F.lit(0).alias("shift"))
    found, width = [], 32
    while True:
        variants = _variants(rows, width)
        sizes = variants.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
        shared = materialize(variants.join(sizes.hint("merge"), "bucket"), "variants")
        crowded = shared.where(F.col("members") > CROWD)
        last = width == 8 or crowded.isEmpty()
        ready = shared if last else shared.where(F.col("members") <= CROWD)
        left = ready.select("bucket", F.col("fingerprint").alias("a"))
        right = ready.select("bucket", F.col("fingerprint").alias("b"))
        found.append(left.join(right.hint("merge"), "bucket").where(
            (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
            .select("a", "b"))
        if last:
            return reduce(DataFrame.unionByName, found).distinct()
        rows, width = crowded, width // 2


def _grouped(prints: DataFrame, max_distance: int) -> DataFrame:
    """``(fingerprint, component_id)`` for the fingerprints of ``(doc_id, fingerprint)``."""
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(linked_fingerprints(firsts, max_distance)).withColumnRenamed("node", "fingerprint")
    linked = firsts.join(roots.hint("merge"), "fingerprint")
    least = linked.groupBy("root").agg(F.min("first_id").alias("least_id"))
    moved = linked.join(least.hint("merge"), "root").select("fingerprint", "least_id")
    return firsts.join(moved.hint("merge"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("least_id", "first_id").alias("component_id"))


def near_copy_groups(documents: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Each document's fingerprint and the smallest doc_id it is linked to.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``.  Documents link when their fingerprints differ in at
    most ``max_distance`` bits, and groups are closed over links.  Copies are
    reduced to one fingerprint before any comparison.  Null, empty and blank
    texts share fingerprint zero.  Repeated rows are returned as often as
    they occur; a null doc_id is returned as null and never names a group
    that holds another id.
    """
    prints = materialize(documents.select(
        "doc_id", simhash_column(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    groups = _grouped(prints, max_distance)
    return prints.join(groups.hint("merge"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(documents: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The documents without near-copies: one row of each group stays.

    The row with the smallest doc_id stays, with every column as it was; rows
    without an id stay only if their whole group has none.  Of rows that
    repeat both id and text, one stays.
    """
    row_key = F.xxhash64("doc_id", "text")
    prints = materialize(documents.select(
        "doc_id", row_key.alias("row_key"),
        simhash_column(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    groups = _grouped(prints, max_distance)
    # A group is named by its smallest id; groups without any id are told
    # apart by a fingerprint of their own.
    named = prints.join(groups.hint("merge"), "fingerprint")
    kept = named.where("doc_id = component_id").groupBy("component_id").agg(F.min("row_key").alias("row_key"))
    nameless = named.where("component_id is null").groupBy("fingerprint").agg(F.min("row_key").alias("row_key"))
    keys = kept.select("row_key").unionByName(nameless.select("row_key")).distinct()
    marked = documents.select(F.struct("*").alias("row"), row_key.alias("row_key")).dropDuplicates(["row_key"])
    return marked.join(keys.hint("merge"), "row_key", "left_semi").select("row.*")
