"""Near-duplicates of documents: word shingles compared through min-max hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import components
from marquee.llm.shingle_sets import shingle_sets
from marquee.llm.word_hashes import mix
from marquee.session import materialize, release

# Each permutation gives two values of the signature, its minimum and its maximum.
PERMUTATIONS = 64
# Values in a band.  At a similarity of 0.8, 32 bands of 4 miss one link in 20 million.
BAND_VALUES = 4
# Documents, and shingles of theirs, that one task compares with each other at a time.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 512, 1 << 19

_random = np.random.default_rng(20240812)
_PERMUTE = _random.integers(1, 2**63, PERMUTATIONS, dtype=np.uint64) | np.uint64(1)
_IN_BAND = _random.integers(1, 2**63, BAND_VALUES, dtype=np.uint64) | np.uint64(1)


def min_max_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of ``2 * PERMUTATIONS`` values for every set, none of which may be empty.

    Two sets agree in the minimum under a permutation as often as they are
    similar, and so in the maximum.  Keeping both halves the hashing, and the
    two vary against each other, so the share of equal values is a closer
    estimate than that of as many independent minima.
    """
    if not sets:
        return np.empty((0, 2 * PERMUTATIONS), dtype=np.uint64)
    hashes, first = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), PERMUTATIONS, 2), dtype=np.uint64)
    for k, factor in enumerate(_PERMUTE):
        permuted = hashes * factor
        out[:, k, 0] = np.minimum.reduceat(permuted, first)
        out[:, k, 1] = np.maximum.reduceat(permuted, first)
    return out.reshape(len(sets), -1)


def buckets(signatures: np.ndarray) -> np.ndarray:
    """A bucket for every band of every signature; bands never share one."""
    bands = signatures.reshape(len(signatures), -1, BAND_VALUES)
    return mix((mix(bands) * _IN_BAND).sum(axis=2, dtype=np.uint64) + np.arange(bands.shape[1], dtype=np.uint64)).view(np.int64)


def _content(sets: list[np.ndarray]) -> list[int | None]:
    """A key that equal sets share; none for the empty set."""
    return [int(mix(s).sum(dtype=np.uint64).astype(np.int64)) if len(s) else None for s in sets]


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int64), *(r.view(np.int64) for r in rows)]))


def _sketches(documents: DataFrame, shingle_words: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column("text"), shingle_words)
            found = iter(buckets(min_max_signatures([s for s in sets if len(s)])))
            rows = [next(found) if len(s) else np.empty(0, np.int64) for s in sets]
            yield pa.record_batch([batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                                   pa.array(_content(sets), pa.int64()), _lists(rows)],
                                  ["doc_id", "n_shingles", "content", "buckets"])

    return documents.mapInArrow(sketch, "doc_id long, n_shingles long, content long, buckets array<long>")


def _full_sets(documents: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """``(content, shingles)`` of the wanted texts, one row for each content."""
    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column("text"), shingle_words)
            yield pa.record_batch([pa.array(_content(sets), pa.int64()), _lists(sets), batch.column("wanted")],
                                  ["content", "shingles", "wanted"])

    # An id may stand on several texts, and a row may be repeated.
    return (documents.join(wanted, "doc_id").select("text", "wanted")
            .mapInArrow(sets_of, "content long, shingles array<long>, wanted long")
            .where("content = wanted").select("content", "shingles").dropDuplicates(["content"]))


def _similar(shared, size, other, percent: int):
    return 100 * shared >= percent * (size + other - shared)


def links_across(keys: np.ndarray, roots: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between documents of different groups, found on their full sets.

    Every shingle is counted against all sets at once, so no pair is listed
    unless it is a link.  The largest group need not be looked up, only the others.
    """
    sizes = np.array([len(s) for s in sets])
    first = np.cumsum(sizes) - sizes
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    groups, counts = np.unique(roots, return_counts=True)
    marked, found = np.zeros(codes.max() + 1, dtype=np.int64), []
    for i in np.flatnonzero(roots != groups[counts.argmax()]):
        own = codes[first[i]:first[i] + sizes[i]]
        marked[own] = 1
        shared = np.add.reduceat(marked[codes], first)
        marked[own] = 0
        found += [(int(keys[i]), int(keys[j]))
                  for j in np.flatnonzero((roots != roots[i]) & _similar(shared, sizes[i], sizes, percent))]
    return found


def _missing_links(courts: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between roots that documents compared with the same leader still have."""
    members = courts.join(roots, courts["content"] == roots["node"], "left").select(
        "leader", "content", "shingles", F.coalesce("root", "content").alias("root"))
    open_courts = (members.groupBy("leader").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.count("*").alias("n"),
                                                 F.sum(F.size("shingles")).alias("weight")).where("least < most")
                   .select("leader", F.ceil(F.greatest(F.col("n") / BLOCK_DOCUMENTS, F.col("weight") / BLOCK_SHINGLES))
                           .cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("content"), "blocks").cast("int")
    dealt = (members.join(open_courts, "leader").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("leader", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "content", "root", "shingles"))
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(group: pa.Table) -> pa.Table:
        roots_of = group.column("root").to_numpy()
        shingles = [s.values.to_numpy() for s in group.column("shingles").combine_chunks()]
        # Links between roots are all that is left to find.
        pairs = set(links_across(roots_of, roots_of, shingles, percent)) if len(shingles) > 1 else ()
        return pa.table(list(zip(*pairs)) or [[], []], schema=schema)

    return dealt.groupBy("leader", "low", "high").applyInArrow(compare, "a long, b long").distinct()


def duplicate_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Each document's number of distinct shingles and the smallest doc_id it is linked to.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``.  Documents link
    when the shingles they share are at least ``percent`` of those they have
    together; groups are closed over links.  Documents with equal sets are one
    from the start.  Those in a bucket are held against the bucket's leader;
    most then are in one group.  Only documents of different groups that met
    the same leader are compared further, in blocks, so a crowd of
    near-copies isn't expanded into pairs.  Every link is confirmed on full sets.

    Null, empty and blank texts have no shingles and link with nothing.  Rows
    without an id link with nothing either and get a null component.  Repeated
    rows are returned as often as they occur; of different texts under one
    id, each is judged by itself.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = materialize(_sketches(texts, shingle_words), "sketches")
    contents = (sketches.where("doc_id is not null and content is not null").groupBy("content")
                .agg(F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets")))
    members = contents.select("content", F.explode("buckets").alias("bucket"))
    leaders = (members.groupBy("bucket").agg(F.min("content").alias("leader"), F.count("*").alias("n")).where("n > 1")
               .select("bucket", "leader"))
    pairs = materialize(members.join(leaders, "bucket").where("content != leader").select("content", "leader").distinct(), "pairs")
    used = pairs.select("content").unionByName(pairs.select(F.col("leader").alias("content"))).distinct()
    wanted = contents.join(used, "content").select("doc_id", F.col("content").alias("wanted"))
    sets = _full_sets(texts, wanted, shingle_words)
    shared = F.size(F.array_intersect("shingles", "led"))
    courts = materialize(
        pairs.join(sets, "content").join(sets.select(F.col("content").alias("leader"), F.col("shingles").alias("led")), "leader")
        .select("leader", "content", "shingles",
                _similar(shared, F.size("shingles"), F.size("led"), percent).alias("linked")), "courts")
    roots = materialize(components(courts.where("linked").select("content", "leader")), "roots")
    merged = components(_missing_links(courts, roots, percent))
    firsts = contents.select("content", F.col("doc_id").alias("first_id"))
    near = (firsts.join(roots.withColumnRenamed("node", "content"), "content", "left")
            .withColumn("root", F.coalesce("root", "content"))
            .join(merged.select(F.col("node").alias("root"), F.col("root").alias("top")), "root", "left")
            .select("content", "first_id", F.coalesce("top", "root").alias("root")))
    near = materialize(near, "groups")
    least = near.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = near.join(least, "root").select("content", "component_id")
    for stage in (pairs, courts, roots):
        release(stage)
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return sketches.join(named, "content", "left").select("doc_id", "n_shingles", component.alias("component_id"))
