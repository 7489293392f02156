"""Exact nearest vectors by inner product, with the threshold algorithm."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vectors in one block of candidates and in one block of queries.
CANDIDATES = 4096
QUERIES = 2048
_NONE = np.iinfo(np.int64).min


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of each row, ties to the smaller id; ids ascend along the columns."""
    scores, rows = scores.copy(), np.arange(len(scores))
    top = np.full((len(scores), k), _NONE), np.full((len(scores), k), np.iinfo(np.int64).max)
    for j in range(min(k, scores.shape[1])):
        at = scores.argmax(axis=1)
        top[0][:, j], top[1][:, j] = scores[rows, at], ids[at]
        scores[rows, at] = _NONE
    top[1][top[0] == _NONE] = np.iinfo(np.int64).max
    return top


def top_k(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
          k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's k best vectors, from lists sorted by dimension.

    Every dimension has a list of the vectors in order of its component, read
    from its top by queries with a positive weight there and from its bottom
    by the others.  Vectors met on the way are scored in full.  A query stops
    once the best score an unmet vector could have is below its k-th result;
    at equality it goes on, since an unmet vector with a smaller id would win.
    A vector with the query's own id never counts.  Integers throughout;
    scores beyond 64 bits count as the largest or smallest such integer.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    size, width = vectors.shape
    # Sums below 2**53 are exact in floating point, where products are fast.
    peak = int(np.abs(queries).max(initial=0)) * int(np.abs(vectors).max(initial=0)) * max(width, 1)
    kind = np.float64 if peak < 2**53 else np.int64 if peak < 2**63 else object
    q, v = queries.astype(kind), vectors.astype(kind)
    lists = np.argsort(vectors, axis=0, kind="stable")
    best = np.full((len(q), k), _NONE), np.full((len(q), k), np.iinfo(np.int64).max)
    met, active = np.zeros(size, dtype=bool), np.arange(len(q))
    depth, step = 0, 32
    while depth < size and len(active):
        reach = min(size, depth + step)
        new = np.zeros(size, dtype=bool)
        new[lists[depth:reach]] = True
        new[lists[size - reach:size - depth]] = True
        new = np.flatnonzero(new & ~met) if width else np.arange(size)
        met[new] = True
        if len(new):
            scores = q[active] @ v[new].T
            scores = (scores.clip(1 - 2**63, 2**63 - 1) if kind is object else scores).astype(np.int64)
            scores[query_ids[active][:, None] == ids[new][None, :]] = _NONE
            found = _best(scores, ids[new], k)
            both = [np.concatenate((old[active], fresh), axis=1) for old, fresh in zip(best, found)]
            first = np.lexsort((both[1], ~both[0]))[:, :k]
            for old, merged in zip(best, both):
                old[active] = np.take_along_axis(merged, first, axis=1)
        depth, step = reach, step * 2
        if met.all():
            break
        edge = np.arange(width)
        low, high = v[lists[depth, edge], edge], v[lists[size - 1 - depth, edge], edge]
        bound = np.maximum(q[active] * low, q[active] * high).sum(axis=1)
        active = active[(bound >= best[0][active, k - 1]).astype(bool)]
    return best


def _matrix(table: pa.Table, name: str) -> np.ndarray:
    column = table.column(name).combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _by_size(table: pa.Table) -> list[pa.Table]:
    """The rows whose components stay below 2**24, and the rest; parts without rows are left out."""
    small = (np.abs(_matrix(table, "vector")) < 1 << 24).all(axis=1)
    return [part for part in (table.filter(pa.array(small)), table.filter(pa.array(~small))) if part.num_rows]


def nearest(embeddings: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
            candidates: int = CANDIDATES, queries: int = QUERIES) -> DataFrame:
    """Each query's ``k`` highest inner products among all other vectors.

    ``embeddings`` has ``vec_id`` and ``embedding``; components become
    ``floor(scale * x)``.  Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``; ties go to the smaller id.  Queries and candidates are dealt
    into blocks by a hash, and every pair of blocks is searched in a task of its
    own, so memory follows the block sizes and the work is that of the stated
    query set.

    Vectors that are null or hold a null or non-finite component, and rows
    without an id, take no part.  Components beyond 64 bits once scaled count
    as the largest or smallest such integer.
    Rows that repeat both id and vector count once.  Vectors are compared with
    those of the same length.
    """
    scaled = F.transform("embedding", lambda x: F.greatest(F.floor(x.cast("double") * scale), F.lit(1 - 2**63)))
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    vectors = (embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
               .where(F.coalesce(usable, F.lit(False)))
               .select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("vector"),
                       is_query.alias("is_query")).distinct()
               .withColumn("width", F.size("vector")))
    rows, asked = vectors.agg(F.count("*"), F.count_if("is_query")).first()
    n_candidates, n_queries = -(-rows // candidates) or 1, -(-asked // queries) or 1
    dealt = F.xxhash64("vec_id", "vector")

    def repeated(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    left = (vectors.where("is_query").withColumn("q_block", F.pmod(dealt, F.lit(n_queries)).cast("int"))
            .select("width", "q_block", repeated(n_candidates).alias("c_block"), "vec_id", "vector"))
    right = (vectors.withColumn("c_block", F.pmod(dealt, F.lit(n_candidates)).cast("int"))
             .select("width", repeated(n_queries).alias("q_block"), "c_block", "vec_id", "vector"))
    schema = pa.schema([("query_id", pa.int64()), ("query_key", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def search(asking: pa.Table, among: pa.Table) -> pa.Table:
        if not asking.num_rows or not among.num_rows:
            return schema.empty_table()
        # Vectors with huge components need slow arithmetic, so the others are searched by themselves.
        parts = [pa.concat_tables(best(q, v) for v in _by_size(among)) for q in _by_size(asking)]
        return pa.concat_tables(parts)

    def best(asking: pa.Table, among: pa.Table) -> pa.Table:
        own = asking.column("vec_id").to_numpy()
        vectors_asking = _matrix(asking, "vector")
        scores, ids = top_k(vectors_asking, own, _matrix(among, "vector"), among.column("vec_id").to_numpy(), k)
        found = scores.ravel() != _NONE
        # Rows that share an id but not a vector stay separate queries.
        key = (vectors_asking * (np.arange(vectors_asking.shape[1]) * 2654435761 + 1)).sum(axis=1)
        return pa.table([np.repeat(own, k)[found], np.repeat(key, k)[found], ids.ravel()[found],
                         scores.ravel()[found]], schema=schema)

    pairs = ["width", "q_block", "c_block"]
    found = left.groupBy(*pairs).cogroup(right.groupBy(*pairs)).applyInArrow(
        search, "query_id long, query_key long, vec_id long, score long")
    ranked = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
