"""Exact top-k search by integer inner product.

Queries and candidates meet in blocks.  Within a block pair the candidates are
an inverted index: per component ("term") the slots that have it and their
weights.  Each query term scatters its weighted postings into a dense array of
scores, and a partition selection keeps the best; a final merge over blocks
ranks each query's survivors.  Every candidate is scored, so the result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchyard.llm.tables import read

QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 16384
_TILE = 64


def _rows(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, and (slot, term, weight) of every non-zero weight; repeated ids keep their smallest vector."""
    ids = table["id"].to_numpy()
    vectors = table["vector"].combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    begins = vectors.offsets.to_numpy()[:-1]
    values = vectors.values.to_numpy(zero_copy_only=False)
    order = np.argsort(ids, kind="stable")
    if len(ids) and (np.diff(ids[order]) == 0).any():
        best: dict[int, int] = {}
        for i in order.tolist():
            vector = lambda j: values[begins[j] : begins[j] + lengths[j]].tolist()
            if ids[i] not in best or vector(i) < vector(best[ids[i]]):
                best[ids[i]] = i
        order = np.array([best[i] for i in sorted(best)])
    slots = np.repeat(np.arange(len(order)), lengths[order])
    terms = np.arange(len(slots)) - np.repeat(np.cumsum(lengths[order]) - lengths[order], lengths[order])
    weights = values[terms + np.repeat(begins[order], lengths[order])]
    some = weights != 0
    return ids[order], slots[some], terms[some], weights[some]


def _number_type(a: np.ndarray, b: np.ndarray, terms: int):
    """The narrowest type in which no score can overflow."""
    top = float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0)) * max(1, terms)
    return np.int32 if top < 2**31 else np.int64 if top < 2**62 else object


def _best(scores: np.ndarray, ids: np.ndarray, own: int, k: int) -> np.ndarray:
    """Slots of the k highest scores without ``own``; ids ascend with slots, so ties go to the smaller id."""
    at = np.searchsorted(ids, own)
    slots = np.arange(len(ids))
    if at < len(ids) and ids[at] == own:
        slots = np.delete(slots, at)
    scores = scores[slots]
    if len(slots) > k:
        limit = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > limit)
        chosen = np.concatenate([above, np.flatnonzero(scores == limit)[: k - len(above)]])
        slots, scores = slots[chosen], scores[chosen]
    return slots


def _search(k: int):
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if queries.num_rows and candidates.num_rows:
            query_ids, query_slots, query_terms, query_weights = _rows(queries)
            ids, slots, terms, weights = _rows(candidates)
            count = int(max(terms.max(initial=-1), query_terms.max(initial=-1))) + 1
            kind = _number_type(weights, query_weights, count)
            order = np.argsort(terms, kind="stable")
            slots, weights = slots[order], weights[order].astype(kind)
            begins = np.searchsorted(terms[order], np.arange(count + 1))
            for first in range(0, len(query_ids), _TILE):
                tile = query_ids[first : first + _TILE]
                own = (query_slots >= first) & (query_slots < first + _TILE)
                sparse = np.zeros((count, len(tile)), kind)
                sparse[query_terms[own], query_slots[own] - first] = query_weights[own]
                scores = np.zeros((len(ids), len(tile)), kind)
                for term in np.unique(query_terms[own]).tolist():
                    posting = slice(begins[term], begins[term + 1])
                    scores[slots[posting]] += np.multiply.outer(weights[posting], sparse[term])
                for i, query in enumerate(tile.tolist()):
                    best = _best(scores[:, i], ids, query, k)
                    found.append((np.full(len(best), query), ids[best], scores[best, i]))
        columns = [np.concatenate(x) if x else np.empty(0, np.int64) for x in (list(zip(*found)) or [(), (), ()])]
        score = np.clip(columns[2], -(2**63), 2**63 - 1)
        return pa.table(
            {"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(score.tolist() if score.dtype == object else score, pa.int64())}
        )

    return run


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, query_block: int = QUERY_BLOCK, candidate_block: int = CANDIDATE_BLOCK
) -> DataFrame:
    """Each query's ``k`` candidates of the highest inner product, ranked from 1, ties to the smaller id.

    Both tables have ``id`` (long) and ``vector`` (list of longs; missing places count
    as 0).  A candidate with the query's own id is left out.  Rows with a null id or
    vector take no part; rows that repeat an id count once, with the smallest vector.
    Scores beyond 64 bits are computed exactly for the ranking and returned clipped.
    Returns ``query_id, rank, vec_id, score``.
    """
    spark = queries.sparkSession
    queries, candidates = (
        x.select("id", "vector").where(F.col("id").isNotNull() & F.col("vector").isNotNull()) for x in (queries, candidates)
    )
    parts = max(spark.sparkContext.defaultParallelism, -(-candidates.count() // candidate_block))
    query_parts = max(1, -(-queries.count() // query_block))

    def block(of: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(of)).cast("int")

    def every(of: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(of - 1)))

    left = queries.select("id", "vector", block(query_parts).alias("q"), every(parts).alias("c"))
    right = candidates.select("id", "vector", block(parts).alias("c"), every(query_parts).alias("q"))
    best = (
        left.groupBy("q", "c")
        .cogroup(right.groupBy("q", "c"))
        .applyInArrow(_search(k), "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, path: str, k: int = 5, every: int = 50, scale: int = 256) -> DataFrame:
    """The ``k`` best matches of every ``every``-th embedding among all others, on components scaled to integers.

    Vectors that are null or hold a null or non-finite component take no part.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vectors = (
        read(spark, path, "embeddings")
        .where(F.col("embedding").isNotNull() & F.forall("embedding", lambda x: F.coalesce(finite(x), F.lit(False))))
        .select(
            F.col("vec_id").alias("id"),
            F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double"))).alias("vector"),
        )
    )
    return top_k(vectors.where(F.col("id") % every == 0), vectors, k)
