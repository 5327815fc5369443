"""Nearest neighbours by largest inner product, from randomly rotated one-bit codes."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.workers import share_package

#: Vectors compared at once in one task: this many queries with this many candidates.
QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 8192

#: Standard deviations by which an estimate may be off before a neighbour is missed.
BOUND_DEVIATIONS = 3.0

FOUND = "query_id long, vec_id long, score double"


def rotation(size: int, seed: int = 42) -> np.ndarray:
    """A random orthogonal matrix, the same for every block."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


class OneBitCodes:
    """Unit vectors reduced to the signs of their rotated components and one correction scalar each.

    The code of a vector o is the nearest corner x of a cube turned at random. With a
    unit query q, <x, q> / <x, o> estimates <o, q> without bias; its error shrinks with
    the square root of the number of components and is bounded by ``errors``.
    """

    def __init__(self, vectors: np.ndarray):
        size = vectors.shape[1]
        turned = vectors @ rotation(size)
        self.size = size
        self.bits = np.packbits(turned > 0, axis=1)
        self.alignment = np.abs(turned).sum(1) / math.sqrt(size)
        self.errors = BOUND_DEVIATIONS * np.sqrt(np.maximum(1 / self.alignment**2 - 1, 0) / max(size - 1, 1))

    def estimate(self, queries: np.ndarray) -> np.ndarray:
        """Estimated inner products of unit queries (rows) with all coded vectors."""
        turned = (queries @ rotation(self.size)).astype(np.float32)
        # <x, q> is twice the sum of q over the set bits, less the sum of q
        corners = np.unpackbits(self.bits, axis=1, count=self.size).astype(np.float32)
        inner = (2 * (turned @ corners.T) - turned.sum(1, keepdims=True)) / math.sqrt(self.size)
        return inner / self.alignment.astype(np.float32)


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k largest scores, ties to the smaller id."""
    if len(scores) > k:
        some = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        some = np.arange(len(scores))
    return some[np.lexsort((ids[some], -scores[some]))][:k]


def search_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest of one block of vectors for each query: query ids, vector ids and scores.

    The best by estimate are scored exactly first; the k-th of them is a floor, and every
    other vector whose estimate plus error bound reaches it is scored as well.
    """
    lengths = np.linalg.norm(vectors, axis=1)
    codes = OneBitCodes(vectors / lengths[:, None])
    query_lengths = np.linalg.norm(queries, axis=1)
    estimates = codes.estimate(queries / query_lengths[:, None])
    out = []
    for query_id, query, length, estimate in zip(query_ids, queries, query_lengths, estimates):
        scale = lengths * length
        guess = estimate * scale
        usable = ids != query_id
        guess[~usable] = -np.inf
        likely = np.argpartition(guess, len(guess) - k)[len(guess) - k :] if len(guess) > k else np.arange(len(guess))
        likely = likely[usable[likely]]
        if not len(likely):
            continue
        floor = (vectors[likely] @ query).min() if len(likely) == k else -np.inf
        rerank = np.flatnonzero(usable & (guess + codes.errors * scale >= floor - 1e-6 * abs(floor)))
        rerank = np.union1d(rerank, likely)
        scores = (vectors[rerank] * query).sum(1)
        best = _first(scores, ids[rerank], k)
        out.append((np.full(len(best), query_id), ids[rerank][best], scores[best]))
    if not out:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return tuple(np.concatenate(c) for c in zip(*out))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k vectors with the largest inner product for each query, its own row left out.

    Both tables have vec_id and embedding. Queries and vectors are dealt to blocks of
    bounded size, and every block of queries meets every block of vectors once; a task
    returns k rows per query, which are merged. Every vector is coded and considered;
    the one-bit codes only spare most of them the exact inner product.

    Returns query_id, rank (from 1), vec_id and score, the inner product in double
    precision; ties go to the smaller vec_id, and a query with fewer candidates gets
    them all. Vectors that are null, empty or zero, or hold null, infinite or NaN
    components, take no part, nor do rows without a vec_id; vectors of different length
    are never compared. Repeated rows count once. Other columns are not read.
    """
    share_package(vectors.sparkSession)

    def usable(df: DataFrame) -> DataFrame:
        v = F.col("embedding").cast("array<double>")
        whole = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        out = df.select(F.col("vec_id").cast("long"), v.alias("embedding"))
        return out.filter(F.col("vec_id").isNotNull() & F.coalesce(whole & F.exists("embedding", lambda x: x != 0), F.lit(False)))

    left, right = usable(queries), usable(vectors)
    query_blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    vector_blocks = max(1, math.ceil(vectors.count() / CANDIDATE_BLOCK))

    def grid(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Deal rows to blocks, and copy each block to all blocks of the other table."""
        dealt = df.withColumn("size", F.size("embedding")).withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    left = grid(left, "query_block", query_blocks, "vector_block", vector_blocks)
    right = grid(right, "vector_block", vector_blocks, "query_block", query_blocks)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        sides = []
        for side in (left, right):
            ids = side.column("vec_id").to_numpy()
            values = side.column("embedding").combine_chunks().flatten().to_numpy() if len(ids) else np.zeros(0)
            ids, first = np.unique(ids, return_index=True)
            sides += [ids, values.reshape(len(side), -1)[first] if len(ids) else values.reshape(0, 0)]
        found = search_block(*sides, k) if len(left) and len(right) else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    key = ("size", "query_block", "vector_block")
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
