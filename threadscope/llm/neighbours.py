"""Nearest neighbours from a forest of sorted hash strings.

Each tree gives every vector a long string of bits (on which side of random
planes it lies) and keeps the strings sorted. Vectors near a query tend to share
a long prefix with it in some tree. A search descends to the longest prefix that
matches anything, then ascends in all trees at once, one bit at a time, until
enough vectors share the shorter prefixes; those are ranked by true distance.

The table is dealt into shards of bounded size, each with a forest of its own,
and queries into blocks. Every block searches every shard and the shards' best
are merged, so all rows are indexed and no task holds more than a shard and a
block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

BITS = 48
TREES = 32
SHARD_ROWS = 16_384
BLOCK_QUERIES = 16_384
# Share of a shard that a search looks at. Vectors without much structure (as
# many directions as dimensions) need a large share to reach a recall of 0.9.
LOOK_AT = 0.5


class PrefixForest:
    """Sorted hash strings over the rows of a matrix."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 0):
        random = np.random.default_rng(seed)
        size = vectors.shape[1]
        planes = np.concatenate([np.linalg.qr(random.standard_normal((size, size)))[0]
                                 for _ in range(-(-trees * BITS // size))], 1)
        self._planes = planes[:, :trees * BITS]
        self._trees = trees
        self._centre = vectors.mean(0) if len(vectors) else np.zeros(size)
        codes = self._codes(vectors)
        self._order = np.argsort(codes, 0, kind="stable").astype(np.int32)
        self._sorted = np.take_along_axis(codes, self._order, 0)

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        """One string of ``BITS`` bits per row and tree, as a whole number."""
        out = np.zeros((len(vectors), self._trees), np.int64)
        for tree in range(self._trees):
            side = (vectors - self._centre) @ self._planes[:, tree * BITS:(tree + 1) * BITS] > 0
            for bit in range(BITS):
                out[:, tree] = out[:, tree] << 1 | side[:, bit]
        return out

    def candidates(self, queries: np.ndarray, least: int) -> Iterator[np.ndarray]:
        """For each query, rows sharing its longest prefixes: at least ``least``
        different rows, or all."""
        codes = self._codes(queries)
        rows = len(self._order)
        lows = np.empty((BITS + 1, *codes.shape), np.int32)
        highs = np.empty_like(lows)
        for depth in range(BITS + 1):
            floor = codes >> BITS - depth << BITS - depth
            for tree in range(self._trees):
                lows[depth, :, tree] = np.searchsorted(self._sorted[:, tree], floor[:, tree])
                highs[depth, :, tree] = np.searchsorted(
                    self._sorted[:, tree], floor[:, tree] + (1 << BITS - depth))
        reached = (highs - lows).sum(2)
        for query in range(len(queries)):
            seen = np.zeros(rows, bool)
            depth = int(np.flatnonzero(reached[:, query] >= min(least, rows))[-1])
            while True:
                for tree in range(self._trees):
                    seen[self._order[lows[depth, query, tree]:highs[depth, query, tree], tree]] = True
                found = np.flatnonzero(seen)
                if len(found) >= least or depth == 0:
                    break
                depth -= 1
            yield found


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int, look_at: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest rows of one shard for each query, as query ids, row ids
    and Euclidean distances. A query's own id is no candidate."""
    forest = PrefixForest(vectors)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    least = max(int(np.ceil(look_at * len(ids))), 4 * k)
    for at, rows in enumerate(forest.candidates(queries, least)):
        rows = rows[ids[rows] != query_ids[at]]
        distance = np.sqrt(((vectors[rows] - queries[at]) ** 2).sum(1))
        # An id may stand in several rows: its nearest counts.
        order = np.lexsort((ids[rows], distance))
        near, best = k, order[:0]
        while len(best) < k and near < 8 * len(order):
            near *= 8
            best = np.sort(np.unique(ids[rows][order[:near]], return_index=True)[1])
        order = order[best[:k]]
        found.append((np.full(len(order), query_ids[at]), ids[rows][order], distance[order]))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: present, all components finite, not zero."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, look_at: float = LOOK_AT) -> DataFrame:
    """The ``k`` nearest vectors found for every query: ``query_id``, ``rank``,
    ``vec_id``, ``score`` (Euclidean distance in double precision).

    Both inputs have ``vec_id`` and ``embedding`` of one length. Unusable vectors
    and rows without an id take no part. Repeated ids count once; ties go to the
    smaller id. Nothing is returned for an empty side.
    """
    vectors, queries = (side.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
                        .filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
                        for side in (vectors, queries))
    sizes = vectors.agg(F.count("*").alias("n")).first().n, queries.agg(F.count("*").alias("n")).first().n
    shards, blocks = -(-max(sizes[0], 1) // SHARD_ROWS), -(-max(sizes[1], 1) // BLOCK_QUERIES)

    def dealt(side: DataFrame, parts: int, own: str, others: int, other: str) -> DataFrame:
        """Each row in one part of its own side and every part of the other."""
        return (side.withColumn(own, F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(parts)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>"))))

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(rows) or not len(asked):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        query_ids, ids, distance = search_shard(
            rows["vec_id"].to_numpy(), _matrix(rows["embedding"]),
            asked["vec_id"].to_numpy(), _matrix(asked["embedding"]), k, look_at)
        return pa.table({"query_id": query_ids, "vec_id": ids, "score": distance})

    found = (dealt(vectors, shards, "shard", blocks, "block").groupBy("shard", "block")
             .cogroup(dealt(queries, blocks, "block", shards, "shard").groupBy("shard", "block"))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
