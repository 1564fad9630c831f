"""Approximate nearest neighbours with a forest of hash prefixes.

Each tree gives every vector a string of 64 bits, one for each of its planes,
and keeps the strings in a sorted array: vectors that share a prefix lie next to
each other. A query goes down to its longest prefix match in every tree and then
up again, one bit at a time in all trees together, until the matches hold enough
candidates. These are ranked by their true distance.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 64
# No search ends before it has found so many different ids, or all there are.
LEAST_FOUND = 128


def fit_planes(sample: np.ndarray, trees: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Planes for every tree and bit, and their offsets.

    A plane stands upright between the centres of two random groups of similar
    vectors, so that the first bits already part the clusters of the data, and
    halves the sample.
    """
    random = np.random.default_rng(seed)
    planes = np.empty((trees * BITS, sample.shape[1]))
    for i in range(len(planes)):
        one, two = sample[random.integers(len(sample), size=2)]
        side = sample @ (one - two)
        part = max(1, len(sample) // 20)
        order = np.argpartition(side, [part - 1, len(side) - part])
        planes[i] = sample[order[-part:]].mean(0) - sample[order[:part]].mean(0)
    return planes, np.median(sample @ planes.T, axis=0)


class Forest:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray, planes: np.ndarray, offsets: np.ndarray):
        self.ids, self.vectors, self.planes, self.offsets = ids, vectors, planes, offsets
        _, self.codes, rows = np.unique(ids, return_inverse=True, return_counts=True)
        self.distinct = len(rows)
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=1)
        self.sorted = np.take_along_axis(strings, self.order, axis=1)
        # All rows of an id count as one together, so a repeated id doesn't crowd out the others.
        self.upto = np.pad(np.cumsum((1 / rows[self.codes])[self.order], axis=1), ((0, 0), (1, 0)))

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """The bit strings of vectors: one row for each tree."""
        above = (vectors @ self.planes.T > self.offsets).reshape(len(vectors), -1, BITS)
        return np.packbits(above, axis=2).view(">u8")[:, :, 0].astype("u8").T.copy()

    def candidates(self, queries: np.ndarray, enough: int) -> Iterable[np.ndarray]:
        """For each query, the vectors that match it in some tree by the longest prefix that gives enough."""
        asked = self.strings(queries)
        low = np.zeros(asked.shape, np.int64)
        high = np.full(asked.shape, len(self.vectors))
        # All trees go down together; a query stops before it would have too few matches.
        going, depth = np.ones(len(queries), bool), np.zeros(len(queries), np.int64)
        for length in range(1, BITS + 1):
            rest = np.uint64((1 << (BITS - length)) - 1)
            lower = np.array([np.searchsorted(s, a & ~rest) for s, a in zip(self.sorted, asked)])
            upper = np.array([np.searchsorted(s, a | rest, "right") for s, a in zip(self.sorted, asked)])
            matches = np.take_along_axis(self.upto, upper, 1) - np.take_along_axis(self.upto, lower, 1)
            going &= matches.sum(0) >= enough
            if not going.any():
                break
            low[:, going], high[:, going], depth[going] = lower[:, going], upper[:, going], length
        for query in range(len(queries)):
            near = self._matches(low[:, query], high[:, query])
            # The trees may all have found the same few, the query itself among them: go up again.
            while depth[query] and len(np.unique(self.codes[near])) < min(LEAST_FOUND, self.distinct):
                depth[query] -= 1
                rest = np.uint64((1 << (BITS - int(depth[query]))) - 1)
                ends = [(np.searchsorted(s, a & ~rest), np.searchsorted(s, a | rest, "right"))
                        for s, a in zip(self.sorted, asked[:, query])]
                near = self._matches(*np.transpose(ends))
            yield near

    def _matches(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The vectors within a range of each tree."""
        found = np.zeros(len(self.vectors), bool)
        for order, a, b in zip(self.order, low, high):
            found[order[a:b]] = True
        return np.flatnonzero(found)

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int, enough: int) -> pa.Table:
        """The k nearest ids among each query's candidates by Euclidean distance, ties to smaller ids.

        One matrix product screens all distances; those that could be among the k
        nearest are then taken from the vectors' own differences.
        """
        squares = (self.vectors ** 2).sum(1)
        screen = (queries ** 2).sum(1)[:, None] + squares - 2 * (queries @ self.vectors.T)
        slack = 1e-9 * (squares.max() + (queries ** 2).sum(1))
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for query, near in enumerate(self.candidates(queries, enough)):
            near = near[self.ids[near] != query_ids[query]]
            if len(near) > k and self.distinct > k:
                rough = screen[query, near]
                least = np.full(self.distinct, np.inf)  # of each id
                np.minimum.at(least, self.codes[near], rough)
                near = near[rough <= np.partition(least, k - 1)[k - 1] + slack[query]]
            apart = np.sqrt(((self.vectors[near] - queries[query]) ** 2).sum(1))
            best = np.lexsort((self.ids[near], apart))
            best = best[np.sort(np.unique(self.ids[near][best], return_index=True)[1])[:k]]
            out.append((np.full(len(best), query_ids[query]), self.ids[near][best], apart[best]))
        columns = [np.concatenate(column) for column in zip(*out)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def usable(vector: Column) -> Column:
    """True for a vector with a direction: no null, infinite or NaN component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame,
    queries: Column,
    k: int = 10,
    trees: int = 12,
    enough: float = 1.5,
    shard_rows: int = 8192,
    block_rows: int = 1024,
    sample_rows: int = 5000,
) -> DataFrame:
    """query_id, rank, vec_id and score (Euclidean distance) of the k nearest rows found for each query.

    ``vectors`` has vec_id and embedding; ``queries`` tells the rows to search for.
    Rows are dealt evenly into shards of about ``shard_rows``, each with a forest of
    its own, and queries into blocks of ``block_rows``, so equal or crowded vectors
    never gather in one task. A search ends when the matches of all trees together
    number ``enough`` times the shard's ids; fewer are faster and find less. Planes
    are fitted on ``sample_rows`` vectors.

    Rows with a null id, an unusable vector (see ``usable``) or another length than
    most take no part. A query's own id is never a neighbour. If an id repeats, its
    least vector is the query and its nearest one the neighbour.
    """
    valid = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    size = valid.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0]
    valid = valid.where(F.size("embedding") == F.lit(size)).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), queries.alias("asked"))
    asked = valid.where("asked").groupBy(F.col("vec_id").alias("query_id")).agg(F.min("embedding").alias("embedding"))
    rows, asked_rows = valid.agg(F.count("*"), F.count_if("asked")).first()
    shards, blocks = -(-rows // shard_rows) or 1, -(-asked_rows // block_rows) or 1
    sample = valid.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").toArrow()
    planes = fit_planes(_matrix(sample), trees) if len(sample) else None

    def search(key: tuple, held: pa.Table, sought: pa.Table) -> pa.Table:
        if not len(held) or not len(sought):
            return pa.table({"query_id": pa.array([], "i8"), "vec_id": pa.array([], "i8"), "score": pa.array([], "f8")})
        forest = Forest(held.column("vec_id").to_numpy(), _matrix(held), *planes)
        return forest.nearest(
            sought.column("query_id").to_numpy(), _matrix(sought), k, max(k + 1, int(enough * forest.distinct)))

    dealt = valid.select(
        "vec_id", "embedding", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shards)).alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    sent = asked.select(
        "query_id", "embedding", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"))
    found = (
        dealt.groupBy("shard", "block").cogroup(sent.groupBy("shard", "block"))
        .applyInArrow(search, "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table.column("embedding").combine_chunks().flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(len(table), -1)
