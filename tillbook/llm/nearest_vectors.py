"""Approximate nearest neighbours by collision-counting hashing.

Vectors are scaled to length one, where the largest cosine is the smallest
distance, and projected on random directions; each direction keeps its vectors
in an array sorted by projection.  A query opens a window around its own
projection in every array.  A vector that lies in many windows collides often
and is probably near, so vectors with enough collisions are verified by their
exact cosine.  Virtual rehashing widens all windows by a factor, counting only
what they newly cover, until the neighbours found are closer than the radius
that the windows stand for, at which nearer ones would have collided.

The table is cut into blocks, each with arrays of its own; every block answers
every query, and the best answers of all blocks are kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 48
#: A vector at the radius differs from the query by a normal deviate times the
#: radius in each direction; a window of 1.5 deviates to each side holds 87 % of
#: them.  Fewer than 70 % of 48 windows happens to 1 in 500 such vectors.
WIDTH = 1.5
THRESHOLD = 0.7
GROWTH = 1.1
FIRST_RADIUS = 0.1
BLOCK = 16_384  # vectors in a block, on average
QUERIES = 4_096  # queries that a block answers in one task, on average


def _dots(units: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Dot products summed in one order for all rows, so that equal vectors tie."""
    return (units * query).sum(axis=1)


class CollisionIndex:
    """Sorted projections of unit vectors."""

    def __init__(self, units: np.ndarray, projections: int = PROJECTIONS, seed: int = 7):
        self.units = units
        directions = np.random.default_rng(seed).standard_normal((units.shape[1], projections))
        self.directions = directions
        values = units @ directions
        self.order = np.argsort(values, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(values.T, self.order, axis=1)
        self.radius = FIRST_RADIUS

    def search(
        self, query: np.ndarray, k: int, own: np.ndarray, names: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Indices and cosines of the `k` nearest vectors verified for a unit
        query, and of those that tie with them, where
        `own` marks those that may not be returned.  Vectors with one number in
        `names` count as one, the nearest of them.

        Ends when `k` of them are within the radius, or all have been verified.
        Starts a little under the radius at which the last search ended."""
        centre = query @ self.directions
        lines = range(len(self.values))
        low = np.array([np.searchsorted(self.values[i], centre[i]) for i in lines])
        high = low.copy()
        hits = np.zeros(len(self.units), np.int16)
        needed, radius = int(THRESHOLD * len(self.values)), self.radius
        seen = own.copy()
        found, cosines = np.zeros(0, np.int64), np.zeros(0)
        while True:
            for i in lines:
                left = np.searchsorted(self.values[i], centre[i] - WIDTH * radius)
                right = np.searchsorted(self.values[i], centre[i] + WIDTH * radius, "right")
                hits[self.order[i, left : low[i]]] += 1
                hits[self.order[i, high[i] : right]] += 1
                low[i], high[i] = min(left, low[i]), max(right, high[i])
            new = np.flatnonzero((hits >= needed) & ~seen)
            seen[new] = True
            # All products at once cost less than copying most vectors.
            fresh = (self.units @ query)[new] if 8 * len(new) > len(seen) else self.units[new] @ query
            found, cosines = np.r_[found, new], np.r_[cosines, fresh]
            within = cosines >= 1 - radius * radius / 2
            near = np.count_nonzero(within)
            if names is not None and near >= k:
                near = len(np.unique(names[found[within]]))
            if near >= k or seen.all():
                break
            radius *= GROWTH
        self.radius = max(FIRST_RADIUS, radius / GROWTH**2)
        tops = cosines
        if names is not None:  # the best cosine of each name
            order = np.argsort(-cosines)
            tops = cosines[order[np.unique(names[found[order]], return_index=True)[1]]]
        if len(tops) > k:  # only the best are worth exact cosines
            found = found[cosines >= np.partition(tops, len(tops) - k)[len(tops) - k] - 1e-9]
        return found, _dots(self.units[found], query)


def _usable(id_col: str, vector_col: str):
    """Rows with an id and a finite vector other than zero."""
    bad = F.exists(F.col(vector_col), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    some = F.exists(F.col(vector_col), lambda x: x != 0)
    return F.col(id_col).isNotNull() & F.coalesce(~bad & some, F.lit(False))


def nearest(
    vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The `k` nearest other vectors found for each row that `is_query` holds
    for: (query_id, rank, id, score), `score` the exact cosine.

    Ties go to the smaller id.  Rows with a null id, or whose vector is null,
    empty, zero or holds null or non-finite components take no part, nor do
    vectors of another length than the query's.  Rows with one id count as one
    vector: the best of them for a query, the smallest as a query.  Other columns are
    not read."""
    usable = vectors.where(_usable(id_col, vector_col)).select(
        F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    queries = usable.where(is_query(F.col("id"))).groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = max(1, -(-usable.count() // BLOCK))
    parts = max(1, -(-queries.count() // QUERIES))
    # Every block meets every part of the queries once.
    data = usable.select(
        "id", "vector", F.pmod(F.monotonically_increasing_id(), F.lit(blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
    )
    asked = queries.select(
        "id", "vector", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
        F.pmod(F.hash("id"), F.lit(parts)).alias("part"),
    )
    columns = ["query_id", "id", "score"]

    def answer(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        sizes = block["vector"].map(len)
        for size, group in asked.groupby(asked["vector"].map(len)):
            same = block[sizes == size]
            if not len(same):
                continue
            ids, raw = same["id"].to_numpy(), np.stack(same["vector"].to_numpy())
            scale = np.abs(raw).max(axis=1, keepdims=True)  # keeps squares finite
            lengths = np.linalg.norm(raw / scale, axis=1, keepdims=True)
            index = CollisionIndex(raw / scale / lengths)
            names, distinct = pd.factorize(ids)
            names = names if len(distinct) < len(ids) else None
            for query_id, vector in zip(group["id"], group["vector"]):
                vector = vector / np.abs(vector).max()
                found, cosines = index.search(vector / np.linalg.norm(vector), k, ids == query_id, names)
                best = pd.DataFrame({"query_id": query_id, "id": ids[found], "score": cosines})
                best = best.sort_values(["score", "id"], ascending=[False, True]).drop_duplicates("id")
                out.append(best.head(k))
        return pd.concat(out) if out else pd.DataFrame(columns=columns)

    kind = dict(usable.dtypes)["id"]
    answers = (
        data.groupBy("block", "part").cogroup(asked.groupBy("block", "part"))
        .applyInPandas(answer, f"query_id {kind}, id {kind}, score double")
        .groupBy("query_id", "id").agg(F.max("score").alias("score"))
    )
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return answers.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score"
    )
