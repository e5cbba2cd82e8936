"""Exact search for the largest inner products with one KD-tree per shard of vectors.

Vectors are dealt into shards. A shard's tree splits at medians and keeps the tight box of
every node; the largest inner product of a query with any point of a box bounds what the node
can offer. Each query first visits its home shard, best node first. Its k-th best score there
travels with it to all other shards, where nodes that cannot reach it are never opened.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstrata.session import ensure_checkpoint_dir

LEAF_ROWS = 64
SHARD_ROWS = 8192
BLOCK_QUERIES = 1024
#: Components must be smaller, so that inner products fit a 64-bit integer.
COMPONENT_LIMIT = 1 << 28
FOUND = "query_id long, vec_id long, score long"


def whole_components(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component; null if any is null, not finite or too large."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x.cast("double") * scale) < COMPONENT_LIMIT))
    return F.when(usable, scaled)


class BoxTree:
    """A KD-tree over whole-numbered vectors: median splits, tight boxes, rows in leaf order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.rows = np.arange(len(ids))
        self.low, self.high, self.span, self.children = [], [], [], []
        self._grow(vectors, 0, len(ids))
        self.ids, self.vectors = ids[self.rows], vectors[self.rows]
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _grow(self, vectors: np.ndarray, start: int, stop: int) -> int:
        inside = vectors[self.rows[start:stop]]
        low, high, node = inside.min(axis=0), inside.max(axis=0), len(self.span)
        self.low.append(low)
        self.high.append(high)
        self.span.append((start, stop))
        self.children.append(None)
        widest = int(np.argmax(high - low)) if len(low) else 0
        if stop - start > LEAF_ROWS and len(low) and high[widest] > low[widest]:
            half = (stop - start) // 2
            order = np.argpartition(inside[:, widest], half)
            self.rows[start:stop] = self.rows[start:stop][order]
            self.children[node] = (self._grow(vectors, start, start + half),
                                   self._grow(vectors, start + half, stop))
        return node

    def search(self, queries: np.ndarray, own: np.ndarray, floors: np.ndarray,
               k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per query, the ids and scores of its k best rows that score at least its floor."""
        most = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        return [self._best(*query, k) for query in zip(queries, own, floors, most)]

    def _best(self, query: np.ndarray, own: int, floor: float, most: np.ndarray,
              k: int) -> tuple[np.ndarray, np.ndarray]:
        ids, scores = np.empty(0, np.int64), np.empty(0, query.dtype)
        frontier = [(-most[0], 0)]
        while frontier:
            bound, node = heapq.heappop(frontier)
            if -bound < floor:
                break
            if self.children[node]:
                for child in self.children[node]:
                    if most[child] >= floor:
                        heapq.heappush(frontier, (-most[child], child))
                continue
            start, stop = self.span[node]
            products = self.vectors[start:stop] @ query
            better = (products >= floor) & (self.ids[start:stop] != own)
            if better.any():
                ids = np.concatenate([ids, self.ids[start:stop][better]])
                scores = np.concatenate([scores, products[better]])
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                if len(ids) == k:
                    floor = max(floor, scores[-1])
        return ids, scores


def _matrix(vectors: pd.Series, exact_floats: bool) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64 if exact_floats else np.int64)


def _search_shard(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    if not len(vectors) or not len(queries):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
    vectors = vectors.drop_duplicates("id")
    largest = max(np.abs(np.concatenate(frame["vector"].to_numpy())).max(initial=0)
                  for frame in (vectors, queries))
    # Sums of products stay whole in 64-bit floats below 2^53; beyond, integers are used.
    exact_floats = largest * largest * max(1, len(vectors["vector"].iloc[0])) < 2**53
    tree = BoxTree(vectors["id"].to_numpy(), _matrix(vectors["vector"], exact_floats))
    own = queries["id"].to_numpy()
    floors = queries["floor"].fillna(-math.inf).to_numpy()
    found = tree.search(_matrix(queries["vector"], exact_floats), own, floors, k)
    return pd.DataFrame({
        "query_id": np.repeat(own, [len(ids) for ids, _ in found]),
        "vec_id": np.concatenate([ids for ids, _ in found]),
        "score": np.concatenate([scores for _, scores in found]).astype(np.int64)})


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k vectors with the largest inner product for each query, its own row excepted.

    Both tables have id (long) and vector (whole-numbered doubles, see whole_components); other
    columns are ignored. Returns query_id, rank (from 1), vec_id, score; equal scores rank the
    smaller vec_id first, and a query has fewer rows when there are fewer candidates. Null
    vectors take no part, vectors are compared with those of equal length, and of repeated ids
    one row counts. Empty tables give an empty result.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    columns = ["id", "vector", F.size("vector").alias("length")]
    vectors = vectors.where("vector is not null").select(*columns)
    queries = queries.where("vector is not null").select(*columns).dropDuplicates(["id"])
    shards = max(1, math.ceil(vectors.count() / SHARD_ROWS))
    blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))
    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")

    def search(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
        right = right.toDF(*right.columns)  # both sides may come from one table
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
            lambda rows, asked: _search_shard(rows, asked, k), FOUND)

    dealt = vectors.withColumn("shard", shard)
    asked = queries.withColumn("home", shard).withColumn("floor", F.lit(None).cast("double"))
    at_home = search(dealt, asked.withColumnRenamed("home", "shard"),
                     ["length", "shard"]).checkpoint()
    floors = at_home.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count(F.lit(1)) == k, F.min("score").cast("double")).alias("floor"))
    others = F.array_except(F.sequence(F.lit(0), F.lit(shards - 1)), F.array("home"))
    travelling = asked.drop("floor").join(floors, "id", "left").withColumn(
        "block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int")
    ).withColumn("shard", F.explode(others)).drop("home")
    per_block = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    elsewhere = search(per_block, travelling, ["length", "shard", "block"])
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return at_home.unionByName(elsewhere).withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
