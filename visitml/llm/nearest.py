"""Exact top-k search by inner product over KD-trees, one tree for each shard of vectors.

A shard is split at medians, and every node keeps the tight box around its
vectors. No vector in a box scores above the box's bound, so a query visits the
leaves from the highest bound down and ends when the bound falls below its k-th
score. The k-th score that a query reaches in one shard is its starting bar in
the others, where most leaves are then never read.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitml.llm.scratch import stored

#: Components are compared as whole numbers of this fraction, so scores are exact.
SCALE = 1024
SHARD_ROWS = 8192
QUERY_ROWS = 4096
LEAF_ROWS = 64
RESULT = "query_id long, vec_id long, score long"


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of each component; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


class KdTree:
    """Leaves of a median-split tree with the tight boxes of its nodes."""

    def __init__(self, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS) -> None:
        self.vectors, self.nodes = vectors, []
        self._split(np.arange(len(vectors)), leaf_rows)
        self.low = np.array([n[0] for n in self.nodes])
        self.high = np.array([n[1] for n in self.nodes])

    def _split(self, rows: np.ndarray, leaf_rows: int) -> int:
        own = self.vectors[rows]
        low, high = own.min(0), own.max(0)
        number = len(self.nodes)
        self.nodes.append([low, high, rows, None])
        if len(rows) > leaf_rows and (low < high).any():
            axis = int(np.argmax(high - low))
            order = rows[np.argsort(own[:, axis], kind="stable")]
            half = len(order) // 2
            self.nodes[number][3] = self._split(order[:half], leaf_rows), self._split(order[half:], leaf_rows)
        return number

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest inner product that each query can have in each node's box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def leaves(self, bounds: np.ndarray, bar: float) -> list[int]:
        """The leaves whose boxes and surrounding boxes reach the bar, best first."""
        found, open_nodes = [], [0]
        while open_nodes:
            node = open_nodes.pop()
            if bounds[node] >= bar:
                children = self.nodes[node][3]
                if children is None:
                    found.append(node)
                else:
                    open_nodes.extend(children)
        return sorted(found, key=lambda n: -bounds[n])

    def search(self, ids: np.ndarray, query_id: int, query: np.ndarray, bounds: np.ndarray, k: int, bar: float) -> list[tuple[int, int]]:
        """The k best (score, vec_id) at or above the bar, ties to the smaller id."""
        best: list[tuple[int, int]] = []
        for leaf in self.leaves(bounds, bar):
            if bounds[leaf] < bar:
                break
            rows = self.nodes[leaf][2]
            scores = self.vectors[rows] @ query
            good = (scores >= bar) & (ids[rows] != query_id)
            if good.any():
                best = sorted([*best, *zip(scores[good].astype(np.int64).tolist(), ids[rows][good].tolist())], key=lambda x: (-x[0], x[1]))[:k]
                if len(best) == k:
                    bar = max(bar, best[-1][0])
        return best


def _search_shard(k: int):
    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(queries):
            # doubles hold every sum of these products exactly
            tree = KdTree(np.stack(rows["vector"].to_numpy()).astype(np.float64))
            ids, points = rows["vec_id"].to_numpy(), np.stack(queries["point"].to_numpy()).astype(np.float64)
            bounds = tree.bounds(points)
            for query_id, point, bar, bound in zip(queries["query_id"].tolist(), points, queries["bar"].fillna(-np.inf), bounds):
                found += [(query_id, i, s) for s, i in tree.search(ids, query_id, point, bound, k, bar)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")
    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, shard_rows: int = SHARD_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """The k vectors with the highest inner product with each query, itself excluded.

    ``vectors`` has vec_id and embedding. Returns query_id, rank from 1, vec_id
    and score, exact in whole numbers; ties go to the smaller vec_id. Vectors
    that are null, or hold null or non-finite components, take no part. A query
    with fewer than k others gets all of them; an empty table gives no rows.
    Vectors must have one length.

    Queries are searched in blocks, each against every shard, so a task holds
    one block and one shard whatever the table's size.
    """
    points = stored(vectors.select("vec_id", whole_numbers(F.col("embedding")).alias("vector"), is_query.alias("is_query"))
                    .filter(F.col("vector").isNotNull() & (F.size("vector") > 0)), "vectors")
    total, asked = points.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    shards, blocks = max(1, -(-total // shard_rows)), max(1, -(-asked // query_rows))
    dealt = points.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    queries = dealt.filter("is_query").select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("point"), F.col("shard").alias("shard"), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"))
    rows = dealt.select("vec_id", "vector", "shard").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def search(asked_where: DataFrame) -> DataFrame:
        return rows.groupBy("shard", "block").cogroup(asked_where.groupBy("shard", "block")).applyInPandas(_search_shard(k), RESULT)

    own = stored(search(queries.withColumn("bar", F.lit(None).cast("double"))), "own-shard-scores")
    bars = own.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).cast("double").alias("bar"))
    elsewhere = queries.join(bars, "query_id", "left").withColumn(
        "shard", F.explode(F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != F.col("shard"))))
    return own.unionByName(search(elsewhere)).withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
