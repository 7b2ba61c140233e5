"""Exact top-k search by inner product, with a KD-tree for each shard.

Vectors are dealt into shards of bounded size. Each shard is split at medians
into boxes drawn tightly around their vectors. A query visits the boxes best
first: no vector in a box can score more than the box's bound, so the search
ends when the next bound is below the query's k-th score so far.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableload.llm.storage import read_table

SHARD_ROWS = 4096
QUERY_ROWS = 2048
LEAF_ROWS = 128
SCALE = 256
TOP = 5
#: Floating-point numbers hold every integer up to this one.
EXACT = 2**53
LONG = np.iinfo(np.int64)


@dataclass
class Node:
    """A box, and either its two halves or the rows inside."""

    low: np.ndarray
    high: np.ndarray
    halves: tuple[Node, Node] | None
    rows: np.ndarray

    def bound(self, query: np.ndarray) -> float:
        """The highest inner product that a vector in the box can have."""
        return float(np.maximum(query * self.low, query * self.high).sum())


def build_tree(vectors: np.ndarray, rows: np.ndarray) -> Node:
    """Split at the median of the widest side until ``LEAF_ROWS`` are left, or
    only equal vectors."""
    inside = vectors[rows]
    low, high = inside.min(axis=0), inside.max(axis=0)
    width = high - low
    if len(rows) <= LEAF_ROWS or not width.any():
        return Node(low, high, None, rows)
    order = np.argpartition(inside[:, width.argmax()], len(rows) // 2)
    halves = order[: len(rows) // 2], order[len(rows) // 2 :]
    return Node(low, high, tuple(build_tree(vectors, rows[np.sort(half)]) for half in halves), rows[:0])


def search_tree(tree: Node, vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and scores of the best rows but ``own``; ties to smaller ids."""
    best_ids, best_scores, kth = ids[:0], np.zeros(0), -np.inf
    waiting = [(-tree.bound(query), 0, tree)]
    pushed = 0
    while waiting and -waiting[0][0] >= kth:
        node = heapq.heappop(waiting)[2]
        for half in node.halves or ():
            pushed += 1
            if (bound := half.bound(query)) >= kth:
                heapq.heappush(waiting, (-bound, pushed, half))
        if node.halves is None:
            scores = vectors[node.rows] @ query
            near = (scores >= kth) & (ids[node.rows] != own)
            if near.any():
                best_ids = np.concatenate([best_ids, ids[node.rows[near]]])
                best_scores = np.concatenate([best_scores, scores[near]])
                order = np.lexsort((best_ids, -best_scores))[:top]
                best_ids, best_scores = best_ids[order], best_scores[order]
                kth = best_scores[-1] if len(order) == top else -np.inf
    return best_ids, best_scores


def search_large(vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, top: int) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`search_tree`, for products too large for floating-point numbers.

    These only rule out rows that can't be among the best, by the greatest error that
    rounding can make; the others are scored with Python's integers.
    """
    others = np.flatnonzero(ids != own)
    near = vectors[others] @ query
    error = np.abs(vectors[others]) @ np.abs(query) * (len(query) + 2) * np.finfo(float).eps
    # A score beyond a long counts as the nearest long.
    least = np.clip(np.nan_to_num(near - error, nan=LONG.min), LONG.min, LONG.max)
    most = np.clip(np.nan_to_num(near + error, nan=LONG.max), LONG.min, LONG.max)
    if len(others) > top:
        others = others[most >= np.partition(least, -top)[-top]]
    exact = [int(x) for x in query]
    scores = [sum(int(a) * b for a, b in zip(vectors[row], exact, strict=True)) for row in others]
    scores = np.array([min(max(score, LONG.min), LONG.max) for score in scores], dtype=np.int64)
    order = sorted(range(len(others)), key=lambda i: (-int(scores[i]), ids[others[i]]))[:top]
    return ids[others[order]], scores[order]


def scaled(vector: Column) -> Column:
    def whole(x: Column) -> Column:
        x = x.cast("double") * SCALE
        return F.when(F.abs(x) < EXACT, F.floor(x).cast("double")).otherwise(x)

    return F.transform(vector, whole)


def search(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` rows of ``vectors`` for each row of ``queries``: ``query_id,
    rank, vec_id, score``. Both have ``vec_id`` and ``embedding``.

    Components count as ``floor(256 * x)``. Vectors that are null or hold null,
    non-finite components take no part, nor do rows without an id. A score beyond a
    long is given as the nearest long. Vectors of different lengths never meet. A query never finds
    its own id. Where rows share an id, the one with the least vector counts.
    """
    size = vectors.count()
    shards, blocks = max(1, -(-size // SHARD_ROWS)), max(1, -(-queries.count() // QUERY_ROWS))

    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
        rows = df.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
        return rows.select("vec_id", scaled(F.col("embedding")).alias("vector"), F.size("embedding").alias("width"))

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    spread = F.xxhash64("vec_id")
    candidates = usable(vectors).select(
        "*", F.lit(False).alias("asks"), F.pmod(spread, F.lit(shards)).alias("shard"),
        numbers(blocks).alias("block"),
    )
    asking = usable(queries).select(
        "*", F.lit(True).alias("asks"), numbers(shards).alias("shard"),
        F.pmod(spread, F.lit(blocks)).alias("block"),
    )

    def search_shard(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(order=rows["vector"].map(tuple)).sort_values(["vec_id", "order"]).drop_duplicates(["vec_id", "asks"])
        here, asked = rows[~rows["asks"]], rows[rows["asks"]]
        found = []
        if len(here) and len(asked):
            matrix, ids = np.array(here["vector"].tolist()), here["vec_id"].to_numpy()
            tree, largest = build_tree(matrix, np.arange(len(ids))), np.abs(matrix).max(initial=0)
            for own, query in zip(asked["vec_id"], map(np.asarray, asked["vector"]), strict=True):
                if largest * np.abs(query).sum() < EXACT:
                    near, scores = search_tree(tree, matrix, ids, query, own, top)
                else:
                    near, scores = search_large(matrix, ids, query, own, top)
                found.append(pd.DataFrame({"query_id": own, "vec_id": near, "score": scores.astype("int64")}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    near = candidates.unionByName(asking).groupBy("width", "shard", "block").applyInPandas(
        search_shard, "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The nearest vectors of every fiftieth id among all embeddings."""
    vectors = read_table(spark, root, "embeddings")
    return search(vectors, vectors.where(F.col("vec_id") % 50 == 0))
