"""Approximate nearest neighbours by cosine.

Unit vectors are projected onto a few random Gaussian directions and indexed
by a kd-tree.  The squared projected distance over the squared true distance
follows a chi-square distribution, so a search can verify candidates by growing
projected distance and stop when a closer vector would almost surely have shown
up before."""

from __future__ import annotations

from math import exp

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAF = 64
SCHEMA = "query_id long, query_hash long, vec_id long, score double"


def chi_square_quantile(share: float, dims: int) -> float:
    """Value below which ``share`` of a chi-square distribution lies; ``dims``
    must be even."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        term = beyond = exp(-middle / 2)
        for i in range(1, dims // 2):
            term *= middle / 2 / i
            beyond += term
        low, high = (middle, high) if 1 - beyond < share else (low, middle)
    return low


class ProjectedTree:
    """kd-tree over projections; leaves hold up to ``LEAF`` vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, dims: int, confidence: float):
        self.ids, self.vectors = ids, vectors
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        self.directions = np.random.default_rng(0).standard_normal((vectors.shape[1], dims))
        self.stop = chi_square_quantile(confidence, dims)
        points = (vectors / self.norms[:, None]) @ self.directions
        self.leaves, open_nodes = [], [np.arange(len(ids))]
        while open_nodes:
            rows = open_nodes.pop()
            if len(rows) <= LEAF:
                self.leaves.append(rows)
                continue
            axis = np.ptp(points[rows], axis=0).argmax()
            rows = rows[np.argpartition(points[rows, axis], len(rows) // 2)]
            open_nodes += [rows[:len(rows) // 2], rows[len(rows) // 2:]]
        self.low = np.array([points[rows].min(axis=0) for rows in self.leaves])
        self.high = np.array([points[rows].max(axis=0) for rows in self.leaves])

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the nearest vectors found, nearest first, ties to
        the smaller id; vectors of the query's own id are left out."""
        norm = np.sqrt((query * query).sum())
        point = query / norm @ self.directions
        gaps = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        bounds = (gaps * gaps).sum(axis=1)
        ids, scores = np.empty(0, np.int64), np.empty(0)
        for leaf in np.argsort(bounds, kind="stable"):
            if len(ids) == k and bounds[leaf] > self.stop * max(2 - 2 * scores[-1], 0):
                break
            rows = self.leaves[leaf]
            rows = rows[self.ids[rows] != query_id]
            cosines = (self.vectors[rows] * query).sum(axis=1) / (self.norms[rows] * norm)
            ids, scores = np.concatenate([ids, self.ids[rows]]), np.concatenate([scores, cosines])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
        return ids, scores


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, dims: int = 8, confidence: float = 0.98,
                    rows_per_block: int = 50_000) -> DataFrame:
    """Rows (``query_id``, ``rank``, ``vec_id``, ``score``): the ``k`` nearest
    of ``vectors`` found for each of ``queries`` (both ``vec_id``, ``vector``).

    Every vector is indexed, in blocks of about ``rows_per_block``; every block
    of queries meets every block of vectors.  Of equal vectors, only the k + 1
    with the smallest ids can be among the nearest, so others are left out
    first.  Vectors that are null, zero, or hold nulls, infinities or NaN take
    no part; vectors meet only those of their own length."""
    infinite = float("inf")

    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
        df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>"))
        return df.where(finite & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull())

    copies = Window.partitionBy("vector").orderBy("vec_id")
    points = usable(vectors).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    asked = usable(queries).distinct()
    blocks = max(1, round(vectors.count() / rows_per_block))
    rounds = max(1, round(queries.count() / rows_per_block))
    length = F.size("vector").alias("length")
    points = points.select("*", length, F.pmod(F.xxhash64("vector"), F.lit(blocks)).cast("int").alias("block"),
                           F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))).alias("round"))
    asked = asked.select("*", length, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                         F.pmod(F.xxhash64("vec_id"), F.lit(rounds)).cast("int").alias("round"),
                         F.xxhash64("vector").alias("query_hash"))

    def search(points: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(points) and len(asked):
            tree = ProjectedTree(points["vec_id"].to_numpy(), np.stack(points["vector"]), dims, confidence)
            for query_id, query_hash, vector in zip(asked["vec_id"], asked["query_hash"], asked["vector"]):
                ids, scores = tree.search(query_id, vector, k)
                found += [(query_id, query_hash, i, s) for i, s in zip(ids, scores)]
        return pd.DataFrame(found, columns=["query_id", "query_hash", "vec_id", "score"])

    keys = ["length", "block", "round"]
    found = points.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, SCHEMA)
    nearest = Window.partitionBy("query_id", "query_hash").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
