"""Nearest neighbours by inner product with vantage-point trees.

Largest inner product becomes smallest distance once each vector gets one more
component that brings all to the same norm. Every shard builds a vantage-point tree;
a branch is skipped when the triangle inequality, relaxed by ``factor``, rules out a
better neighbour. Factor 1 gives exact results, larger ones skip more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

#: Vectors of a shard, and query vectors sent to the shards at a time.
SHARD_VECTORS = 1 << 14
QUERY_BLOCK = 1 << 14
LEAF_VECTORS = 256
#: Distances of unit-sized vectors closer than this are ties in a search; some more than asked
#: for are found, so that the exact scores decide between them.
TIE, SPARE = 1e-9, 8


class VantageTree:
    """A vantage-point tree over the rows of ``points``, none longer than one; ties go to the first row."""

    def __init__(self, points: np.ndarray, leaf: int = LEAF_VECTORS):
        self.points = points
        self._root = self._build(np.arange(len(points)), leaf)

    def _build(self, rows: np.ndarray, leaf: int):
        if len(rows) <= leaf:
            return rows
        # The row farthest from the first one lies at the edge, where distances differ most.
        edge = rows[np.argmax(((self.points[rows] - self.points[rows[0]]) ** 2).sum(1))]
        distance = np.sqrt(((self.points[rows] - self.points[edge]) ** 2).sum(1))
        border = np.median(distance)
        inner = distance <= border
        if inner.all():  # copies only
            return rows
        return edge, distance[inner].max(), distance[~inner].min(), self._build(rows[inner], leaf), self._build(rows[~inner], leaf)

    def search(self, queries: np.ndarray, k: int, factor: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and distances of the ``k`` nearest found for each query; -1 where there are fewer."""
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), -1, np.int64)

        def visit(node, who: np.ndarray) -> None:
            if not len(who):
                return
            if isinstance(node, np.ndarray):
                near, q = self.points[node], queries[who]
                distance = np.sqrt(np.maximum((q**2).sum(1)[:, None] + (near**2).sum(1) - 2 * q @ near.T, 0))
                distance = np.round(distance / TIE) * TIE + node * (TIE / 4 / len(self.points))
                both = np.concatenate([best[who], distance], 1)
                rows = np.concatenate([found[who], np.broadcast_to(node, distance.shape)], 1)
                order = np.argpartition(both, k - 1, 1)[:, :k] if both.shape[1] > k else np.argsort(both, 1)
                best[who], found[who] = np.take_along_axis(both, order, 1), np.take_along_axis(rows, order, 1)
                return
            point, inner_far, outer_near, inner, outer = node
            distance = np.sqrt(((queries[who] - self.points[point]) ** 2).sum(1))
            first = distance <= (inner_far + outer_near) / 2
            visit(inner, who[first])
            visit(outer, who[~first])
            reach = (best[who].max(1) + TIE) / factor
            visit(outer, who[first & (outer_near - distance <= reach)])
            visit(inner, who[~first & (distance - inner_far <= reach)])

        visit(self._root, np.arange(len(queries)))
        return found, best


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding as doubles, without null or zero vectors and those with null or non-finite components."""
    v = F.col("embedding").cast("array<double>")
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    norm = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)
    return vectors.select(F.col("vec_id").cast("long"), v.alias("embedding")).where(F.col("embedding").isNotNull() & ~bad & (norm > 0)).withColumn("norm2", norm)


def distinct_vectors(vectors: DataFrame, copies: int) -> DataFrame:
    """Each vector once, with the smallest ``copies`` of its ids in order; no search needs more of them."""
    rank = F.row_number().over(W.partitionBy("embedding").orderBy("vec_id"))
    few = vectors.withColumn("rank", rank).where(F.col("rank") <= copies)
    return few.groupBy("embedding").agg(F.first("norm2").alias("norm2"), F.array_sort(F.collect_list("vec_id")).alias("ids"))


def nearest(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The ``k`` vectors of largest inner product for each query vector but itself.

    ``queries`` has the columns of ``vectors``. Returns query_id, rank, vec_id and score,
    ties to the smaller vec_id. Equal vectors are indexed once. Shards hold about
    ``shard_vectors`` vectors each; queries reach every shard in blocks of bounded size.
    """
    usable, asked = usable_vectors(vectors), usable_vectors(queries)
    total, most = usable.agg(F.count("*"), F.max("norm2")).first()
    shards = -(-total // shard_vectors) or 1
    blocks = -(-asked.count() // QUERY_BLOCK) or 1

    def run(part: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if part.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        part = part.assign(first=part["ids"].str[0]).sort_values("first", ignore_index=True)
        asks = block["vec_id"].to_numpy()
        x, q = np.stack(part["embedding"]), np.stack(block["embedding"])
        lift = np.sqrt(np.maximum(most - part["norm2"].to_numpy(), 0))
        tree = VantageTree(np.column_stack([x, lift]) / np.sqrt(most))
        # One more than asked for, since a query finds itself.
        found, _ = tree.search(np.column_stack([q, np.zeros(len(q))]) / np.sqrt(most), min(k + 1 + SPARE, len(x)), factor)
        row, hit = np.repeat(np.arange(len(q)), found.shape[1]), found.ravel()
        row, hit = row[hit >= 0], hit[hit >= 0]
        score = np.einsum("ij,ij->i", q[row], x[hit])
        copies = part["ids"].str.len().to_numpy()[hit]
        out = pd.DataFrame({"query_id": np.repeat(asks[row], copies), "vec_id": np.concatenate(part["ids"].to_numpy()[hit]), "score": np.repeat(score, copies)})
        out = out[out["query_id"] != out["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return out.groupby("query_id").head(k)

    part = distinct_vectors(usable, k + 1).withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int"))
    results = None
    for number in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number)
        block = block.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(int(shards - 1)))))
        found = part.groupBy("shard").cogroup(block.groupBy("shard")).applyInPandas(run, "query_id long, vec_id long, score double")
        results = found if results is None else results.union(found)
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
