"""Exact top-k inner-product search with a ball tree per shard."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.session import stored

LEAF = 256
SHARD_ROWS = 32_768
QUERY_ROWS = 4_096


class BallTree:
    """Vectors split at the median of their widest component until a leaf holds at most ``LEAF``.

    Each node keeps its centre and radius, which bound the inner product of a query with anything
    below it: q . centre + |q| * radius.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.centre = vectors.mean(0)
        self.radius = float(np.sqrt(((vectors - self.centre) ** 2).sum(1).max()))
        self.children: list[BallTree] = []
        if len(ids) > LEAF and self.radius > 0:
            order = np.argsort(vectors[:, vectors.var(0).argmax()], kind="stable")
            half = len(order) // 2
            self.children = [BallTree(ids[part], vectors[part]) for part in map(np.sort, (order[:half], order[half:]))]

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, bar: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The k best (scores, ids) of each query, never its own id; ties go to the smaller id.

        ``bar`` is a score that k other vectors are known to reach; nodes below it are skipped.
        """
        scores = np.full((len(queries), k), -np.inf)
        ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        norms = np.sqrt((queries**2).sum(1))

        def bound(node: BallTree, some: np.ndarray) -> np.ndarray:
            reach = queries[some] @ node.centre + norms[some] * node.radius
            return reach + 1e-9 * (1 + np.abs(reach))

        def visit(node: BallTree, some: np.ndarray) -> None:
            some = some[bound(node, some) >= np.maximum(scores[some, -1], bar[some])]
            if not len(some):
                return
            if node.children:
                for child in sorted(node.children, key=lambda c: -bound(c, some).mean()):
                    visit(child, some)
                return
            found = queries[some] @ node.vectors.T
            found[own[some][:, None] == node.ids] = -np.inf
            near = np.argsort(-found, axis=1, kind="stable")[:, :k]
            merged = np.concatenate((scores[some], np.take_along_axis(found, near, 1)), 1)
            names = np.concatenate((ids[some], node.ids[near]), 1)
            best = np.lexsort((names, -merged), axis=-1)[:, :k]
            scores[some], ids[some] = np.take_along_axis(merged, best, 1), np.take_along_axis(names, best, 1)

        visit(self, np.arange(len(queries)))
        return scores, ids


def usable(vector: Column) -> Column:
    """True for a vector without null or non-finite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _matrix(table: pa.Table, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids in ascending order and their vectors in whole steps of 1 / ``scale``."""
    ids = table.column("vec_id").to_numpy()
    lists = table.column("vector").combine_chunks()
    vectors = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).reshape(len(ids), -1)
    order = np.lexsort((*vectors.T[::-1], ids))
    ids, vectors = ids[order], vectors[order]
    new = np.concatenate(([True], (ids[1:] != ids[:-1]) | (vectors[1:] != vectors[:-1]).any(1)))
    return ids[new], vectors[new]


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256,
                 shard_rows: int = SHARD_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``. Components are rounded down to steps of 1 /
    ``scale`` and multiplied as integers. Vectors are dealt to shards and queries to groups of
    bounded size by id. Each query first searches one shard; the k-th score found there is shared
    as a bar with the search of all others, which skips every ball that cannot reach it.

    A query's own id is no candidate; equal scores go to the smaller id; fewer than ``k`` candidates
    give fewer rows. Null vectors, and vectors with a null or non-finite component or without id,
    take no part. Rows repeated with the same vector count once. Only vectors of equal length are
    compared. Other columns are not read. Sums are exact below 2^53.
    """
    def prepared(rows: DataFrame) -> DataFrame:
        # The alias keeps the columns of both tables apart even if one is made from the other.
        return rows.select(F.col("vec_id").alias("vec_id"), F.col("embedding").alias("vector")).filter(
            F.col("vec_id").isNotNull() & usable(F.col("vector"))).withColumn("length", F.size("vector"))

    vectors, queries = prepared(vectors), prepared(queries)
    shards = 1 + vectors.count() // shard_rows
    groups = 1 + queries.count() // query_rows
    home = F.pmod(F.xxhash64("vec_id"), F.lit(shards))
    group = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups))
    numbers = lambda n: F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint"))
    cell = ["shard", "of", "length"]
    dealt = vectors.withColumn("shard", home).withColumn("of", F.explode(numbers(groups)))

    def search(asked: pa.Table, shard: pa.Table) -> pa.Table:
        if not asked.num_rows or not shard.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        own, points = _matrix(asked, scale)
        bars = dict(zip(asked.column("vec_id").to_pylist(), asked.column("bar").to_pylist()))
        bar = np.array([-np.inf if bars[i] is None else bars[i] for i in own.tolist()])
        scores, ids = BallTree(*_matrix(shard, scale)).search(points, own, k, bar)
        some = np.isfinite(scores)
        return pa.table({"query_id": np.repeat(own, k)[some.ravel()], "vec_id": ids[some], "score": scores[some].astype(np.int64)})

    def found(asked: DataFrame) -> DataFrame:
        return (asked.withColumn("of", group).groupBy(*cell).cogroup(dealt.groupBy(*cell))
                .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint"))

    near = stored(found(queries.withColumn("shard", home).withColumn("bar", F.lit(None).cast("bigint"))))
    bars = near.distinct().groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("bar"))
    far = (queries.join(bars, F.col("vec_id") == F.col("query_id"), "left").drop("query_id")
           .withColumn("shard", F.explode(numbers(shards))).filter(F.col("shard") != home))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.unionAll(found(far)).distinct().withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_products(vectors, vectors.filter("vec_id % 50 = 0"))
