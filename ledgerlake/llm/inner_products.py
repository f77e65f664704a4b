"""Exact search for the vectors with the largest inner products, by ball trees over shards.

A ball's centre and radius bound the inner product of a query with all its
vectors.  Balls are visited from the highest bound, and skipped once the bound is
below the query's k-th best score so far.  Each query brings that score from one
shard to the others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.shard_search import matrix, searched
from ledgerlake.llm.tables import stored

#: Vectors in a shard, and in a leaf of its tree.
SHARD, LEAF = 20_000, 200


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


class BallTree:
    """Nodes as (centre, radius, begin, end, children) over reordered rows."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.arange(len(vectors))
        self.vectors = vectors
        self.root = self._node(0, len(vectors))

    def _node(self, begin: int, end: int) -> tuple:
        rows = self.vectors[self.order[begin:end]]
        centre = rows.mean(0)
        radius = float(np.sqrt(((rows - centre) ** 2).sum(1).max()))
        children: tuple = ()
        if end - begin > LEAF and radius > 0:
            far = rows[((rows - rows[0]) ** 2).sum(1).argmax()]
            other = rows[((rows - far) ** 2).sum(1).argmax()]
            middle = (end - begin) // 2
            self.order[begin:end] = self.order[begin:end][np.argpartition(rows @ (far - other), middle)]
            children = (self._node(begin, begin + middle), self._node(begin + middle, end))
        return centre, radius, begin, end, children


def search(tree: BallTree, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, kth: np.ndarray,
           k: int) -> tuple[np.ndarray, np.ndarray]:
    """(query row, vector row) of all that may be among the k best; ``kth``: scores to reach.

    Scores are rounded here, so what comes within the error of the k-th best stays.
    """
    length = np.sqrt((queries ** 2).sum(1))
    best = np.full((len(queries), k), -np.inf)
    kth = kth.copy()
    found = []

    def error(node: tuple, rows: np.ndarray) -> np.ndarray:
        return 1e-12 * length[rows] * (node[1] + np.sqrt(node[0] @ node[0]))

    def bound(node: tuple, rows: np.ndarray) -> np.ndarray:
        return queries[rows] @ node[0] + length[rows] * node[1] * (1 + 1e-9) + error(node, rows)

    open_nodes = [(tree.root, np.arange(len(queries)))]
    while open_nodes:
        node, rows = open_nodes.pop()
        rows = rows[bound(node, rows) >= kth[rows]]
        if not len(rows):
            continue
        if node[4]:  # the ball with the higher bound is visited first
            open_nodes += [(child, rows) for child in sorted(node[4], key=lambda c: bound(c, rows).mean())]
            continue
        leaf = tree.order[node[2]:node[3]]
        scores = queries[rows] @ tree.vectors[leaf].T
        scores[query_ids[rows][:, None] == ids[leaf]] = -np.inf
        slack = error(node, rows)
        at, of = np.nonzero((scores >= (kth[rows] - slack)[:, None]) & (scores > -np.inf))
        found.append((rows[at], leaf[of], scores[at, of], slack[at]))
        both = np.concatenate([best[rows], scores], axis=1)
        best[rows] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
        kth[rows] = np.maximum(kth[rows], best[rows].min(1) - slack)
    if not found:
        return np.zeros(0, int), np.zeros(0, int)
    row, vector, score, slack = (np.concatenate(x) for x in zip(*found))
    near = score >= kth[row] - 2 * slack
    return row[near], vector[near]


def _whole_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of rows of whole numbers, exactly; beyond 64 bits they count as the largest such number."""
    largest = max((np.abs(x).max(initial=0.0) for x in (queries, vectors)))
    if largest ** 2 * queries.shape[1] < 2 ** 53:
        return np.einsum("ij,ij->i", queries, vectors).astype(np.int64)
    exact = [sum(int(a) * int(b) for a, b in zip(q, v)) for q, v in zip(queries.tolist(), vectors.tolist())]
    return np.array([min(max(x, -(1 << 63)), (1 << 63) - 1) for x in exact], np.int64)


@dataclass
class _Shard:
    """Vectors with their ids and a ball tree, which is built once for all queries."""

    ids: np.ndarray
    tree: BallTree

    @classmethod
    def of(cls, rows: pa.Table) -> "_Shard":
        return cls(rows.column("id").to_numpy(), BallTree(matrix(rows.column("vector").combine_chunks())))


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """The k rows with the largest inner products for each query row: (query_id, rank, vec_id, score).

    Components must be whole numbers, and scores are exact; one beyond 64 bits counts
    as the largest such number.  ``is_query`` is a condition on the id.  Rows with a
    query's own id are no result; ties go to the smaller id; fewer than k rows are
    returned if there are fewer.  Vectors that are NULL or hold NULL or non-finite
    components take no part, nor do rows with a NULL id; vectors of different lengths
    don't meet.  Equal rows count once, and other rows of a repeated id each.
    """
    rows = stored(vectors.filter(F.col(id_col).isNotNull() & usable(F.col(vector_col)) & (F.size(vector_col) > 0)).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
        F.size(vector_col).alias("width"), is_query.alias("asks")).distinct(), "vectors")
    shards = -(-rows.count() // SHARD) or 1

    def part(seed: int) -> Column:
        return F.pmod(F.xxhash64("id", "vector", F.lit(seed)), F.lit(shards)).cast("int")

    def look(shard: _Shard, block: pa.RecordBatch) -> pa.RecordBatch:
        queries, asked = matrix(block.column("vector")), block.column("query").to_numpy()
        query_ids = block.column("id").to_numpy()
        row, vector = search(shard.tree, shard.ids, queries, query_ids, block.column("kth").to_numpy(), k)
        score = _whole_products(queries[row], shard.tree.vectors[vector])
        order = np.lexsort((shard.ids[vector], ~score, row))
        row, vector, score = row[order], vector[order], score[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        return pa.RecordBatch.from_arrays(
            [pa.array(x[best]) for x in (asked[row], query_ids[row], shard.ids[vector], score)],
            ["query", "query_id", "vec_id", "score"])

    result = "query long, query_id long, vec_id long, score long"
    query = F.xxhash64("id", "vector").alias("query")
    held = rows.select("id", query, "vector", "width", F.lit(0.0).alias("kth"), part(1).alias("shard"))
    asked = rows.filter("asks").select("id", query, "vector", "width", part(2).alias("home"))
    # One shard each gives a score to reach in all others.
    first = stored(searched(held, asked.withColumn("kth", F.lit(float("-inf"))).withColumnRenamed("home", "shard"), shards,
                            _Shard.of, look, result), "first-shard")
    kth = first.groupBy("query").agg(
        F.when(F.count("*") >= k, F.min("score").cast("double")).otherwise(float("-inf")).alias("kth"))
    others = (asked.join(kth, "query", "left").fillna(float("-inf"), "kth")
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).filter("shard <> home").drop("home"))
    found = first.unionAll(searched(held, others, shards, _Shard.of, look, result)) if shards > 1 else first
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
