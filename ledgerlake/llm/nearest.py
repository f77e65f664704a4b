"""Search for the nearest vectors by cosine, approximately, through a graph in each shard.

Vectors are added to the graph in turn.  A greedy search finds neighbours for
each; of these it keeps the ones that no kept one makes superfluous, so edges
lead in diverse directions.  Queries walk every shard's graph with a beam of the
best vectors seen so far.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.inner_products import usable
from ledgerlake.llm.shard_search import matrix, searched, units
from ledgerlake.llm.tables import stored

#: Vectors in a shard, and places in the beam while building and while searching.
SHARD, BUILD_BEAM, BEAM = 20_000, 48, 100
#: Edges that a vector keeps, and those it may have until it must choose.
EDGES, ROOM = 24, 40
#: An edge is superfluous if a kept neighbour is nearer to its end by this factor (of squared distances).
RELAXED = 1.2
#: Vectors from which every walk begins.
STARTS = 16


@dataclass
class Graph:
    """Unit vectors, and the vectors that each has an edge to (-1: none)."""

    vectors: np.ndarray
    edges: np.ndarray


def walk(graph: Graph, queries: np.ndarray, beam: int, among: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors in each query's beam at the end (-1: none) and their cosines, best first.

    Only the first ``among`` vectors are in the graph yet.
    """
    starts = np.unique(np.linspace(0, among - 1, STARTS).astype(np.int64))
    n, beam = len(queries), max(beam, len(starts))
    seen = np.zeros((n, among), bool)
    seen[:, starts] = True
    found = np.full((n, beam), -1)
    near = np.full((n, beam), -np.inf, np.float32)
    found[:, :len(starts)], near[:, :len(starts)] = starts, queries @ graph.vectors[starts].T
    left = near.copy()  # the cosines of vectors whose edges weren't followed yet
    while True:
        best = left.argmax(1)
        rows = np.flatnonzero(left[np.arange(n), best] > -np.inf)
        if not len(rows):
            break
        best = best[rows]
        left[rows, best] = -np.inf
        ends = graph.edges[found[rows, best]]
        fresh = (ends >= 0) & ~seen[rows[:, None], ends]
        at, _ = np.nonzero(fresh)
        seen[rows[at], ends[fresh]] = True
        cosines = np.where(fresh, np.matmul(graph.vectors[ends], queries[rows][:, :, None])[:, :, 0], -np.inf)
        all_near = np.concatenate([near[rows], cosines], 1)
        kept = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
        near[rows] = np.take_along_axis(all_near, kept, 1)
        found[rows] = np.take_along_axis(np.concatenate([found[rows], np.where(fresh, ends, -1)], 1), kept, 1)
        left[rows] = np.take_along_axis(np.concatenate([left[rows], cosines], 1), kept, 1)
    order = np.argsort(-near, axis=1, kind="stable")
    return np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)


def pruned(vectors: np.ndarray, of: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Diverse edges for the vectors ``of`` among the candidates ``ends`` (-1: none), nearest first."""
    kept = np.full((len(of), EDGES), -1)
    for at in range(0, len(of), 200):
        own, some = of[at:at + 200], ends[at:at + 200]
        held = vectors[some]
        distance = np.where((some < 0) | (some == own[:, None]), np.inf,
                            2 - 2 * np.matmul(held, vectors[own][:, :, None])[:, :, 0])
        between = 2 - 2 * np.matmul(held, held.transpose(0, 2, 1))
        rows = np.arange(len(own))
        for i in range(EDGES):
            nearest = distance.argmin(1)
            open_ = distance[rows, nearest] < np.inf
            if not open_.any():
                break
            kept[at + rows[open_], i] = some[rows[open_], nearest[open_]]
            distance = np.where(RELAXED * between[rows, nearest] <= distance, np.inf, distance)
            distance[rows, nearest] = np.inf
    return kept


def built(vectors: np.ndarray) -> Graph:
    """The graph over distinct unit vectors in random order."""
    n = len(vectors)
    graph = Graph(vectors, np.full((n, ROOM), -1))
    done = min(n, 500)
    for at in range(0, done, 200):
        rows = np.arange(at, min(at + 200, done))
        graph.edges[rows, :EDGES] = pruned(vectors, rows, np.tile(np.argsort(
            -(vectors[rows] @ vectors[:done].T), axis=1)[:, :BUILD_BEAM + 1], 1))
    _add_back(graph, np.arange(done))
    while done < n:
        rows = np.arange(done, min(n, done + max(100, min(done // 10, 1000))))
        found, _ = walk(graph, vectors[rows], BUILD_BEAM, done)
        done = int(rows[-1]) + 1
        # Vectors that are added together may be near each other, too.
        together = rows[np.argsort(-(vectors[rows] @ vectors[rows].T), axis=1)[:, :9]]
        graph.edges[rows, :EDGES] = pruned(vectors, rows, np.concatenate([found, together], 1))
        _add_back(graph, rows)
    return graph


def _add_back(graph: Graph, rows: np.ndarray) -> None:
    """Add the opposite of every edge of ``rows``; vectors that get too many keep diverse ones."""
    ends = graph.edges[rows]
    to, back = ends[ends >= 0], np.repeat(rows, (ends >= 0).sum(1))
    order = np.lexsort((-np.einsum("ij,ij->i", graph.vectors[to], graph.vectors[back]), to))
    to, back = to[order], back[order]
    place = np.arange(len(to)) - np.searchsorted(to, to)
    near = place < ROOM
    targets, row = np.unique(to[near], return_inverse=True)
    added = np.full((len(targets), ROOM), -1)
    added[row, place[near]] = back[near]
    old = graph.edges[targets]
    added[(added[:, :, None] == old[:, None, :]).any(2)] = -1
    room = (old >= 0).sum(1) + (added >= 0).sum(1) <= ROOM
    both = np.concatenate([old, added], 1)
    graph.edges[targets[room]] = -np.sort(-both[room], axis=1)[:, :ROOM]
    graph.edges[targets[~room]] = -1
    graph.edges[targets[~room], :EDGES] = pruned(graph.vectors, targets[~room], both[~room])


@dataclass
class _Shard:
    """A graph over distinct vectors; ``rows[first[i]:first[i + 1]]`` are the ids that have vector i."""

    graph: Graph
    exact: np.ndarray
    ids: np.ndarray
    first: np.ndarray


def _indexed(rows: pa.Table) -> _Shard:
    vectors, ids = units(matrix(rows.column("vector").combine_chunks())), rows.column("id").to_numpy()
    exact, row = np.unique(vectors, axis=0, return_inverse=True)
    mixed = np.random.default_rng(0).permutation(len(exact))
    place = np.argsort(mixed)[row.ravel()]
    order = np.lexsort((ids, place))
    return _Shard(built(exact[mixed].astype(np.float32)), exact[mixed], ids[order],
                  np.searchsorted(place[order], np.arange(len(exact) + 1)))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding", shard: int = SHARD, beam: int = BEAM) -> DataFrame:
    """The k rows with the largest cosines found for each query row: (query_id, rank, vec_id, score).

    ``is_query`` is a condition on the id.  Rows with a query's own id are no result;
    ties go to the smaller id; fewer than k rows are returned if there are fewer.
    Vectors that are NULL, empty or zero, or hold NULL or non-finite components take
    no part, nor do rows with a NULL id; vectors of different lengths don't meet.
    Of rows with equal vectors, only the k + 1 smallest ids can be results, so more
    aren't searched.
    """
    vector = F.col(vector_col).cast("array<double>")
    rows = stored(vectors.filter(F.col(id_col).isNotNull() & usable(vector) & F.exists(vector, lambda x: x != 0))
                  .select(F.col(id_col).cast("long").alias("id"), F.transform(vector, lambda x: x + 0.0).alias("vector"),
                          F.size(vector_col).alias("width"), is_query.alias("queries")).distinct(), "vectors")
    shards = -(-rows.count() // shard) or 1
    copies = Window.partitionBy(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")).orderBy("id")
    held = (rows.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1)
            .select("id", "vector", "width", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard")))
    asked = rows.filter("queries").select("id", "vector", "width", F.explode(
        F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))

    def search(held: _Shard, block: pa.RecordBatch) -> pa.RecordBatch:
        queries, query_ids = units(matrix(block.column("vector"))), block.column("id").to_numpy()
        found, _ = walk(held.graph, queries.astype(np.float32), beam, len(held.exact))
        found = found[:, :2 * k + 2]
        row, column = np.nonzero(found >= 0)
        vector = found[row, column]
        score = np.einsum("ij,ij->i", queries[row], held.exact[vector])
        n = held.first[vector + 1] - held.first[vector]
        ids = held.ids[np.repeat(held.first[vector] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        row, score = np.repeat(row, n), np.repeat(score, n)
        other = ids != query_ids[row]
        row, score, ids = row[other], score[other], ids[other]
        order = np.lexsort((ids, -score, row))
        row, score, ids = row[order], score[order], ids[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        return pa.RecordBatch.from_arrays([pa.array(query_ids[row[best]]), pa.array(ids[best]), pa.array(score[best])],
                                          ["query_id", "vec_id", "score"])

    result = searched(held, asked, shards, _indexed, search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (result.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
