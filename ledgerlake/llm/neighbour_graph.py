"""Families of vectors that may be near each other, by NN-descent.

Every vector keeps a list of its nearest neighbours known so far.  Neighbours of
one vector are compared with each other, which improves their lists, until
hardly any list changes.  Lists full of near ones grow.  Vectors travel as codes of
one byte per component, whose cosines are right to about a hundredth.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.components import components
from ledgerlake.llm.shard_search import matrix, units
from ledgerlake.llm.tables import stored

#: Random orders at the start, and the vectors after each one in an order that it is compared with.
ORDERS, AHEAD = 4, 4
#: Neighbours in a list that isn't full of near ones, and neighbours of one vector that are compared at once.
NEIGHBOURS, AROUND = 8, 16
#: Descending ends once less than this share of all neighbours is new.
STEADY = 0.02
#: Vectors that stand for a large family when families are compared.
SPEAKERS = 4

_EDGES = "a long, b long, cosine float"


def coded(vector: pa.Array) -> pa.Array:
    """Unit vectors with one signed byte per component, scaled by the largest."""
    vectors = units(matrix(vector).astype(np.float64))
    codes = np.rint(vectors / np.abs(vectors).max(1, keepdims=True) * 127).astype(np.int8)
    return pa.array([row.tobytes() for row in codes], pa.binary())


def _decoded(codes: pa.Array, width: int) -> np.ndarray:
    """Unit vectors from codes of one width."""
    rows = np.frombuffer(b"".join(codes.to_pylist()), np.int8).reshape(-1, width).astype(np.float32)
    return rows / np.sqrt((rows ** 2).sum(1, keepdims=True))


def _edges(a: np.ndarray, b: np.ndarray, cosine: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(cosine, pa.float32())],
                                      ["a", "b", "cosine"])


def _first_lists(nodes: DataFrame, seed: int) -> DataFrame:
    """Compare vectors that are close in random orders: by the signs of projections, then by one of them."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths).tolist():
                rows = batch.filter(pa.array(widths == width))
                vectors = _decoded(rows.column("code"), width)
                for order in range(ORDERS):
                    axes = np.random.default_rng([seed, order, width]).standard_normal((width, 13)).astype(np.float32)
                    on = vectors @ axes
                    places = (on[:, :12] > 0) @ (1 << np.arange(12)) + 1 / (1 + np.exp(-on[:, 12]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), order, np.int32)), pa.array(places.astype(np.float64)),
                         *(rows.column(c) for c in ("id", "width", "code"))], ["order", "place", "id", "width", "code"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
            known, last = 0 if last is None else len(last), batch.slice(max(0, len(batch) - AHEAD))
            order, width, ids = (table.column(c).to_numpy() for c in ("order", "width", "id"))
            for one in np.unique(width).tolist():
                at = np.flatnonzero(width == one)
                vectors = _decoded(table.column("code").combine_chunks().take(pa.array(at)), one)
                for step in range(1, AHEAD + 1):
                    i, j = np.arange(len(at) - step), np.arange(step, len(at))
                    new = (order[at[i]] == order[at[j]]) & (at[j] >= known)
                    i, j = i[new], j[new]
                    yield _edges(ids[at[i]], ids[at[j]], np.einsum("ij,ij->i", vectors[i], vectors[j]))

    by = ["width", "order", "place", "id"]
    return (nodes.select("id", "width", "code").mapInArrow(place, "order int, place double, id long, width int, code binary")
            .repartitionByRange(*by).sortWithinPartitions(*by).mapInArrow(compare, _EDGES))


def _nearest(edges: DataFrame, near: float, most: int) -> DataFrame:
    """The lists of both ends of (a, b, cosine, old); near ones may take up to ``most`` places."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine", "old"))
    nearest = Window.partitionBy("a").orderBy(F.col("cosine").desc(), "b")
    return (both.groupBy("a", "b").agg(F.max("cosine").alias("cosine"), F.max("old").alias("old"))
            .withColumn("rank", F.row_number().over(nearest))
            .filter((F.col("rank") <= NEIGHBOURS) | ((F.col("rank") <= most) & (F.col("cosine") >= near)))
            .select("a", "b", "cosine", "old"))


def _through_neighbours(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs of neighbours of one vector that improve the list of either, unless both were neighbours before."""
    worst = graph.groupBy(F.col("a").alias("id")).agg(
        F.when(F.count("*") >= NEIGHBOURS, F.min("cosine")).otherwise(F.lit(-1.0)).cast("float").alias("worst"))
    around = graph.select(F.col("a").alias("of"), F.col("b").alias("id"), "cosine", "old").unionAll(
        graph.select(F.col("b").alias("of"), F.col("a").alias("id"), "cosine", "old"))
    # New neighbours come first, then by a hash, so that large families don't always show the same ones.
    shown = Window.partitionBy("of").orderBy("old", F.xxhash64("of", "id"))
    around = around.withColumn("rank", F.row_number().over(shown)).filter(F.col("rank") <= AROUND)
    ends = nodes.join(worst, "id").select("id", "worst", "width", "code")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                near = batch.column("near").slice(at, 1000)
                sizes, rows = near.value_lengths().to_numpy(), near.flatten()
                widths = rows.field("width").to_numpy()
                if not len(widths):
                    continue
                group, place = np.repeat(np.arange(len(near)), sizes), np.arange(len(widths)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                for width in np.unique(widths).tolist():
                    own = np.flatnonzero(widths == width)
                    vectors = np.zeros((len(near), AROUND, width), np.float32)
                    vectors[group[own], place[own]] = _decoded(rows.field("code").take(pa.array(own)), width)
                    ids = np.zeros((len(near), AROUND), np.int64)
                    old, limit = np.ones(ids.shape, bool), np.full(ids.shape, np.inf, np.float32)
                    for to, name in ((ids, "id"), (limit, "worst"), (old, "old")):
                        to[group[own], place[own]] = rows.field(name).to_numpy(zero_copy_only=False)[own]
                    cosine = np.matmul(vectors, vectors.transpose(0, 2, 1))
                    better = (cosine > np.minimum(limit[:, :, None], limit[:, None, :])) & ~(old[:, :, None] & old[:, None, :])
                    g, i, j = np.nonzero(better & np.triu(np.ones((AROUND, AROUND), bool), 1))
                    differ = ids[g, i] != ids[g, j]
                    g, i, j = g[differ], i[differ], j[differ]
                    yield _edges(ids[g, i], ids[g, j], cosine[g, i, j])

    return (around.join(ends, "id").groupBy("of").agg(F.collect_list(F.struct("id", "worst", "old", "width", "code")).alias("near"))
            .select("near").mapInArrow(compare, _EDGES))


def descended(nodes: DataFrame, near: float, seed: int) -> DataFrame:
    """The neighbour lists (a, b, cosine) after NN-descent over (id, width, code)."""
    most = NEIGHBOURS
    graph = stored(_nearest(_first_lists(nodes, seed).withColumn("old", F.lit(False)), near, most), "neighbours")
    while True:
        better = _through_neighbours(graph, nodes).withColumn("old", F.lit(False))
        most = min(2 * most, 4 * NEIGHBOURS)
        graph = stored(_nearest(graph.withColumn("old", F.lit(True)).unionAll(better), near, most), "neighbours")
        share = graph.agg(F.avg((~F.col("old")).cast("int"))).first()[0]
        if not share or share < STEADY:
            return graph.select("a", "b", "cosine")


def families(nodes: DataFrame, near: float, seed: int = 0, known: DataFrame | None = None) -> DataFrame:
    """(id, family) of all vectors with a neighbour of cosine ``near`` or more, of (id, width, code).

    The lists of a tight group may hold its own members only, so groups larger than a
    list are compared again through a few members each, other ones every time, until
    none unite.  Smaller ones have room for what lies beside them.
    ``known`` has families found before, which these are added to.
    """
    links = descended(nodes, near, seed).filter(F.col("cosine") >= near).select("a", "b")
    if known is not None:
        links = links.unionAll(known.select(F.col("id").alias("a"), F.col("family").alias("b")))
    found = stored(components(links).select(F.col("node").alias("id"), F.col("component").alias("family")), "families")
    while True:
        seed += 1
        large = found.groupBy("family").count().filter(F.col("count") > NEIGHBOURS).select("family")
        turn = F.row_number().over(Window.partitionBy("family").orderBy(F.xxhash64("id", F.lit(seed))))
        chosen = (found.join(large, "family", "left_semi").withColumn("turn", turn)
                  .filter(F.col("turn") <= SPEAKERS).drop("turn"))
        speakers = stored(nodes.join(chosen, "id"), "speakers")
        of_a, of_b = (speakers.select(F.col("id").alias(x), F.col("family").alias(f"of_{x}")) for x in "ab")
        links = stored(descended(speakers, near, seed).filter(F.col("cosine") >= near).join(of_a, "a").join(of_b, "b")
                       .filter("of_a <> of_b").select(F.col("of_a").alias("a"), F.col("of_b").alias("b")).distinct(), "links")
        if links.isEmpty():
            return found
        found = stored(components(links.unionAll(found.select(F.col("id").alias("a"), F.col("family").alias("b"))))
                       .select(F.col("node").alias("id"), F.col("component").alias("family")), "families")


def recall(nodes: DataFrame, found: DataFrame, near: float, sample: int) -> tuple[float, int]:
    """The share of sampled vectors' near ones that share their family, and how many families the sample has.

    The sample is compared with every vector.  Each family counts once, so a large
    one doesn't hide what small ones lack.
    """
    asked = nodes.orderBy(F.xxhash64("id", F.lit(3))).limit(sample).select("id", "width", "code").toArrow().combine_chunks()
    widths, held = asked.column("width").to_numpy(), {}
    for width in np.unique(widths).tolist():
        rows = asked.filter(pa.array(widths == width)).combine_chunks()
        held[width] = rows.column("id").to_numpy(), _decoded(rows.column("code").combine_chunks(), width)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in set(widths.tolist()) & held.keys():
                rows, (others, vectors) = batch.filter(pa.array(widths == width)), held[width]
                cosine, ids = _decoded(rows.column("code"), width) @ vectors.T, rows.column("id").to_numpy()
                i, j = np.nonzero((cosine >= near) & (ids[:, None] != others))
                yield _edges(others[j], ids[i], cosine[i, j])

    def family(of: str) -> Column:
        return F.coalesce(f"of_{of}", of)

    of_a, of_b = (found.select(F.col("id").alias(x), F.col("family").alias(f"of_{x}")) for x in "ab")
    each = (nodes.select("id", "width", "code").mapInArrow(compare, _EDGES).join(of_a, "a", "left").join(of_b, "b", "left")
            .groupBy(family("a").alias("family")).agg(F.avg((family("a") == family("b")).cast("int")).alias("held")))
    got = each.agg(F.avg("held"), F.count("*")).first()
    return (1.0 if got[0] is None else got[0]), got[1]
