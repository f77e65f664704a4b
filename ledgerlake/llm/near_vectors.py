"""Group vectors whose cosine reaches a threshold.

NN-descent finds families of vectors that may be linked, and only the members of a
family are compared exactly.  A sample that is compared with all vectors tells
whether families are complete.  On demand, every vector is compared with every
other instead: no link is missed then, but the work grows with the square of the
number of distinct vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm import neighbour_graph
from ledgerlake.llm.components import components
from ledgerlake.llm.inner_products import usable
from ledgerlake.llm.shard_search import matrix, searched, units
from ledgerlake.llm.tables import stored
from ledgerlake.session import new_run_dir

THRESHOLD = 0.9
#: Vectors in a part that all tasks hold, and those that are compared with it at once.
BLOCK, AT_ONCE = 10_000, 500
#: Codes are right to about this much, so families take in links that seem weaker.
LOOSE = 0.02
#: Members of families that are compared at once.
FAMILY_BLOCK = 4_000
#: The share of links that must lie within families; the sampled vectors and sampled families that tell it, at least.
RECALL, SAMPLE, SAMPLED_FAMILIES = 0.99, 500, 50

_LINKS = "id long, links long, joined long"


def _found(ids: np.ndarray, links: np.ndarray, joined: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (ids, links, joined)], ["id", "links", "joined"])


def _united(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of each a and b; a group's label is its smallest member."""
    while True:
        of_a, of_b = labels[a], labels[b]
        apart = of_a != of_b
        if not apart.any():
            return labels
        a, b, of_a, of_b = (x[apart] for x in (a, b, of_a, of_b))
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(of_a, of_b), np.minimum(of_a, of_b))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def _add_links(nodes: DataFrame, part: int, path: str) -> None:
    """Append the links of one part with itself and all later parts to a table: (id, links, joined).

    ``links`` counts rows linked with the vector, and ``joined`` is one of its group.
    A vector can occur several times, with other links each time.
    """
    members = nodes.filter(F.col("part") == part).select("id", "copies", "width", "vector").toArrow().combine_chunks()
    widths, held = members.column("width").to_numpy(), {}
    for width in np.unique(widths).tolist():
        same = members.filter(pa.array(widths == width)).combine_chunks()
        held[width] = (same.column("id").to_numpy(), same.column("copies").to_numpy(),
                       units(matrix(same.column("vector").combine_chunks())))
    shared = nodes.sparkSession.sparkContext.broadcast(held)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = {width: np.arange(len(x[0])) for width, x in shared.value.items()}
        links = {width: np.zeros(len(x[0]), np.int64) for width, x in shared.value.items()}
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in set(widths.tolist()) & labels.keys():
                same, (others, other_copies, other_units) = batch.filter(pa.array(widths == width)), shared.value[width]
                for at in range(0, len(same), AT_ONCE):
                    rows = same.slice(at, AT_ONCE)
                    ids, copies, own = (rows.column(c).to_numpy() for c in ("id", "copies", "part"))
                    i, j = np.nonzero(units(matrix(rows.column("vector"))) @ other_units.T >= THRESHOLD)
                    other = ids[i] != others[j]
                    i, j = i[other], j[other]
                    linked, first, n = np.unique(i, return_index=True, return_counts=True)
                    labels[width] = _united(labels[width], np.repeat(j[first], n), j)
                    yield _found(ids[linked], np.bincount(i, other_copies[j], len(rows))[linked].astype(np.int64),
                                 others[j[first]])
                    later = own[i] > part  # the part's own vectors pass by as rows, too
                    links[width] += np.bincount(j[later], copies[i[later]], len(others)).astype(np.int64)
        for width, label in labels.items():
            ids = shared.value[width][0]
            told = (links[width] > 0) | (label != np.arange(len(ids)))
            yield _found(ids[told], links[width][told], ids[label[told]])

    (nodes.filter(F.col("part") >= part).select("id", "copies", "part", "width", "vector")
     .mapInArrow(compare, _LINKS).write.mode("append").parquet(path))
    shared.destroy()


def _all_links(nodes: DataFrame) -> DataFrame:
    """The links of all parts."""
    spark, parts = nodes.sparkSession, -(-nodes.count() // BLOCK) or 1
    nodes = nodes.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    path = new_run_dir(spark, "vector-links")
    for part in range(parts):
        _add_links(nodes, part, path)
    return spark.read.schema(_LINKS).parquet(path)


class _Members:
    """Vectors of families, with labels that tell which of them are linked through others."""

    def __init__(self, rows: pa.Table):
        self.ids, self.copies, self.family = (rows.column(c).to_numpy() for c in ("id", "copies", "family"))
        self.units = units(matrix(rows.column("vector").combine_chunks()))
        self.labels = np.arange(len(self.ids))

    def links(self, block: pa.RecordBatch) -> pa.RecordBatch:
        """The links of a block of vectors with these: counts, and what connects them."""
        ids, family = block.column("id").to_numpy(), block.column("family").to_numpy()
        i, j = np.nonzero((units(matrix(block.column("vector"))) @ self.units.T >= THRESHOLD)
                          & (family[:, None] == self.family) & (ids[:, None] != self.ids))
        linked, first, n = np.unique(i, return_index=True, return_counts=True)
        before, self.labels = self.labels, _united(self.labels, np.repeat(j[first], n), j)
        new = np.flatnonzero(before != self.labels)
        return _found(np.concatenate([ids[linked], self.ids[new]]),
                      np.concatenate([np.bincount(i, self.copies[j], len(ids))[linked].astype(np.int64), np.zeros(len(new), np.int64)]),
                      np.concatenate([self.ids[j[first]], self.ids[self.labels[new]]]))


def _family_links(nodes: DataFrame) -> DataFrame:
    """The links within families, like those of ``_all_links``."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths).tolist():
                rows = batch.filter(pa.array(widths == width))
                yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("width"), neighbour_graph.coded(rows.column("vector"))],
                                                 ["id", "width", "code"])

    coded = stored(nodes.select("id", "width", "vector").mapInArrow(code, "id long, width int, code binary"), "vector-codes")
    near, seed, sample, found = THRESHOLD - LOOSE, 0, SAMPLE, None
    total = coded.count()
    while True:
        found = neighbour_graph.families(coded, near, seed, found)
        held, sampled = neighbour_graph.recall(coded, found, near, sample)
        while sampled < SAMPLED_FAMILIES and sample < min(total, 16 * SAMPLE):
            sample *= 4
            held, sampled = neighbour_graph.recall(coded, found, near, sample)
        if held >= RECALL:
            break
        seed += 100  # other random orders bring other vectors together

    sizes = stored(found.groupBy("family").agg(F.ceil(F.count("*") / FAMILY_BLOCK).cast("int").alias("blocks")), "family-sizes")
    bins = -(-total // FAMILY_BLOCK) or 1
    # Small families share a bin; a large one has blocks of its own, which all its members pass.
    rows = (nodes.select("id", "copies", "width", "vector").join(found, "id").join(sizes, "family")
            .withColumn("bin", F.when(F.col("blocks") > 1, F.xxhash64("family")).otherwise(F.pmod(F.xxhash64("family"), F.lit(bins)))))
    columns = ["id", "copies", "width", "family", "vector"]
    members = rows.select(*columns, F.xxhash64("bin", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).alias("shard"))
    passing = rows.select(*columns, "bin", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")).select(
        *columns, F.xxhash64("bin", "block").alias("shard"))
    return searched(members, passing, 2 * bins, _Members, _Members.links, _LINKS)


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    exact: bool = False) -> DataFrame:
    """Each row's id, n_links (other rows linked directly), component_id (the smallest id reached) and ``kept``.

    Vectors that are NULL, empty or zero, or hold NULL or non-finite components
    link with nothing, nor do rows with a NULL id, or vectors of different length.
    Equal vectors are compared once and counted as often as they occur.  ``exact``
    compares all vectors; else about RECALL of the links are sure to be found.
    """
    vector = F.col(vector_col).cast("array<double>")
    rows = stored(vectors.select(F.col(id_col).alias("id"), F.when(
        F.col(id_col).isNotNull() & usable(vector) & F.exists(vector, lambda x: x != 0),
        F.transform(vector, lambda x: x + 0.0)).alias("vector"))
        .withColumn("key", F.when(F.col("vector").isNotNull(), F.struct(
            F.xxhash64("vector").alias("x"), F.xxhash64(F.lit(1), "vector").alias("y")))), "vectors")
    # A number of its own for each distinct vector, so that repeated ids do no harm.
    nodes = stored(rows.filter("key IS NOT NULL").groupBy("key").agg(
        F.count("*").alias("copies"), F.min("id").alias("smallest"), F.any_value("vector").alias("vector"))
        .select("key", F.xxhash64("key").alias("id"), "copies", "smallest", F.size("vector").alias("width"), "vector"),
        "distinct-vectors")

    links = stored(_all_links(nodes) if exact else _family_links(nodes), "vector-links")
    groups = components(links.select(F.col("id").alias("a"), F.col("joined").alias("b"))).withColumnRenamed("node", "id")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    named = (nodes.select("key", "id", "copies", "smallest").join(groups, "id", "left").join(counts, "id", "left")
             .withColumn("component", F.coalesce("component", "id")))
    names = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    named = named.join(names, "component").select("key", "component_id", n_links.alias("n_links"))
    own = F.coalesce("component_id", "id")
    return rows.join(named, "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        own.alias("component_id"), F.coalesce(own == F.col("id"), F.lit(True)).alias("kept"))
