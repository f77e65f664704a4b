"""Group documents whose sets of word sequences are nearly the same.

A document's sketch is the smallest hashes of its set, all from one hash
function.  Values that several sketches retain form inverted lists.  Their rarest
ones suffice to bring every similar pair together, so a passage that many
documents share costs little.  Sketches of unions then discard unlikely pairs,
and the full sets decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import components
from ledgerlake.llm.tables import stored
from ledgerlake.llm.words import mixed, word_slices

#: Words in a sequence.
SHINGLE = 5
#: Documents are similar if 100 * common >= 75 * all of their sequences.
COMMON, ALL = 100, 75
#: Hashes in a sketch.  Similar sets share 48 of the 64 smallest of their union on average; fewer than
#: LEAST happen in about five pairs of a million that are just similar enough.
SKETCH, LEAST = 64, 32
#: Sequences in a block of documents that are compared with another block at once.
BLOCK = 1 << 20

_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                    0x85EBCA77C2B2AE63], dtype=np.uint64)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct sequences as sorted hashes; the whole text is one if it has fewer words."""
    for _, words in word_slices(texts):
        hashes = words.hashes()
        for begin, end in zip(words.first[:-1], words.first[1:]):
            n = min(SHINGLE, end - begin)
            count = end - begin - n + 1 if n else 0
            sums = np.full(count, n, dtype=np.uint64)
            for i in range(n):
                sums += hashes[begin + i:begin + i + count] * _PLACES[i]
            yield np.unique(mixed(sums)).view(np.int64)


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *values])))


def _digests(sets: list[np.ndarray]) -> pa.Array:
    return pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                    pa.binary())


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            rows = batch.slice(at, 1000)
            sets = list(shingle_sets(rows.column("text")))
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), rows.column("text_key"), _digests(sets), pa.array([len(s) for s in sets], pa.int64()),
                 _lists([np.sort(s.view(np.uint64))[:SKETCH].view(np.int64) for s in sets])],
                ["id", "text_key", "node", "n", "sketch"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            sets = list(shingle_sets(batch.column("text").slice(at, 1000)))
            yield pa.RecordBatch.from_arrays([_digests(sets), _lists(sets)], ["node", "shingles"])


def _canopies(nodes: DataFrame) -> DataFrame:
    """(hub, node): similar nodes have a hub in common.

    Of two similar sets, the rarest SKETCH - LEAST + 1 retained values have one in
    common, as each shares LEAST or more.  The hub of a value's list is the node
    whose values are the most common: in a group of copies, what they copy.
    """
    values = nodes.select("node", "n", F.explode("sketch").alias("value"))
    # Counts are stored before they are joined: then a value that very many share is split over several tasks.
    shared = stored(values.groupBy("value").agg(F.count("*").alias("copies")).filter("copies > 1"), "shared-values")
    least = F.least(F.lit(LEAST), F.ceil(F.col("n") * ALL / COMMON))
    own = F.least(F.lit(SKETCH), F.col("n")) - F.size("common")
    rare = (values.join(shared, "value").groupBy("node", "n")
            .agg(F.sort_array(F.collect_list(F.struct("copies", "value"))).alias("common"),
                 F.sum("copies").alias("weight"))
            .withColumn("take", (F.least(F.lit(SKETCH), F.col("n")) - least + 1 - own).cast("int"))
            .filter("take > 0")
            .select("node", "weight", F.explode(F.slice("common", F.lit(1), F.col("take"))["value"]).alias("value")))
    rare = stored(rare, "inverted-lists")
    hubs = stored(rare.groupBy("value").agg(F.max(F.struct("weight", "node")).alias("hub"), F.count("*").alias("members"))
                  .filter("members > 1").select("value", F.col("hub.node").alias("hub")), "hubs")
    return stored(rare.join(hubs, "value").select("hub", "node").distinct(), "canopies")


def _similar(common, a, b):
    return common * COMMON >= (a + b - common) * ALL


def _likely(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs (hub, node) that the sketch of their union leaves possible."""
    a, b = (nodes.select(F.col("node").alias(x), F.col("sketch").alias(f"{x}_sketch"), F.col("n").alias(f"{x}_n"))
            for x in ("hub", "node"))
    # Sketches are sorted as unsigned numbers; flipping the sign bit sorts them alike as signed ones.
    union = F.slice(F.array_sort(F.transform(F.array_union("hub_sketch", "node_sketch"),
                                             lambda v: v.bitwiseXOR(F.lit(-(1 << 63))))), 1, SKETCH)
    found = F.size(F.array_intersect(
        F.transform(F.array_intersect("hub_sketch", "node_sketch"), lambda v: v.bitwiseXOR(F.lit(-(1 << 63)))),
        F.col("union")))
    return (pairs.join(b, "node").join(a, "hub")
            .filter(F.greatest("hub_n", "node_n") * ALL <= F.least("hub_n", "node_n") * COMMON)
            .withColumn("union", union)
            .filter(found >= F.least(F.lit(LEAST), F.ceil(F.size("union") * ALL / COMMON)))
            .select("hub", "node"))


def _verified(group: pd.DataFrame) -> pd.DataFrame:
    """Links between the strays and the members of one pair of blocks: one for each stray and component."""
    members, strays = group[~group["stray"]], group[group["stray"]]
    sizes = members["shingles"].map(len).to_numpy()
    values = np.concatenate([np.zeros(0, np.int64), *members["shingles"]])
    owners = np.repeat(np.arange(len(members)), sizes)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    labels, names = members["component"].to_numpy(), members["node"].to_numpy()
    found = []
    for node, component, shingles in zip(strays["node"], strays["component"], strays["shingles"]):
        begin, end = np.searchsorted(values, shingles), np.searchsorted(values, shingles, "right")
        length = end - begin
        places = np.repeat(begin - np.cumsum(length) + length, length) + np.arange(length.sum())
        common = np.bincount(owners[places], minlength=len(members))
        linked: dict = {}
        for i in np.flatnonzero(_similar(common, sizes, len(shingles))):
            if labels[i] != component:
                linked.setdefault(labels[i], names[i])
        found += [(node, other) for other in linked.values()]
    return pd.DataFrame(found, columns=["a", "b"])


def _remaining(canopies: DataFrame, labels: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between members of a canopy that its hub does not connect.

    Members outside the hub's component are compared with all members, block by
    block, so no task holds a whole canopy.
    """
    known = labels.select("node", "component")
    sizes = sets.select("node", F.size("shingles").cast("long").alias("n"))
    of_hub = known.select(F.col("node").alias("hub"), F.col("component").alias("of_hub"))
    rows = stored(canopies.join(known, "node", "left").join(of_hub, "hub", "left").join(sizes, "node")
                  .withColumn("component", F.coalesce("component", "node"))
                  .withColumn("outside", F.col("component") != F.coalesce("of_hub", "hub"))
                  .select("hub", "node", "component", "outside", "n"), "canopy-members")
    blocks = stored(rows.groupBy("hub").agg(
        F.ceil(F.sum("n") / BLOCK).cast("int").alias("member_blocks"),
        F.ceil(F.sum(F.when(F.col("outside"), F.col("n"))) / BLOCK).cast("int").alias("stray_blocks"))
        .filter("stray_blocks > 0"), "canopy-blocks")
    rows = rows.join(blocks, "hub")
    spread = F.xxhash64("node")

    def dealt(part: DataFrame, own: str, other: str, stray: bool) -> DataFrame:
        return part.select("hub", "node", "component", F.lit(stray).alias("stray"),
                           F.pmod(spread, F.col(f"{own}_blocks")).cast("int").alias(f"{own}_block"),
                           F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(f"{other}_block"))

    return (dealt(rows.filter("outside"), "stray", "member", True)
            .unionByName(dealt(rows, "member", "stray", False)).join(sets, "node")
            .groupBy("hub", "stray_block", "member_block")
            .applyInPandas(lambda group: _verified(group), "a binary, b binary"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, n_shingles, component_id and ``kept``.

    The component is named by the smallest id among the documents that links
    reach, and ``kept`` tells whether that is the row's own.  Documents without
    words are linked with nothing.  Documents with equal sets count as one in the
    search and share its component.  Rows with a NULL id are kept if no row with
    an id is in their component.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"),
                        F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    rows = stored(texts.mapInArrow(_sketches, f"id {kind}, text_key long, node binary, n long, sketch array<long>"),
                  "sketches")
    nodes = stored(rows.filter("n > 0").groupBy("node").agg(
        F.max(F.struct("id", "text_key")).alias("source"), F.any_value("n").alias("n"),
        F.any_value("sketch").alias("sketch")), "distinct-sets")

    canopies = _canopies(nodes)
    wanted = nodes.join(canopies.select("node").distinct(), "node", "left_semi").select("source")
    is_source = F.col("id").eqNullSafe(F.col("source.id")) & (F.col("text_key") == F.col("source.text_key"))
    sets = stored(texts.join(wanted, is_source, "left_semi")
                  .mapInArrow(_full_sets, "node binary, shingles array<long>")
                  .groupBy("node").agg(F.any_value("shingles").alias("shingles")), "full-sets")

    a, b = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"{x}_set")) for x in ("hub", "node"))
    common = F.size(F.array_intersect("hub_set", "node_set"))
    to_hubs = (_likely(canopies.filter("hub <> node"), nodes).join(b, "node").join(a, "hub")
               .filter(_similar(common, F.size("hub_set"), F.size("node_set")))
               .select(F.col("hub").alias("a"), F.col("node").alias("b")))
    labels = components(to_hubs)
    rest = stored(_remaining(canopies, labels, sets), "remaining-links")
    if not rest.isEmpty():
        first = labels.select("node", "component")
        of_a, of_b = (first.select(F.col("node").alias(x), F.col("component").alias(f"{x}_first")) for x in "ab")
        joined = components(rest.join(of_a, "a", "left").join(of_b, "b", "left").select(
            F.coalesce("a_first", "a").alias("a"), F.coalesce("b_first", "b").alias("b")))
        ends = joined.select(F.col("node").alias("first"), F.col("component").alias("last"))
        labels = (first.join(ends, F.col("component") == F.col("first"), "full")
                  .select(F.coalesce("node", "first").alias("node"), F.coalesce("last", "component").alias("component")))

    rows = rows.join(labels, "node", "left").select(
        "id", "n", F.coalesce("component", "node").alias("component"))
    smallest = rows.groupBy("component").agg(F.min("id").alias("component_id"))
    return rows.join(smallest, "component", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.col("component_id").isNull()).alias("kept"))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with one document of each component, once each.

    It is the one with the smallest id; rows without an id stay only if no row with
    one is in their component.  A repeated id with another text is another document.
    """
    key = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    keyed = docs.withColumn("_key", key)
    kept = near_duplicates(keyed, "_key", text_col).filter("kept").select(F.xxhash64("_key").alias("_kept")).distinct()
    once = keyed.withColumn("_key", F.xxhash64("_key")).dropDuplicates(["_key"])
    return once.join(kept, F.col("_key") == F.col("_kept"), "left_semi").select(*docs.columns)
