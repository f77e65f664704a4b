"""Near-duplicate vectors against comparing all pairs."""

from __future__ import annotations

import numpy as np

from ledgerlake.llm import jobs, near_vectors
from tests.conftest import data_dir
from tests.llm.test_near_text import plain_components


def plain_groups(ids, vectors):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    links = [(ids[i], ids[j]) for i, j in zip(*np.nonzero(linked)) if i < j]
    label = plain_components(ids, links)
    return {i: (int(n), label[i], label[i] == i) for i, n in zip(ids, linked.sum(1))}


def test_vectors_equal_comparing_all(spark):
    source = data_dir("sf0.1")
    rows = spark.read.parquet(f"{source}/embeddings.parquet").orderBy("vec_id").collect()
    want = plain_groups([r.vec_id for r in rows], np.array([r.embedding for r in rows], float))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in jobs.near_duplicate_vectors(spark, source).collect()}
    assert got == want


def test_large_groups_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "FAMILY_BLOCK", 40)  # many blocks
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((3, 16))
    vectors = np.concatenate([centres[0] + 0.25 * rng.standard_normal((150, 16)), np.repeat(centres[1:2], 60, 0),
                              centres[2] + 0.02 * rng.standard_normal((5, 16)), rng.standard_normal((100, 16))])
    want = plain_groups(list(range(len(vectors))), vectors)
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [nan] * 16, [inf] + [1.0] * 15, [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 AS id", "2 AS copies")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_duplicates(table).collect()}
    assert got == want | {1000 + i: (0, 1000 + i, True) for i in range(len(odd))}
    assert near_vectors.near_duplicates(table.limit(0)).count() == 0
    twice = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [1.0, 0.0]), (1, [0.0, 1.0])], table.schema[:2])
    assert sorted((r.vec_id or 0, r.n_links) for r in near_vectors.near_duplicates(twice).collect()) == [
        (0, 0), (1, 0), (1, 1), (1, 1)]


def found_groups(spark, vectors):
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_duplicates(table).collect()}


def test_pairs_beside_a_large_group_are_found(spark):
    rng = np.random.default_rng(5)
    single = rng.standard_normal((4000, 64))
    partners = single[:60] + 0.45 * rng.standard_normal((60, 64))
    vectors = np.concatenate([single, partners, rng.standard_normal(64) + 0.15 * rng.standard_normal((2000, 64))])
    assert found_groups(spark, vectors) == plain_groups(list(range(len(vectors))), vectors)


def test_tight_groups_near_each_other_are_one(spark):
    rng = np.random.default_rng(6)
    centre = rng.standard_normal((3, 64))
    groups = [centre[0] + 0.15 * rng.standard_normal((3000, 64)), centre[1] + 0.1 * rng.standard_normal((50, 64)),
              centre[1] + 0.39 * centre[2] + 0.1 * rng.standard_normal((50, 64))]
    vectors = np.concatenate(groups)
    assert found_groups(spark, vectors) == plain_groups(list(range(len(vectors))), vectors)
