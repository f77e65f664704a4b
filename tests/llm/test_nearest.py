"""Graph search against comparing all vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.nearest import nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def exact(rows, k=5):
    """{query: [(id, cosine)]} by comparing all, for every 50th id."""
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float32).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    found = {}
    for i in np.flatnonzero(ids % 50 == 0):
        cosines = vectors @ vectors[i]
        order = [j for j in np.lexsort((ids, -cosines.round(12))) if ids[j] != ids[i]][:k]
        found[int(ids[i])] = [(int(ids[j]), cosines[j]) for j in order]
    return found


@pytest.mark.parametrize("shard", [20_000, 700])
def test_finds_nearly_all_of_the_nearest(spark, shard):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(3000, 24))
    vectors[1000:2000] = vectors[1000] + random.normal(scale=0.02, size=(1000, 24))  # a third are near copies
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    got = nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0, shard=shard).collect()
    want, hits = exact(rows), 0
    assert len(got) == 5 * len(want)
    for query, found in want.items():
        own = sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert [r.score for r in own] == sorted((r.score for r in own), reverse=True)
        hits += len({i for i, _ in found} & {r.vec_id for r in own})
    assert hits >= 0.95 * len(got)


def test_copies_ties_and_odd_rows(spark):
    same = [(i, [1.0, 2.0], "x") for i in range(100, 1000)]
    odd = [(1, None, "x"), (2, [0.0, 0.0], "x"), (3, [float("nan"), 1.0], "x"), (4, [1.0, None], "x"), (5, [1.0], "x"),
           (None, [1.0, 2.0], "x"), (6, [2.0, 1.0], "x")]
    got = nearest(spark.createDataFrame(same + odd, SCHEMA), F.col("vec_id").isin(100, 6, 2, 5)).collect()
    by_query = {q: [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] for q in (100, 6, 2, 5)}
    assert by_query == {100: [101, 102, 103, 104, 105], 6: [100, 101, 102, 103, 104], 2: [], 5: []}
    few = nearest(spark.createDataFrame(same[:3], SCHEMA), F.col("vec_id") == 100)
    assert few.count() == 2
    assert nearest(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 1).isEmpty()
