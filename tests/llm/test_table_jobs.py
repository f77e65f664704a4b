"""Sharding and mixing on whole small tables and on odd rows."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest

from ledgerlake.llm import jobs, mixing, slots
from tests.conftest import data_dir


def test_shards_are_near_equal_and_numbered_without_gaps(spark):
    source = data_dir("sf0.1")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{source}/documents.parquet").collect()}
    rows = jobs.document_shards(spark, source).collect()
    assert len(rows) == len(texts)
    total, numbers = Counter(), defaultdict(list)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert r.size == len(data) + 16 and r.text_crc32 == zlib.crc32(data)
        total[r.shard] += r.size
        numbers[r.shard].append(r.slot)
    assert sorted(total) == list(range(40)) and max(total.values()) <= 1.01 * min(total.values())
    assert all(sorted(n) == list(range(len(n))) for n in numbers.values())


def test_a_new_shard_moves_few_slots():
    sizes = {slot: 1000 + slot * 37 % 900 for slot in range(4096)}
    first = slots.rebalanced(slots.even_map(10), sizes, 10)
    grown = slots.rebalanced(first, sizes, 11)
    moved = sum(sizes[i] for i, (a, b) in enumerate(zip(first.shards, grown.shards)) if a != b)
    assert grown.version == 3 and moved <= 1.1 * sum(sizes.values()) / 11
    assert slots.rebalanced(grown, {}, 11).shards == grown.shards


def test_odd_rows_are_sharded(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (None, "b", 2), (None, None, 3), (2, "", 4)],
                                 "doc_id long, text string, shard int")
    rows = slots.sharded(docs, 3, str(tmp_path / "map")).collect()
    assert sorted(r.size for r in rows) == [16, 16, 17, 17, 17]
    assert len({(r.shard, r.position) for r in rows}) == 5
    assert slots.sharded(docs.limit(0), 3, str(tmp_path / "none")).count() == 0


def plain_targets(sizes, weights=(1, 2, 3), most=3):
    """Share by weight, cap, and share the excess again until none is above."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    capped = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        free = sum(weight[s] for s in names if s not in capped)
        target = {s: most * sizes[s] if s in capped else left * weight[s] / free for s in names}
        above = {s for s in names if s not in capped and target[s] > most * sizes[s]}
        if not above:
            return target
        capped |= above


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_mix_meets_its_targets(spark, scale):
    source = data_dir(scale)
    docs = {r.doc_id: r for r in spark.read.parquet(f"{source}/documents.parquet").collect()}
    size = {i: len((r.text or "").encode().split()) for i, r in docs.items()}
    sizes, taken, largest = Counter(), Counter(), Counter()
    for i, r in docs.items():
        sizes[r.source] += size[i]
        largest[r.source] = max(largest[r.source], size[i])
    targets = plain_targets(sizes)
    rows = jobs.source_mix(spark, source).collect()
    assert len(rows) == len(docs)
    for r in rows:
        name = docs[r.doc_id].source
        assert (r.size, r.source_size) == (size[r.doc_id], sizes[name])
        assert r.target == pytest.approx(targets[name]) and r.taken <= 3 * r.size
        taken[name] += r.taken
    for name, target in targets.items():
        assert abs(taken[name] - target) <= 0.02 * target + largest[name]
    assert sorted(jobs.source_mix(spark, source).collect()) == sorted(rows)


def test_mix_of_odd_rows(spark):
    rows = [(1, "a b", "x"), (1, "a b", "x"), (2, None, None), (3, "", "y"), (None, "c", None), (4, "d " * 5000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS rank", "2 AS size")
    got = mixing.mixed(docs).collect()
    assert len(got) == 6
    assert {r.copies for r in got if r.source == "y"} == {1}
    assert mixing.mixed(docs.limit(0)).count() == 0
