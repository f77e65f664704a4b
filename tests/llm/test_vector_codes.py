"""Codes of vectors against a plain version that compares every part with every entry."""

import math

import numpy as np
from pyspark.sql import types as T

from ledgerlake.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows, entries, rounds, parts=4):
    """{id: (code, error)} and the codebooks, in Python integers."""
    rows = sorted((i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in rows)
    width = len(rows[0][1]) // parts
    books = [[v[p * width:(p + 1) * width] for _, v in rows[:entries]] for p in range(parts)]

    def nearest(book, part):
        return min((sum((a - b) ** 2 for a, b in zip(entry, part)), j) for j, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for _, v in rows:
                part = v[p * width:(p + 1) * width]
                groups.setdefault(nearest(book, part)[1], []).append(part)
            for j, held in groups.items():
                book[j] = [sum(x) // len(held) for x in zip(*held)]
    found = {}
    for i, v in rows:
        best = [nearest(book, v[p * width:(p + 1) * width]) for p, book in enumerate(books)]
        found[i] = (bytes(j for _, j in best), sum(d for d, _ in best))
    return found, books


def test_codes_equal_the_plain_version(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(0, 0.3, (300, 8)).round(2)
    vectors[100:200] = vectors[100]  # a third are copies
    rows = [(i, v.tolist(), i % 3 or None, "x") for i, v in enumerate(vectors)]
    odd = [(900, None, 1, "x"), (901, [1.0, None] * 4, 1, "x"), (902, [math.nan] * 8, 1, "x"),
           (903, [math.inf] * 8, 1, "x"), (904, [], 1, "x")]
    codes, books = vector_codes.coded(spark.createDataFrame(rows + odd, SCHEMA), entries=20, rounds=3)
    want, want_books = plain_codes([r[:2] for r in rows], 20, 3)
    got = vector_codes.with_group_error(codes).collect()
    assert {r.id: (bytes(r.code), r.error) for r in got} == want
    assert [book.tolist() for book in books] == want_books
    for label in (None, 1, 2):
        same = [r for r in got if r.group == label]
        assert same and {r.group_error for r in same} == {sum(r.error for r in same)}


def test_extreme_components_and_an_empty_table(spark):
    rows = [(1, [3e38] * 4, 1, "x"), (2, [-3e38] * 4, 1, "x"), (3, [0.5] * 4, 1, "x"), (3, [0.5] * 4, 1, "x")]
    codes, _ = vector_codes.coded(spark.createDataFrame(rows, SCHEMA), entries=2, rounds=0)
    found = sorted((r.id, r.error) for r in codes.collect())
    assert [i for i, _ in found] == [1, 2, 3, 3] and found[0][1] == 0 and found[2][1] == found[3][1] > 0
    codes, books = vector_codes.coded(spark.createDataFrame([], SCHEMA))
    assert codes.isEmpty() and vector_codes.with_group_error(codes).isEmpty()
    assert isinstance(codes.schema["error"].dataType, T.LongType) and len(vector_codes.digest(books)) == 64


def test_a_cell_keeps_every_entry_that_can_be_nearest():
    random = np.random.default_rng(5)
    entries, parts = random.integers(-900, 900, (60, 3)), random.integers(-1200, 1200, (5000, 3))
    index, distance = vector_codes.Codebook(entries).nearest(parts)
    every = ((parts[:, None, :] - entries) ** 2).sum(2)
    assert (index == every.argmin(1)).all() and (distance == every.min(1)).all()
