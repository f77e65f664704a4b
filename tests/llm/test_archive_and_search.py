"""Archives by round trip, and inner products against comparing all rows."""

from __future__ import annotations

import gzip
import hashlib
from pathlib import Path

import numpy as np

from ledgerlake.llm import archive, inner_products, jobs
from tests.conftest import data_dir


def test_pages_come_back_from_the_archives(spark):
    source = data_dir("sf0.01")
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{source}/pages.parquet").collect()}
    rows = {r.page_id: r for r in jobs.web_archive(spark, source).collect()}
    assert rows.keys() == pages.keys()
    last = {data: i for i, data in sorted(pages.items())}
    for i, data in pages.items():
        original = last[data] if len(data) >= 1000 else i
        assert tuple(rows[i]) == (i, len(data), hashlib.sha1(data).hexdigest(),
                                  "response" if original == i else "revisit", None if original == i else original)


def test_odd_pages_and_small_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "BLOCK", 3)
    long = "é" * 600
    rows = [(i, f"http://a{i % 4}.example.com/{i % 3}", f"page {i}") for i in range(40)]
    rows += [(50, None, None), (51, "", ""), (52, "no scheme\r\nX: y", long), (53, "http://É.com/a b", long), (-5, "http://a", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS id", "2 AS digest")
    captures = archive.write_archives(pages, str(tmp_path / "w"), "2025-01-01T00:00:00Z")
    index = archive.write_index(captures, str(tmp_path / "w"))
    got = {r.page: r for r in archive.read_records(archive.located(pages, index)).collect()}
    assert len(got) == len(rows) == captures.count()
    for i, _, html in rows:
        assert got[i].payload is None and got[i].refers_to == 53 if i in (52, -5) else got[i].payload == (html or "").encode()
    missing = spark.createDataFrame([(999, "http://a1.example.com/1"), (0, "zzz"), (1, None)], "page_id long, url string")
    assert archive.located(missing, index).count() == 0
    whole = b"".join(gzip.decompress(p.read_bytes()) for p in Path(tmp_path / "w").glob("*.warc.gz"))
    assert whole.count(b"WARC/1.1\r\n") == len(rows)
    empty = archive.write_archives(pages.limit(0), str(tmp_path / "e"), "2025-01-01T00:00:00Z")
    assert archive.located(pages, archive.write_index(empty, str(tmp_path / "e"))).count() == 0
    one = archive.write_archives(spark.createDataFrame([(None, "x", "y")], pages.schema[:3]), str(tmp_path / "n"), "d")
    assert archive.read_records(one.select("path", "offset", "length")).first().page is None


def test_repeated_ids_and_a_folder_read_back_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "BLOCK", 4)
    monkeypatch.setattr(archive, "READ_BYTES", 2000)
    rows = [(i // 10, "http://a.com/x", f"text {i} " * 5) for i in range(60)] + [(None, None, "a"), (None, None, "b")]
    rows += [(7, "http://b.com", "same " * 300)] * 30  # a third are copies
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = str(tmp_path / "w")
    index = archive.write_index(archive.write_archives(pages, folder, "2025-01-01T00:00:00Z"), folder)
    assert all(path.startswith("file:/") for path in index.paths)
    records = archive.read_records(archive.located(pages, index))
    assert records.rdd.getNumPartitions() > 1
    found = records.collect()
    assert len(found) == len(rows)
    held = sorted((r.page or -1, bytes(r.payload)) for r in found if r.page != 7)
    assert held == sorted((-1 if i is None else i or -1, html.encode()) for i, _, html in rows if i != 7)
    assert {(r.bytes, r.digest) for r in found if r.page == 7} == {(1500, hashlib.sha1(b"same " * 300).hexdigest())}


def plain_top(vectors, queries, k=5):
    ids = np.array(sorted(vectors))
    table = np.array([vectors[i] for i in ids])
    out = []
    for q in queries:
        scores = table @ np.array(vectors[q])
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        out += [(q, rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(order, 1)]
    return sorted(out)


def test_top_products_equal_comparing_all(spark, monkeypatch):
    source = data_dir("sf0.1")
    rows = spark.read.parquet(f"{source}/embeddings.parquet").collect()
    vectors = {r.vec_id: np.floor(np.array(r.embedding, float) * 256) for r in rows}
    want = plain_top(vectors, [i for i in vectors if i % 50 == 0])
    assert sorted(map(tuple, jobs.top_inner_products(spark, source).collect())) == want
    for name, value in (("SHARD", 300), ("LEAF", 20)):
        monkeypatch.setattr(inner_products, name, value)
    assert sorted(map(tuple, jobs.top_inner_products(spark, source).collect())) == want


def test_odd_vectors(spark):
    nan = float("nan")
    rows = [(0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None), (4, [None, 1.0]), (5, [nan, 1.0]),
            (6, [float("inf"), 1.0]), (7, [0.0, 0.0]), (8, [1.0]), (None, [9.0, 9.0]), (9, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 AS id", "2 AS shard")
    got = sorted(map(tuple, inner_products.top_products(table, table.vec_id % 2 == 0).collect()))
    assert got == [(0, 1, 1, 5), (0, 2, 2, 5), (0, 3, 7, 0.0), (2, 1, 0, 5), (2, 2, 1, 5), (2, 3, 7, 0)]
    assert inner_products.top_products(table.limit(0), table.vec_id % 2 == 0).count() == 0


def test_large_components_give_exact_products(spark):
    """Whole numbers above a million, and one vector whose products exceed 64 bits."""
    rng = np.random.default_rng(2)
    vectors = {i: [int(x) for x in rng.integers(-(1 << 27), 1 << 27, 8)] for i in range(60)}
    vectors |= {100: [v + (i == 0) for i, v in enumerate(vectors[1])], 101: [1 << 100] * 8}
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    got = sorted(map(tuple, inner_products.top_products(table, table.vec_id % 10 == 0).collect()))
    want = []
    for q in (i for i in vectors if i % 10 == 0):
        products = {i: sum(a * b for a, b in zip(vectors[q], v)) for i, v in vectors.items() if i != q}
        products = {i: min(max(x, -(1 << 63)), (1 << 63) - 1) for i, x in products.items()}
        best = sorted(products, key=lambda i: (-products[i], i))[:5]
        want += [(q, rank, i, products[i]) for rank, i in enumerate(best, 1)]
    assert got == sorted(want)
