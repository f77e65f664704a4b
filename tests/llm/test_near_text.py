"""Near-duplicate documents and components against comparing all pairs."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from ledgerlake.llm import jobs, near_text
from ledgerlake.llm.components import components
from tests.conftest import data_dir


def plain_components(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def plain_sets(texts):
    sets = {}
    for i, text in texts.items():
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    return sets


def check(rows, texts):
    sets = plain_sets(texts)
    ids = sorted(i for i in sets if sets[i])
    links = [(a, b) for a in ids for b in ids if a < b and len(sets[a]) * 3 <= len(sets[b]) * 4
             and len(sets[b]) * 3 <= len(sets[a]) * 4
             and 100 * (n := len(sets[a] & sets[b])) >= 75 * (len(sets[a]) + len(sets[b]) - n)]
    want = plain_components(sets, links)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows}
    assert got == {i: (len(s), want[i], want[i] == i) for i, s in sets.items()}


def test_components_equal_plain_search(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 460)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = plain_components({x for link in links for x in link}, links)
    assert got == {n: c for n, c in want.items() if n in got}
    assert {x for a, b in links if a != b for x in (a, b)} == set(got)


def test_documents_equal_comparing_all(spark):
    source = data_dir("sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{source}/documents.parquet").collect()}
    check(jobs.near_duplicate_documents(spark, source).collect(), texts)


def test_large_groups_and_a_common_passage(spark, monkeypatch):
    monkeypatch.setattr(near_text, "BLOCK", 2000)  # many blocks
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    first, passage = [word() for _ in range(90)], [word() for _ in range(40)]
    texts = {}
    for i in range(150):  # copies of one text with up to four words changed
        copy = list(first)
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(len(copy))] = word()
        texts[i] = " ".join(copy)
    for i in range(150, 260):
        texts[i] = " ".join(passage + [word() for _ in range(rng.randrange(5, 60))])
    texts |= {300: texts[3].upper(), 301: None, 302: "", 303: " \n", 304: "a b", 305: "A  b", 306: "a b c d e", 307: "É a", 308: "é a"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "0 AS node", "1 AS n")
    check(near_text.near_duplicates(docs).collect(), texts)


def test_odd_rows(spark):
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, "x"), (2, "a b c"), (3, None), (1, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near_text.near_duplicates(docs).collect()), key=str)
    assert got == sorted([(1, 1, True)] * 3 + [(None, 1, False), (None, None, True), (2, 1, False), (3, 3, True)], key=str)
    assert near_text.near_duplicates(docs.limit(0)).count() == 0


def test_a_row_without_id_links_two_others(spark):
    words = [f"w{i}" for i in range(60)]
    begun, both = [f"x{i}" for i in range(6)] + words[6:], [f"x{i}" for i in range(6)] + words[6:54] + ["y"] * 6
    rows = [(1, " ".join(words)), (None, " ".join(begun)), (2, " ".join(both))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in near_text.near_duplicates(docs).collect()} == {(1, 1), (None, 1), (2, 1)}


def test_few_documents_are_sketched_at_a_time():
    n = 2500
    batch = pa.RecordBatch.from_pydict({"id": range(n), "text_key": range(n), "text": [f"a b c d e f {i}" for i in range(n)]})
    parts = list(near_text._sketches(iter([batch])))
    assert max(map(len, parts)) <= 1000
    assert [i for part in parts for i in part.column("id").to_pylist()] == list(range(n))
