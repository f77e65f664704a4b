"""Importance resampling against a plain version with regular expressions."""

import hashlib
import math
import re
import zlib
from collections import Counter

from ledgerlake.llm import importance

SCHEMA = "doc_id long, text string, score double"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_runs(text, shortest, longest, buckets):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets
            for n in range(shortest, longest + 1) for i in range(len(words) - n + 1)]


def plain_result(docs, target, percent, least):
    runs = {i: plain_runs(text, 1, 1, 10_000) for i, text in docs}
    s, t = Counter(b for x in runs.values() for b in x), Counter(b for x in target for b in plain_runs(x, 1, 1, 10_000))
    all_s, all_t, found = s.total(), t.total(), {}
    for i, held in runs.items():
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000))))
                     for b in held)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        found[i] = (len(held), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((i for i in found if found[i][0] >= least), key=lambda i: (-found[i][2], i))
    rank = {i: r for r, i in enumerate(able[:len(able) * percent // 100], 1)}
    return {i: (*x, rank.get(i)) for i, x in found.items()}


def test_equals_the_plain_version(spark):
    words = "Ärger über Öl 12 tea-pot İstanbul straße don't Übung 数据 clean water RIVER stone".split()
    docs = [(i, " ".join(words[(i * j + j * j) % len(words)] for j in range(i % 41))) for i in range(300)]
    docs += [(900, None), (901, ""), (902, " \x00\t,;"), (903, "water " * 3000)]
    target = ["clean water", "River, STONE", None]
    got = importance.resampled(spark.createDataFrame([(*d, 0.5) for d in docs], SCHEMA),
                               spark.createDataFrame([(x,) for x in target], "text string"))
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == plain_result(docs, target, 10, 20)


def test_a_long_text_in_parts_gives_the_same_runs(monkeypatch):
    text = "One two,  three Ä4 " * 200 + "x" * 500 + " end ... of, all"
    monkeypatch.setattr(importance, "PIECE_BYTES", 50)
    for shortest, longest in ((1, 1), (2, 3), (1, 4)):
        features = importance.Features(shortest, longest, 997)
        assert Counter(importance.buckets_of(text.encode(), features, {})) == Counter(plain_runs(text, shortest, longest, 997))


def test_empty_tables_and_null_ids(spark):
    empty, target = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "text string")
    assert importance.resampled(empty, target).isEmpty()
    rows = spark.createDataFrame([(None, "a b " * 20, 1.0), (1, "a b " * 20, 1.0), (1, "a b " * 20, 1.0)], SCHEMA)
    got = importance.resampled(rows, target, percent=100).collect()
    assert sorted((r.doc_id or 0, r["rank"] or 0) for r in got) == [(0, 0), (1, 1), (1, 2)]
