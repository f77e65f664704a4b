"""Credentials, URLs, tokens and toxicity against plain versions on small rows."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from ledgerlake.llm import bpe, jobs, secrets, toxicity, urls
from tests.conftest import data_dir

# Made-up credentials and texts, invented for these tests.
KEY = "AKIA" + "Q7" * 8
BARE = "wJalrXUtnFEMI7MDENGbPxRfiCYzEXAMPLEKEY42"
TEXTS = [
    None, "", " ", "plain words only", f"id {KEY} and {BARE} follow", f"alone {BARE} here",
    "Token: 'abcdefghijkl' PASSWORD=short api-key = x", "token=secret: abcdefghijklmnop",
    "é" * 50 + ' secret = "0123456789abcdef0123" ' + "x" * 300 + BARE,
    f"login: someone {BARE} https://api.example.com/v1 ", "ſecret=abcdefghijklmnop", "deadbeef" * 3, "deadbeef",
    f"{KEY} " + "word " * 60 + BARE,
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(4, TEXTS[4]), (None, "token = abcdefghijkl")]
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS kind")


def plain_spans(text):
    kinds = {"assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
                                   re.I | re.A), 2, 12),
             "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18), "hex": (re.compile("[0-9a-f]+"), 0, 16)}
    return sorted((m.start(), n, m.end(), k) for n, (k, (p, g, least)) in enumerate(kinds.items())
                  for m in p.finditer(text or "") if len(m[g]) >= least)


def test_strong_spans_match_a_plain_search(spark):
    source = data_dir("sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{source}/documents.parquet").collect()}
    got = jobs.linked_credentials(spark, source).collect()
    assert len(got) == len(texts)
    for r in got:
        want = plain_spans(texts[r.doc_id])
        line = ",".join(f"{k}:{s}:{e}" for s, _, e, k in want)
        assert r.base_sha256 == hashlib.sha256(line.encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(w[1] == n for w in want) for n in range(3)]


def test_weak_parts_count_only_beside_what_completes_them(odd_docs):
    got = {}
    for r in secrets.credentials(odd_docs).collect():
        got.setdefault(r.doc_id, []).append((sorted(secrets.KINDS[s.kind] for s in r.strong),
                                             sorted(secrets.KINDS[s.kind] for s in r.linked)))
    assert got[0] == got[1] == got[2] == got[3] == [([], [])]
    assert got[4] == [(["access"], ["string"])] * 2  # a repeated row is reported on each row
    assert got[5] == [([], [])]
    assert got[7] == [([], [])] and got[10] == [([], [])]
    assert got[9] == [([], ["endpoint", "login", "string"])]
    assert got[13] == [(["access"], [])]  # too far apart
    assert got[None] == [(["assign"], [])]


def test_interval_join_equals_comparing_all_parts(spark):
    rng = random.Random(3)
    parts = list({(d, rng.randrange(3000), rng.randrange(len(secrets.KINDS))) for d in range(6) for _ in range(60)})
    rows = spark.createDataFrame([(d, s, k, s + 5) for d, s, k in parts], "row_key long, start int, kind int, end int")
    got = {(r.row_key, r.start, r.kind) for r in secrets.completed(rows, 40).collect()}
    want = {(d, s, k) for d, s, k in parts if k >= len(secrets.STRONG) and all(
        any(d == e and abs(s - t) <= 40 and secrets.ROLE[secrets.KINDS[j]] == need for e, t, j in parts)
        for need in secrets.NEEDS[secrets.KINDS[k]])}
    assert got == want and want


def test_url_parts_and_rules(spark):
    cases = {
        "http://A.Example.com/en/1?x#y": ("a.example.com", "/en/1", "example.com/en/"),
        "https://m.www.example.com/en/": ("m.www.example.com", "/en/", "www.example.com/en/"),
        "http://a.net/fr/": ("a.net", "/fr/", "net/fr/"), "http://a.com": ("a.com", "", None),
        "http://acom/": ("acom", "/", None), "x://É.com/?q=a://b/c": ("É.com", "/", "com/"),
        "no scheme": ("", "", None), "": ("", "", None), None: ("", "", None), "http://?q": ("", "", None),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    got = {r.page_id: r for r in urls.judged(pages).collect()}
    for i, want in enumerate(cases.values()):
        assert (got[i].host, got[i].path, got[i].rule) == want
        assert got[i].verdict == (urls.RULES[want[2]] if want[2] else got[i].verdict)
    assert got[6].verdict == got[8].verdict == "allow"


def test_url_models_learn_unseen_urls(spark):
    rng = random.Random(1)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(12))
    rows = [f"http://{word('abcde')}.com/" for _ in range(300)] + [f"http://x.net/fr/{word('vwxyz')}" for _ in range(300)]
    fresh = [f"http://{word('abcde')}.org/" for _ in range(50)] + [f"http://x.org/fr/{word('vwxyz')}" for _ in range(50)]
    pages = spark.createDataFrame(list(enumerate(rows + fresh)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in urls.judged(pages).collect()}
    right = sum(got[600 + i] == ("allow" if i < 50 else "block") for i in range(100))
    assert right >= 97


def test_chances_after_a_context_sum_to_one():
    rng = random.Random(5)
    counts = {(rng.randrange(urls.SYMBOLS ** 3), bool(i % 2)): rng.randrange(1, 9) for i in range(500)}
    ratios = urls.log_ratios(counts)
    assert len(ratios) == urls.SYMBOLS ** 3 and all(np.isfinite(ratios))
    assert urls.log_ratios({(g, a): n for (g, _), n in counts.items() for a in (True, False)}) == [0.0] * len(ratios)


@pytest.fixture(scope="module")
def ranks_file():
    return bpe.read_ranks(jobs.RANK_FILE)


def test_tokens_equal_the_public_encoder(spark, odd_docs, ranks_file):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks_file.splitlines())}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    plain = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    signs = "aaaabcdeé ßñ\n\t  \x1c\x1f\x85\u00a0\u20281239'sllre漢字😀\u0301<|endoftext|>"
    texts = [*TEXTS, "a" * 5000, "abcab" * 3000, " " * 999, "漢" * 700,
             *("".join(rng.choice(signs) for _ in range(rng.randrange(200))) for _ in range(200))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = bpe.decoded(bpe.encoded(docs, ranks_file), ranks_file).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ids == plain.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.decoded).decode() == (texts[r.doc_id] or "")
    assert bpe.encoded(docs.limit(0), ranks_file).count() == 0


def test_new_words_are_encoded_in_bulk(ranks_file):
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices("aeinorstlé", k=9)) for _ in range(1000)) for _ in range(200)]
    codec, begin = bpe._codec(ranks_file), time.process_time()
    ids = [row for part in codec.encode(pa.array(texts)) for row in part.to_pylist()]
    assert time.process_time() - begin < 3  # merging one word after another takes more than twice as long
    assert codec.decode(pa.array(ids, pa.list_(pa.int32()))).to_pylist() == [t.encode() for t in texts]


def test_rank_queue_is_ordered():
    rng = random.Random(4)
    queue, waiting = bpe.RankQueue(50_000), []
    for _ in range(3000):
        if waiting and rng.random() < 0.4:
            waiting.sort()
            assert queue.pop() == waiting.pop(0)
        else:
            waiting.append((rng.choice([0, 63, 64, 4095, 4096, 49_999, rng.randrange(50_000)]), rng.randrange(99)))
            queue.push(*waiting[-1])
    assert [queue.pop() for _ in waiting] == sorted(waiting) and queue.pop() is None


def plain_segments(odds, low=0):
    """By definition: the best stretch, then the same left and right of it."""
    best = max(((sum(odds[i:j]), -j + i, -i) for i in range(len(odds)) for j in range(i + 1, len(odds) + 1)), default=(0, 0, 0))
    if best[0] <= 0:
        return []
    i, j = -best[2], -best[2] - best[1]
    return plain_segments(odds[:i], low) + [(low + i, low + j, best[0])] + plain_segments(odds[j:], low + j)


def test_segments_equal_the_recursive_definition():
    rng = random.Random(6)
    for _ in range(300):
        odds = [rng.choice([-3, -2, -1.25, -1, 1.5, 2, 2.75, 4]) + rng.random() / 64 for _ in range(rng.randrange(14))]
        got = toxicity.segments(np.array(odds))
        want = plain_segments(odds)
        assert [g[:2] for g in got] == [w[:2] for w in want]
        assert np.allclose([g[2] for g in got], [w[2] for w in want])


def test_toxicity_on_held_out_labels(spark):
    source = data_dir("sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{source}/labels.parquet").collect()}
    rows = [(r.score, labels[r.doc_id], r.predicted) for r in jobs.toxicity_scores(spark, source).collect()
            if r.held_out and labels.get(r.doc_id) is not None]
    toxic, clean = ([r for r in rows if r[1] == x] for x in (1, 0))
    above = np.mean([(t[0] > c[0]) + (t[0] == c[0]) / 2 for t in toxic for c in clean])
    caught, wrong = (np.mean([r[2] for r in x]) for x in (toxic, clean))
    assert above > 0.96 and caught > 0.9 and wrong < 0.02, (above, caught, wrong)


def test_toxicity_of_odd_rows(spark, odd_docs):
    labels = spark.createDataFrame([(3, 0), (4, 1), (5, None), (None, 1), (3, 0)], "doc_id long, toxic int")
    model = toxicity.learned(odd_docs, labels)
    rows = toxicity.scored(odd_docs, model).collect()
    assert len(rows) == len(TEXTS) + 2 and all(0 <= r.toxicity <= 1 for r in rows)
    assert toxicity.scored(odd_docs.limit(0), toxicity.learned(odd_docs.limit(0), labels.limit(0))).count() == 0


def test_rows_without_id_keep_their_own_credentials(spark):
    # Made-up texts, with a made-up password.
    rows = [(None, "so password = abcdefabcdefabcdef end"), (None, "a clean text that stays as it is, to its end"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.text or "" for r in secrets.redacted(docs).collect()) == ["", rows[1][1], "so <secret> end"]
