"""The corpus pipeline on a small table and on odd rows."""

from __future__ import annotations

import re

import corpus_pipeline
from ledgerlake.llm import jobs, toxicity
from tests.conftest import data_dir


def test_every_stage_takes_effect(spark, tmp_path):
    source = data_dir("sf0.01")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    before, columns = docs.count(), docs.columns
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, source)
        if name != "tokens":
            assert out.columns == columns and out.dtypes == docs.dtypes
        out.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        seen[name] = docs
    counts = {name: df.count() for name, df in seen.items()}
    assert 0.8 * before < counts["toxicity"] < before
    assert 0.5 * before < counts["near duplicates"] < counts["toxicity"]
    assert counts["credentials"] == counts["near duplicates"]
    assert counts["tokens"] == counts["source mix"] > 0
    texts = [r.text or "" for r in seen["credentials"].select("text").collect()]
    assert not any(re.search("AKIA[A-Z0-9]{14}|[0-9a-f]{16}", t) for t in texts)
    assert any("<secret>" in t for t in texts)


def test_odd_rows_pass_every_stage(spark, tmp_path):
    # Made-up texts, with a made-up password.
    rows = [(1, "a b", "en", "s", 3), (1, "a b", "en", "s", 3), (None, "c", None, None, None), (2, None, "en", "s", None),
            (3, "", None, "t", 0), (4, "é password = abcdefabcdefabcdef end", "en", "t", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.selectExpr("*", "1 AS node", "2 AS copies", "3 AS strong", "4 AS toxicity", "5 AS id", "6 AS toxic", "7 AS key")
    spark.createDataFrame([(1, 0, 0), (2, None, None), (4, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    for at, (name, stage) in enumerate(corpus_pipeline.STAGES):
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
        out = stage(spark, docs, str(tmp_path))
        out.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        if name == "near duplicates":
            assert sorted(r.doc_id or 0 for r in docs.collect()) == [0, 1, 2, 3, 4]
        if name == "credentials":
            assert {r.text for r in docs.collect()} == {"a b", "c", None, "", "é <secret> end"}


def test_no_document_that_counts_as_toxic_stays(spark):
    source = data_dir("sf0.1")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    model = toxicity.learned(docs, spark.read.parquet(f"{source}/labels.parquet"))
    scores = {r.doc_id: r.toxicity for r in toxicity.scored(docs, model).select("doc_id", "toxicity").collect()}
    stayed = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, source).select("doc_id").collect()}
    assert stayed == {i for i, score in scores.items() if score < jobs.TOXIC_FROM}
