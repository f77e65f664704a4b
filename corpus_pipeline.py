"""Prepare the ``documents`` table as training data, stage by stage.

Toxic documents go, one document of each group of near-duplicates stays,
credentials are blanked, sources are mixed by weight, and the texts are encoded.
Every stage takes (spark, docs, source_dir) and works on all that the stage
before it kept; all but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import bpe, mixing, near_text, secrets, toxicity
from ledgerlake.llm.jobs import RANK_FILE, TOXIC_FROM
from ledgerlake.llm.tables import stored
from ledgerlake.sources.raw import read_raw


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without toxic passages, judged by what the labelled ones teach."""
    model = toxicity.learned(docs, read_raw(spark, source_dir, "labels"))
    return toxicity.without_toxic(docs, model, TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    return near_text.one_of_each(docs)


def blank_credentials(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with credentials replaced; ``n_chars`` follows the text."""
    clean = secrets.redacted(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixing.emitted(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The id and the token ids of each document."""
    return bpe.encoded(docs, bpe.read_ranks(RANK_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("credentials", blank_credentials),
    ("source mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what each returns is stored for the next."""
    docs = read_raw(spark, source_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, source_dir)
