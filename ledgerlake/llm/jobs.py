"""Jobs over whole tables of a folder: each takes (spark, source_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    archive, bpe, importance, inner_products, mixing, near_text, near_vectors, nearest, secrets, slots, toxicity,
    urls, vector_codes)
from ledgerlake.session import new_run_dir
from ledgerlake.sources.raw import read_raw

#: Texts that score this much or more count as toxic.
TOXIC_FROM = 0.3
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def linked_credentials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document: counts and a digest of those that stand alone, and all spans."""
    found = secrets.credentials(read_raw(spark, source_dir, "documents"))

    def number_of(kind: str) -> Column:
        return F.size(F.filter("strong", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("long")

    return found.select("doc_id", *(number_of(k).alias(f"n_{k}") for k in secrets.STRONG),
                        F.sha2(secrets.written("strong"), 256).alias("base_sha256"),
                        secrets.written(F.concat("strong", "linked")).alias("spans"))


def judged_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page's URL, by rule or by its likeness to accepted and rejected ones."""
    return urls.judged(read_raw(spark, source_dir, "pages")).select(
        "page_id", "host", "path", "rule", "verdict", "score")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words a mix of the sources by weights 1, 2, 3 takes from every document."""
    return mixing.mixed(read_raw(spark, source_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place all documents in 40 shards of near equal bytes."""
    placed = slots.sharded(read_raw(spark, source_dir, "documents"), 40, new_run_dir(spark, "slot-map"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                         "virtual_slot")


def _fold(key: Column) -> Column:
    return F.pmod(F.crc32(key.cast("string")), F.lit(4))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for toxicity; a quarter of the labels is held out."""
    docs = read_raw(spark, source_dir, "documents")
    labels = read_raw(spark, source_dir, "labels").filter(_fold(F.col("doc_id")) != 2)
    return toxicity.scored(docs, toxicity.learned(docs, labels)).select(
        "doc_id", (_fold(F.col("doc_id")) == 2).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"), "passages")


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document, decode the ids, and return digests of both."""
    ranks = bpe.read_ranks(RANK_FILE)
    tokens = bpe.decoded(bpe.encoded(read_raw(spark, source_dir, "documents"), ranks), ranks)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_text.near_duplicates(read_raw(spark, source_dir, "documents"))


def web_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page, then find and read each capture through the index."""
    pages, folder = read_raw(spark, source_dir, "pages"), new_run_dir(spark, "archive")
    index = archive.write_index(archive.write_archives(pages, folder, "2025-01-01T00:00:00Z"), folder)
    records = archive.read_records(archive.located(pages, index))
    return records.select(F.col("page").alias("page_id"), F.col("bytes").alias("payload_bytes"),
                          F.coalesce(F.sha1("payload"), "digest").alias("payload_digest"),
                          F.col("type").alias("record_type"), "refers_to")


def top_inner_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 largest inner products with all other vectors, in whole steps of 1/256, for every 50th id."""
    # Numbers from 2 ** 53 on are whole, and may exceed what FLOOR returns.
    steps = F.transform(F.transform("embedding", lambda x: x.cast("double") * 256),
                        lambda x: F.when(F.abs(x) < 2.0 ** 53, F.floor(x).cast("double")).otherwise(x))
    whole = read_raw(spark, source_dir, "embeddings").filter(inner_products.usable(F.col("embedding"))).select(
        "vec_id", steps.alias("embedding"))
    return inner_products.top_products(whole, F.col("vec_id") % 50 == 0)


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The links and the group of near-duplicates of every embedding."""
    return near_vectors.near_duplicates(read_raw(spark, source_dir, "embeddings"))


def vector_code_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding as a code of 4 bytes, with what the code loses, alone and over its label."""
    codes, books = vector_codes.coded(read_raw(spark, source_dir, "embeddings"))
    return vector_codes.with_group_error(codes).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error",
        F.col("group_error").alias("label_error"), F.lit(vector_codes.digest(books)).alias("codebooks_sha256"))


def benchmark_like_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Draw a tenth of the documents, preferring words that are commoner in the benchmark texts."""
    return importance.resampled(read_raw(spark, source_dir, "documents"), read_raw(spark, source_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 embeddings found nearest by cosine to every 50th id."""
    return nearest.nearest(read_raw(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)
