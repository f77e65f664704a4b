"""Choose documents that resemble a target collection, by importance resampling.

Texts become counts of word runs in a fixed number of buckets.  A bucket's gain
says how much commoner it is in the target than in the documents; the gains of a
document's runs add up to its weight.  Random Gumbel noise from the id turns the
highest scores into a sample that follows the weights.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import PreTokenizedString, Regex
from tokenizers.pre_tokenizers import Split

from ledgerlake.llm.mixing import ranked
from ledgerlake.llm.tables import stored

#: What divides words: all ASCII characters but digits and letters.  Texts are lower-cased before.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Bytes of a text that are split at once, and distinct word runs whose buckets a task remembers.
PIECE_BYTES, REMEMBERED = 1 << 20, 200_000

_separators = re.compile(SEPARATORS.encode())
_splitter = Split(Regex(SEPARATORS), "removed")


@dataclass(frozen=True)
class Features:
    """Runs of ``shortest`` to ``longest`` words, hashed into ``buckets``."""

    shortest: int = 1
    longest: int = 1
    buckets: int = 10_000


def _pieces(text: bytes, overlap: int) -> Iterator[tuple[bytes, list[tuple[int, int]], int]]:
    """Parts of a text, the bounds of their words, and how many words the part before had already.

    Parts end between words and begin with the last ``overlap`` words of the one before.
    """
    begin = end = known = 0
    while end < len(text):
        cut = _separators.search(text, end + PIECE_BYTES)
        end = cut.start() if cut else len(text)
        split = PreTokenizedString(text[begin:end].decode())
        _splitter.pre_tokenize(split)
        bounds = [place for _, place, _ in split.get_splits("original", "byte")]
        yield text[begin:end], bounds, known
        known = min(overlap, len(bounds))
        begin = begin + bounds[-known][0] if known else end


def buckets_of(text: bytes, features: Features, seen: dict[bytes, int]) -> list[int]:
    """The bucket of every word run of a text, repeats included; ``seen`` remembers the buckets of runs."""
    found = []
    for piece, bounds, known in _pieces(text.lower(), features.longest - 1):
        for n in range(features.shortest, features.longest + 1):
            first = max(0, known - n + 1)  # earlier runs were found in the part before
            for (begin, _), (_, end) in zip(bounds[first:], bounds[first + n - 1:]):
                run = piece[begin:end]
                bucket = seen.get(run)
                if bucket is None:
                    words = _separators.sub(b" ", run) if n > 1 else run
                    bucket = seen[run] = zlib.crc32(words) % features.buckets
                found.append(bucket)
        if len(seen) > REMEMBERED:
            seen.clear()
    return found


def _bucketed(docs: DataFrame, features: Features, id_col: str, text_col: str) -> DataFrame:
    """(id, words, buckets) of every row."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, int] = {}
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                found = [np.array(buckets_of(text.as_py() or b"", features, seen), np.int32)
                         for text in rows.column("text")]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([rows.column("id"), lists], ["id", "buckets"])

    kind = docs.schema[id_col].dataType.simpleString()
    return stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
                  .mapInArrow(split, f"id {kind}, buckets array<int>"), "word-buckets")


def _histogram(bucketed: DataFrame, size: int) -> np.ndarray:
    """How many runs each bucket holds, over all rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("buckets").flatten().to_numpy(), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], ["bucket", "n"])

    counts = bucketed.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    held = np.zeros(size, np.int64)
    for bucket, n in counts.collect():  # one row per bucket at most
        held[bucket] = n
    return held


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log-ratio of each bucket's smoothed shares in target and source, rounded down."""
    all_s, all_t, n = int(source.sum()), int(target.sum()), len(source)
    return np.array([floor(1000 * log((t + 1.0) * (all_s + n) / ((s + 1.0) * (all_t + n))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _weighed(bucketed: DataFrame, gain: np.ndarray) -> DataFrame:
    """(id, n_features, weight): the number of runs and the sum of their gains."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("buckets")
            sums = np.concatenate([[0], np.cumsum(gain[column.flatten().to_numpy()])])
            ends = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(ends), pa.int64()), pa.array(np.diff(sums[ends]), pa.int64())],
                ["id", "n_features", "weight"])

    return bucketed.mapInArrow(
        weigh, f"id {bucketed.schema['id'].dataType.simpleString()}, n_features long, weight long")


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, from a hash of ``seed`` and the key."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("long") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def resampled(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
              features: Features = Features(), seed: int = 2024, id_col: str = "doc_id",
              text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """Each row's id, n_features, weight, score and rank; ``rank`` (from 1) is NULL for rows not drawn.

    Of the rows with ``least_words`` words or more, ``percent`` in 100 are drawn, rounded
    down: those with the highest scores, ties to the smaller id.  A NULL or empty
    text has no words and weight 0.  A NULL id has no noise and no score, and is
    never drawn.  Repeated rows count and are drawn each.
    """
    bucketed = _bucketed(docs, features, id_col, text_col)
    wanted = _bucketed(target.select(F.lit(0).alias("id"), F.col(target_text_col).alias("text")), features, "id", "text")
    gain = gains(_histogram(bucketed, features.buckets), _histogram(wanted, features.buckets))
    # A text of w words has the sum of w - n + 1 runs over all lengths n.
    least = sum(max(0, least_words - n + 1) for n in range(features.shortest, features.longest + 1))
    rows = _weighed(bucketed, gain).withColumn("score", F.col("weight") + noise(F.col("id"), seed))
    open_ = (F.col("n_features") >= max(least, 1)) & F.col("id").isNotNull()
    rows = ranked(rows.withColumn("open", open_).withColumn(
        "place", F.struct((~F.col("open")).alias("a"), (-F.col("score")).alias("b"), F.col("id").alias("c"))), "place")
    drawn = rows.filter("open").count() * percent // 100
    return rows.select(F.col("id").alias(id_col), "n_features", "weight", "score",
                       F.when(F.col("open") & (F.col("rank") < drawn), F.col("rank") + 1).alias("rank"))
