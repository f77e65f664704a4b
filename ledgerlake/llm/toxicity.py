"""Find toxic passages by the log-odds of their words, and judge texts by them.

A word's log-odds start from those of its first letters, as a Dirichlet prior,
so unseen forms of a known word count too.  One scan over a text finds every
stretch of words whose sum cannot be improved.  How high such sums get by chance
in clean text of the same length turns them into evidence, and evidence into a
score from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, log, log1p

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import stored
from ledgerlake.llm.words import Words, word_slices

#: Labelled texts that teach the model, at most; the sample is drawn by a hash of the id.
TRAINING_ROWS = 40_000
#: Words and their beginnings of so many bytes share a table of fixed size.
BEGINNINGS = (5, 6, 7, None)
TABLE_BITS = 20
#: Texts that a prior weighs.
PRIOR = 20.0
#: Log-odds that every word costs, so that ordinary text sums up below zero.
TOLL = 1.0


@dataclass(frozen=True)
class Model:
    """Toxic and clean texts by table slot and the share of toxic ones; how often passages start by
    chance and how fast they get rarer with their sum; the line from evidence to score."""

    tables: np.ndarray
    base: float
    rate: float
    decay: float
    slope: float
    shift: float


def _slots(words: Words) -> list[np.ndarray]:
    """Table slots of each word's beginnings, shortest first."""
    return [((words.hashes(n) + np.uint64(i)) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
            for i, n in enumerate(BEGINNINGS)]


def word_odds(words: Words, tables: np.ndarray, base: float) -> np.ndarray:
    """Log-odds of each word being from a toxic text, against any word."""
    share = np.full(len(words.starts), base)
    length, shorter = words.ends - words.starts, 0
    for beginning, slots in zip(BEGINNINGS, _slots(words)):
        toxic, clean = tables[:, slots].astype(np.float64)
        share = np.where(length > shorter, (toxic + PRIOR * share) / (toxic + clean + PRIOR), share)
        shorter = beginning
    return np.log(share / (1 - share)) - log(base / (1 - base)) - TOLL


def segments(odds: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring stretches (begin, end, sum): none can gain by growing or shrinking.

    Linear in the number of words; runs of one sign are summed first.
    """
    if not len(odds) or odds.max() <= 0:
        return []
    cuts = np.flatnonzero(np.diff(odds > 0, prepend=~(odds[0] > 0)))
    sums, ends = np.add.reduceat(odds, cuts), np.append(cuts[1:], len(odds))
    total, found = 0.0, []  # found: begin, end, sum before it, sum after it
    for begin, end, value in zip(cuts.tolist(), ends.tolist(), sums.tolist()):
        before, total = total, total + value
        if value <= 0:
            continue
        found.append((begin, end, before, total))
        while len(found) > 1:
            i = len(found) - 2
            while i >= 0 and found[i][2] >= found[-1][2]:
                i -= 1
            if i < 0 or found[i][3] >= found[-1][3]:
                break
            found[i:] = [(found[i][0], found[-1][1], found[i][2], found[-1][3])]
    return [(begin, end, high - low) for begin, end, low, high in found]


def heights(found: list[tuple[int, int, float]], n_words: int, rate: float, decay: float) -> list[float]:
    """How far each passage stands out of the highest that chance gives in a text of this length."""
    chance = log(rate * n_words + 1)
    return [decay * x[2] - chance for x in found]


def evidence(found: list[tuple[int, int, float]], n_words: int, rate: float, decay: float) -> float:
    """All that stands out, on a scale where the first passage counts most."""
    return log1p(sum(h for h in heights(found, n_words, rate, decay) if h > 0))


def _by_text(texts: pa.Array, tables: np.ndarray, base: float) -> Iterator[np.ndarray]:
    for _, words in word_slices(texts):
        odds = word_odds(words, tables, base)
        for begin, end in zip(words.first[:-1], words.first[1:]):
            yield odds[begin:end]


def _counts(taught: DataFrame) -> pd.DataFrame:
    """Toxic and clean texts by the table slots of their words: bounded by the table's size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 1 << TABLE_BITS), np.int64)
        for batch in batches:
            toxic = np.asarray(batch.column("toxic").to_numpy(zero_copy_only=False), bool)
            for at, words in word_slices(batch.column("text")):
                text = np.repeat(np.arange(at, at + len(words.first) - 1), np.diff(words.first))
                for slots in _slots(words):
                    pairs = np.unique(text << TABLE_BITS | slots)
                    label, slots = toxic[pairs >> TABLE_BITS], pairs & ((1 << TABLE_BITS) - 1)
                    np.add.at(seen[0], slots[label], 1)
                    np.add.at(seen[1], slots[~label], 1)
        used = np.flatnonzero(seen.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[0, used]), pa.array(seen[1, used])],
                                         ["slot", "toxic", "clean"])

    return (taught.select("text", "toxic").mapInArrow(count, "slot long, toxic long, clean long")
            .groupBy("slot").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).toArrow().to_pandas())


def _line(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through evidence and labels."""
    x = np.column_stack([values, np.ones(len(values))])
    at = np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        weight = chance * (1 - chance)
        step = np.linalg.solve(x.T @ (x * weight[:, None]) + 1e-3 * np.eye(2),
                               x.T @ (labels - chance) - 1e-3 * at)
        at = at + np.clip(step, -2, 2)
        if abs(step).max() < 1e-6:
            break
    return max(float(at[0]), 1e-3), float(at[1])


def _decay(odds: np.ndarray, n: np.ndarray) -> float:
    """How fast high sums get rarer in clean text: the mean of exp(decay * odds) over its n words is 1."""
    low, high = 0.0, 20.0
    if odds.max(initial=-1.0) <= 0:
        return 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if n @ np.exp(np.minimum(middle * odds, 500)) < n.sum() else (low, middle)
    return max(low, 1e-3)


def learned(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, id_col: str = "doc_id",
            text_col: str = "text", label_col: str = "toxic") -> Model:
    """Learn from the labelled documents, at most ``training_rows`` of them.

    Three quarters of them give the word counts; the evidence and labels of the
    others set how scores follow from it.  NULL labels teach nothing.
    """
    known = (labels.select(F.col(id_col).alias("key"), (F.col(label_col) == 1).alias("toxic")).dropna()
             .dropDuplicates(["key"]).orderBy(F.xxhash64("key"), "key").limit(training_rows))
    taught = stored(docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).join(F.broadcast(known), "key")
                    .withColumn("apart", F.pmod(F.xxhash64("key", F.lit(1)), F.lit(4)) == 0), "labelled-texts")
    seen = _counts(taught.filter(~F.col("apart")))
    tables = np.zeros((2, 1 << TABLE_BITS), np.float32)
    tables[:, seen["slot"].to_numpy(np.int64)] = seen[["toxic", "clean"]].to_numpy(np.float32).T
    toxic, clean = tables.sum(1) / len(BEGINNINGS)
    base = float((toxic + 1) / (toxic + clean + 2))
    shared = docs.sparkSession.sparkContext.broadcast(tables)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Clean words by log-odds, to a twentieth; and under no step, the passages found among them."""
        for batch in batches:
            each = list(_by_text(batch.column("text"), shared.value, base))
            steps, n = np.unique(np.round(np.concatenate([np.zeros(0), *each]) * 20).astype(np.int32),
                                 return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([*steps.tolist(), None], pa.int32()),
                                              pa.array([*n.tolist(), sum(len(segments(x)) for x in each)], pa.int64())],
                                             ["step", "n"])

    apart = taught.filter("apart")
    steps = (apart.filter(~F.col("toxic")).select("text").mapInArrow(sample, "step int, n long")
             .groupBy("step").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    passages = steps["step"].isna()
    odds, n = (steps.loc[~passages, c].to_numpy(float) for c in ("step", "n"))
    rate = (steps.loc[passages, "n"].sum() + 1) / (n.sum() + 1000)
    decay = _decay(odds / 20, n)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([evidence(segments(x), len(x), rate, decay)
                           for x in _by_text(batch.column("text"), shared.value, base)], pa.float64()),
                 batch.column("toxic")], ["evidence", "toxic"])

    held = apart.select("text", "toxic").mapInArrow(weigh, "evidence double, toxic boolean").toArrow().to_pandas()
    slope, shift = _line(held["evidence"].to_numpy(float), held["toxic"].to_numpy(float)) if len(held) else (1.0, 0.0)
    return Model(tables, base, float(rate), decay, slope, shift)


def _judged(texts: pa.Array, m: Model) -> Iterator[tuple[float, list[dict]]]:
    """The score and the passages that stand out of chance, text by text."""
    for odds in _by_text(texts, m.tables, m.base):
        found = segments(odds)
        weight = m.slope * evidence(found, len(odds), m.rate, m.decay) + m.shift
        yield 1 / (1 + exp(-min(max(weight, -30.0), 30.0))), [
            {"begin": b, "end": e, "sum": s}
            for (b, e, s), height in zip(found, heights(found, len(odds), m.rate, m.decay)) if height > 0]


def scored(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``toxicity`` (0 to 1) and toxic ``passages`` of each row.

    Passages are (begin, end, sum) in words, those that stand out of chance.
    NULL and empty texts have none, and the score of a text without evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    passage = pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("sum", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_judged(batch.column(1), shared.value))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in found], pa.float64()),
                 pa.array([x[1] for x in found], pa.list_(passage))], [id_col, "toxicity", "passages"])

    return docs.select(id_col, text_col).mapInArrow(
        score, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, toxicity double, "
               "passages array<struct<begin:int,end:int,sum:double>>")


def without_toxic(docs: DataFrame, model: Model, limit: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, as they are, that score less than ``limit``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    column = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([x[0] < limit for x in _judged(batch.column(column), shared.value)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
