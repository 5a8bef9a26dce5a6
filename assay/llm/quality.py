"""Document quality by ordinal regression on graded ratings.

One linear score of the text is compared with ordered thresholds, one between each two grades
(the cumulative logit model). The score is the mean weight of the text's byte trigrams, hashed
into a fixed number of buckets, plus a weight for phrases that the text repeats.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.llm.texts import split_words, text_bytes, text_slices
from assay.sources import read_raw

BUCKETS = 2_048
FEATURES = BUCKETS + 1
PHRASE_WORDS = 4
# The many trigram features share the weight that the repeated phrases have alone.
EMPHASIS = np.append(np.full(BUCKETS, BUCKETS ** -0.5), 1.0)
# Rated documents that a model is fitted on at most, drawn by a hash of their id.
FIT_ROWS = 4_000
STEPS, RATE, SHRINK = 400, 0.05, 1e-4


def trigram_buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes that start at each place but the last two."""
    wide = data.astype(np.uint32)
    return ((wide[:-2] | wide[1:-1] << 8 | wide[2:] << 16) * np.uint32(2_654_435_761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def repeated_share(texts: pa.Array) -> np.ndarray:
    """Share of a text's phrases of ``PHRASE_WORDS`` words that occurred in it before."""
    codes, _, starts = split_words(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(starts))
    last = len(codes) - PHRASE_WORDS + 1
    if last < 1:
        return np.zeros(len(texts))
    phrase = np.zeros(last, np.uint64)
    for i in range(PHRASE_WORDS):
        phrase = phrase * np.uint64(0x9E3779B97F4A7C15) + codes[i:last + i].astype(np.uint64) + np.uint64(1)
    inside = text[:last] == text[PHRASE_WORDS - 1:]
    owner, phrase = text[:last][inside], phrase[inside]
    phrase = np.sort((phrase * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(24)) | owner.astype(np.uint64) << np.uint64(40))
    again = np.bincount((phrase[1:][phrase[1:] == phrase[:-1]] >> np.uint64(40)).astype(np.int64), minlength=len(texts))
    return again / np.maximum(np.bincount(owner, minlength=len(texts)), 1)


def text_features(texts: pa.Array) -> np.ndarray:
    """Share of each bucket among a text's trigrams, and of repeated phrases; zeros if it has none."""
    data, offsets = text_bytes(texts)
    out = np.zeros((len(texts), FEATURES), np.float32)
    for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
        if b - a > 2:
            out[i, :BUCKETS] = np.bincount(trigram_buckets(data[a:b]), minlength=BUCKETS) / (b - a - 2)
    out[:, BUCKETS] = repeated_share(texts)
    return out


@dataclass
class QualityModel:
    """Feature weights and ascending thresholds; grades are 0 to the number of thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        data, offsets = text_bytes(texts)
        if len(data) < 3:
            return np.zeros(len(texts))
        before = np.concatenate([[0.0], np.cumsum(self.weights[trigram_buckets(data)], dtype=np.float64)])
        ends = np.maximum(offsets[1:] - 2, offsets[:-1])
        starts = np.minimum(offsets[:-1], len(before) - 1)
        means = (before[np.minimum(ends, len(before) - 1)] - before[starts]) / np.maximum(ends - offsets[:-1], 1)
        return means + self.weights[BUCKETS] * repeated_share(texts)

    def tails(self, texts: pa.Array) -> np.ndarray:
        """Probability of at least grade 1, 2, ... (columns) for each text."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - self.scores(texts)[:, None], -50, 50)))


def fit_ordinal(features: np.ndarray, grades: np.ndarray, levels: int) -> QualityModel:
    """Maximum likelihood of ``grades`` (0 to ``levels`` - 1) by gradient steps (Adam).

    Without rows the thresholds stay where they start, which rates every text well.
    """
    scale = 1 / (features.std(axis=0) + 1e-4) if len(features) else np.ones(FEATURES, np.float32)
    center = features.mean(axis=0) if len(features) else np.zeros(FEATURES, np.float32)
    scale = (scale * EMPHASIS).astype(np.float32)
    x = (features - center) * scale
    # The first threshold, then the logarithms of the gaps between thresholds.
    values = np.concatenate([np.zeros(FEATURES), [-2.0], np.zeros(levels - 2)])
    mean, square = np.zeros_like(values), np.zeros_like(values)

    def thresholds() -> np.ndarray:
        return np.cumsum(np.concatenate([values[FEATURES:FEATURES + 1], np.exp(values[FEATURES + 1:])]))

    for step in range(1, STEPS + 1 if len(x) else 1):
        cuts = thresholds()
        below = 1 / (1 + np.exp(np.clip((x @ values[:FEATURES].astype(np.float32))[:, None] - cuts, -50, 50)))
        below = np.concatenate([np.zeros((len(x), 1)), below, np.ones((len(x), 1))], axis=1)
        rows = np.arange(len(x))
        low, high = below[rows, grades], below[rows, grades + 1]
        chance = np.maximum(high - low, 1e-9)
        gradient = np.zeros_like(values)
        gradient[:FEATURES] = x.T @ (1 - low - high).astype(np.float32) / len(x) + SHRINK * values[:FEATURES]
        by_cut = np.zeros(levels - 1)
        np.add.at(by_cut, np.minimum(grades, levels - 2), np.where(grades < levels - 1, -high * (1 - high) / chance, 0))
        np.add.at(by_cut, np.maximum(grades - 1, 0), np.where(grades > 0, low * (1 - low) / chance, 0))
        after = np.cumsum(by_cut[::-1])[::-1] / len(x)
        gradient[FEATURES] = after[0]
        gradient[FEATURES + 1:] = after[1:] * np.exp(values[FEATURES + 1:])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        values -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    weights = values[:FEATURES] * scale
    return QualityModel(weights.astype(np.float32), thresholds() + center @ weights)


def fit_quality(docs: DataFrame, ratings: DataFrame, levels: int = 3, rows: int = FIT_ROWS) -> QualityModel:
    """Fit on at most ``rows`` rated documents.

    ``ratings`` has ``doc_id`` and ``grade`` (0 to ``levels`` - 1); rows with a null are left
    out. Only features of the drawn documents leave the executors, a few kilobytes each.
    """
    drawn = (ratings.where("doc_id IS NOT NULL AND grade IS NOT NULL").select(F.col("doc_id").alias("rated_id"), F.col("grade").cast("int").alias("grade"))
             .orderBy(F.xxhash64("rated_id"), "rated_id", "grade").limit(rows))

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            features = text_features(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.array([x.tobytes() for x in features], pa.binary())], ["grade", "features"])

    rated = (docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(drawn), F.col("doc_id") == F.col("rated_id"))
             .select("grade", "text").mapInArrow(describe, "grade int, features binary").limit(2 * rows).toArrow())
    features = np.frombuffer(b"".join(rated.column("features").to_pylist()), np.float32).reshape(-1, FEATURES)
    return fit_ordinal(features, rated.column("grade").to_numpy().astype(np.int64), levels)


def grade_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``expected_grade`` and ``tails`` (chance of at least grade 1, 2, ...) of every row.

    A null or empty text gets what the thresholds alone say.
    """
    def grade(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            tails = model.tails(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(tails.sum(axis=1)), pa.array(list(tails), pa.list_(pa.float64()))],
                                             ["doc_id", "expected_grade", "tails"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        grade, "doc_id long, expected_grade double, tails array<double>")


def keep_graded(docs: DataFrame, model: QualityModel, grade: int = 1, chance: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns, that reach ``grade`` with at least ``chance``."""
    at = docs.columns.index("text")

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tails = [model.tails(p.column(0))[:, grade - 1] for p in text_slices([batch.select([at]).rename_columns(["text"])])]
            yield batch.filter(pa.array(np.concatenate(tails) >= chance)) if tails else batch

    return docs.mapInArrow(keep, docs.schema)


def quality_grade(quality: Column, toxic: Column) -> Column:
    """Ratings of 0 (poor text), 1 (sound text with abuse) and 2 (sound text)."""
    return F.when(quality == 0, 0).when(toxic == 1, 1).when(quality == 1, 2)


def fit_on_labels(spark: SparkSession, data_dir: str, docs: DataFrame) -> QualityModel:
    labels = read_raw(spark, data_dir, "labels")
    return fit_quality(docs, labels.select("doc_id", quality_grade(F.col("quality"), F.col("toxic")).alias("grade")))


def run_grade_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grades of all documents, and whether they are sound text more likely than not."""
    docs = read_raw(spark, data_dir, "documents")
    graded = grade_documents(docs, fit_on_labels(spark, data_dir, docs))
    return graded.select("doc_id", "expected_grade", F.col("tails")[0].alias("p_sound"), F.col("tails")[1].alias("p_clean"), (F.col("tails")[0] >= 0.5).alias("keep"))
