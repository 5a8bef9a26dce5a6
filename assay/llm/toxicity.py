"""Toxicity of whole documents, learned from labels.

A recurrent network (``assay.llm.gru``) reads overlapping windows of words. A document is as
toxic as its worst window, so a few abusive words in a long text count in full.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.llm.gru import Network, window_words, windows_of
from assay.llm.texts import normal_words, text_slices
from assay.sources import read_raw

# Labelled documents per class that a model is trained on at most, drawn by a hash of their id.
FIT_ROWS = 1_500
FIT_TEXT_BYTES = 200_000
BATCH_TEXTS, STEPS, RATE = 48, 300, 0.01
# Windows of one document in one training step at most; each step draws others.
FIT_WINDOWS = 128
# A word needs a vector of its own in this many training documents; rarer ones are read by characters.
COMMON = 3
# Share of toxic documents that the final scores are set for.
TOXIC_SHARE = 0.1
# Log odds of a text without words.
NO_WORDS = -10.0
WINDOWS_AT_ONCE = 8_192


@dataclass
class ToxicityModel:
    """The network and the line that turns a document's highest score into log odds."""

    network: Network
    slope: float = 1.0
    shift: float = 0.0

    def highest(self, texts: pa.Array) -> np.ndarray:
        """The highest window score of each text; ``NO_WORDS`` for a text without words."""
        codes, words, starts = normal_words(texts)
        x, _ = self.network.inputs(words) if len(words) else (np.zeros((0, 16), np.float32), None)
        first, text = windows_of(starts)
        out = np.full(len(texts), -np.inf)
        for i in range(0, len(first), WINDOWS_AT_ONCE):
            part = slice(i, i + WINDOWS_AT_ONCE)
            scores, _ = self.network.forward(x, window_words(codes, first[part], starts[1:][text[part]]))
            np.maximum.at(out, text[part], scores)
        return np.where(np.diff(starts) > 0, out, NO_WORDS)

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.highest(texts) + self.shift, -50, 50)))


def train(texts: pa.Array, toxic: np.ndarray, seed: int = 3) -> ToxicityModel:
    """Fit on whole texts with 0/1 labels; deterministic.

    A document is toxic if any window is: the chance of that, from the windows' own chances, is
    what the labels teach. A fifth of the documents only sets the scale of the final score.
    Without both classes the score is low for every text.
    """
    codes, words, starts = normal_words(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(starts))
    seen = np.unique(np.stack([codes, text]), axis=1)[0] if len(codes) else codes
    network = Network.fresh(words.filter(pa.array(np.bincount(seen, minlength=len(words)) >= COMMON)).unique())
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(network, 0.0, -3.0)
    draws = np.random.default_rng(seed)
    held = np.zeros(len(toxic), bool)
    for label in (0, 1):
        own = draws.permutation(np.flatnonzero(toxic == label))
        held[own[:len(own) // 5]] = True
    first, owner = windows_of(starts)
    bounds = np.searchsorted(owner, np.arange(len(toxic) + 1))
    _, (rows, grams, gram_owner) = network.inputs(words)
    gram_bounds = np.searchsorted(gram_owner, np.arange(len(words) + 1))
    classes = [np.flatnonzero((toxic == label) & ~held) for label in (0, 1)]
    mean = {k: np.zeros_like(v) for k, v in network.values.items()}
    square = {k: np.zeros_like(v) for k, v in network.values.items()}
    for step in range(1, STEPS + 1):
        chosen = np.concatenate([draws.choice(own, BATCH_TEXTS // 2) for own in classes])
        windows, of = [], []
        for i, d in enumerate(chosen.tolist()):
            own = np.arange(bounds[d], bounds[d + 1])
            windows.append(own if len(own) <= FIT_WINDOWS else draws.choice(own, FIT_WINDOWS, replace=False))
            of.append(np.full(len(windows[-1]), i))
        windows, of = np.concatenate(windows), np.concatenate(of)
        used, inside = np.unique(window_words(codes, first[windows], starts[1:][owner[windows]]), return_inverse=True)
        inside = inside.reshape(len(windows), -1) - int(used[0] < 0)
        used = used[used >= 0]
        counts = gram_bounds[used + 1] - gram_bounds[used]
        at = np.repeat(gram_bounds[used] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        source = rows[used], grams[at], np.repeat(np.arange(len(used)), counts)
        x = network.combine(*source)
        scores, kept = network.forward(x, inside, keep=True)
        chance = 1 / (1 + np.exp(-scores.astype(np.float64)))
        none = np.exp(-np.bincount(of, weights=np.logaddexp(0, scores), minlength=len(chosen)))
        error = np.where(toxic[chosen][of] == 1, -chance * (none / np.maximum(1 - none, 1e-9))[of], chance) / len(chosen)
        gradients = network.backward(x, source, inside, kept, error.astype(np.float32))
        rate = RATE * min(1, 2 * (1 - step / (STEPS + 1)))
        for name, gradient in gradients.items():
            mean[name] += 0.1 * (gradient - mean[name])
            square[name] += 0.01 * (gradient ** 2 - square[name])
            network.values[name] -= (rate * (mean[name] / (1 - 0.9 ** step)) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    model = ToxicityModel(network)
    model.slope, model.shift = fit_line(model.highest(texts.filter(pa.array(held))), toxic[held])
    return model


def fit_line(scores: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve of ``toxic`` over ``scores``, as if ``TOXIC_SHARE`` of
    the documents were toxic, with a light pull towards the scores as they are."""
    slope, shift = 1.0, 0.0
    weight = np.where(toxic == 1, TOXIC_SHARE / max(1, toxic.sum()), (1 - TOXIC_SHARE) / max(1, (1 - toxic).sum()))
    for _ in range(2_000):
        error = weight * (1 / (1 + np.exp(-np.clip(slope * scores + shift, -50, 50))) - toxic)
        slope -= 0.1 * ((error * scores).sum() + 0.01 * (slope - 1))
        shift -= 0.1 * (error.sum() + 0.002 * shift)
    return max(slope, 0.05), shift


def held_out(doc_id: Column) -> Column:
    """Documents whose labels no model may see: a fifth of them by the checksum of their id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> ToxicityModel:
    """Train on at most ``rows`` documents of each class of ``labels`` (``doc_id``, ``toxic``).

    Texts over ``FIT_TEXT_BYTES`` are not learned from, so the sample fits in one task.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic"))
    mixed = F.xxhash64("labelled")
    drawn = known.where("toxic = 0").orderBy(mixed, "labelled").limit(rows).unionAll(known.where("toxic = 1").orderBy(mixed, "labelled").limit(rows))

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), pa.schema([("toxic", pa.int32()), ("text", pa.string())])).sort_by([("toxic", "ascending"), ("text", "ascending")])
        texts = table.column("text").combine_chunks()
        model = train(texts if isinstance(texts, pa.Array) else texts.chunk(0), table.column("toxic").to_numpy())
        yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(model)], pa.binary())})

    sample = (docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(drawn), F.col("doc_id") == F.col("labelled"))
              .where(F.coalesce(F.octet_length("text"), F.lit(0)) <= FIT_TEXT_BYTES).select("toxic", "text").repartition(1))
    row = sample.mapInArrow(fit, "model binary").first()
    return train(pa.array([], pa.string()), np.zeros(0, np.int64)) if row is None else pickle.loads(row["model"])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs`` (``doc_id``, ``text``); a null
    text is scored like an empty one."""
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=8 << 20):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(batch.column("text")))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(score, "doc_id long, score double")


def run_score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels of those that are not held out."""
    docs, labels = read_raw(spark, data_dir, "documents"), read_raw(spark, data_dir, "labels")
    model = fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
