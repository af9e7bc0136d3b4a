"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

Training uses a bounded sample of labelled texts (``max_labelled``). Spark
counts in how many toxic and other texts each n-gram occurs; the ratio of the
two smoothed shares is the n-gram's scale, and the ``max_features`` n-grams
that tell the classes apart best become features. Logistic regression on the
scaled presence features gives the weights. Every document is then scored
whole, in Arrow batches, with the fitted model of bounded size.

Defined results: null text counts as empty and scores the model's base rate;
without labels of both classes every score is the share of toxic labels (0.5
without labels). Repeated label rows for a document count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.columns import stored

ORDERS = (4, 5, 6)
MAX_LABELLED = 16384
MAX_FEATURES = 4096
MIN_TEXTS = 5
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 20


def ngram_codes(text: str | None) -> np.ndarray:
    """Hashes of all character n-grams of the lower-cased text, words set off by single spaces."""
    spaced = " " + " ".join((text or "").lower().split()) + " "
    chars = np.frombuffer(spaced.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    codes, running = [], np.zeros(len(chars), np.uint64)
    for n in range(1, max(ORDERS) + 1):
        if len(chars) < n:
            break
        running = running[:len(chars) - n + 1] * _MULTIPLIER + chars[n - 1:]
        if n in ORDERS:
            codes.append(running ^ np.uint64(n))
    return np.concatenate(codes) if codes else np.zeros(0, np.uint64)


def _slots(codes: np.ndarray) -> np.ndarray:
    return (codes * _MULTIPLIER) >> np.uint64(64 - _FILTER_BITS)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted n-gram codes with their weights, and the intercept."""

    codes: np.ndarray
    weights: np.ndarray
    intercept: float

    def present(self, text: str | None, slots: np.ndarray) -> np.ndarray:
        """Indexes of the features that occur in the text; ``slots`` rules most n-grams out."""
        if not len(self.codes):
            return np.zeros(0, np.int64)
        codes = ngram_codes(text)
        codes = codes[slots[_slots(codes)]]
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.unique(at[self.codes[at] == codes])

    def slots(self) -> np.ndarray:
        table = np.zeros(1 << _FILTER_BITS, bool)
        table[_slots(self.codes)] = True
        return table

    def score(self, text: str | None, slots: np.ndarray) -> float:
        margin = self.intercept + float(self.weights[self.present(text, slots)].sum())
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def _text_counts(sample: DataFrame) -> DataFrame:
    """Per n-gram code, the number of toxic and of other texts that contain it."""
    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            own = [np.unique(ngram_codes(t.as_py())) for t in batch.column(0)]
            codes, at = np.unique(np.concatenate(own), return_inverse=True)
            labels = np.repeat(toxic, [len(x) for x in own])
            yield pa.RecordBatch.from_arrays(
                [pa.array(codes.view(np.int64)),
                 pa.array(np.bincount(at, labels, len(codes)).astype(np.int64)),
                 pa.array(np.bincount(at, ~labels, len(codes)).astype(np.int64))],
                ["code", "toxic", "other"])

    counted = sample.select("text", "toxic").mapInArrow(per_task, "code long, toxic long, other long")
    return counted.groupBy("code").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def _logistic_weights(rows: list[np.ndarray], toxic: np.ndarray, scale: np.ndarray,
                      penalty: float = 1e-3, steps: int = 300) -> tuple[np.ndarray, float]:
    """L2-regularised logistic regression on scaled presence features, by accelerated descent."""
    feature = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    value = scale[feature]
    weights, base = np.zeros(len(scale)), float(np.log(toxic.mean() / (1 - toxic.mean())))
    look, look_base, momentum = weights, base, 1.0
    norms = np.bincount(row, value ** 2, len(rows)) + 1
    rate = 4 / max(np.mean(norms) * 4, 1.0)
    for _ in range(steps):
        margin = look_base + np.bincount(row, value * look[feature], len(rows))
        error = 1 / (1 + np.exp(-np.clip(margin, -500, 500))) - toxic
        gradient = np.bincount(feature, value * error[row], len(scale)) / len(rows) + penalty * look
        new, new_base = look - rate * gradient, look_base - rate * error.mean()
        following = (1 + (1 + 4 * momentum ** 2) ** 0.5) / 2
        push = (momentum - 1) / following
        look, look_base = new + push * (new - weights), new_base + push * (new_base - base)
        weights, base, momentum = new, new_base, following
    return weights, base


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED,
        max_features: int = MAX_FEATURES) -> ToxicityModel:
    """A model of ``labels.toxic`` fitted on at most ``max_labelled`` labelled texts, chosen by hash."""
    chosen = (labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                    .select("text", "toxic"), "toxicity_sample")
    classes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_toxic, n_other = classes.get(1, 0), classes.get(0, 0)
    if not n_toxic or not n_other:
        share = min(max((n_toxic + 0.5) / (n_toxic + n_other + 1), 1e-6), 1 - 1e-6)
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(share / (1 - share))))
    ratio = F.log((F.col("toxic") + 1) / (n_toxic + 2)) - F.log((F.col("other") + 1) / (n_other + 2))
    share = (F.col("toxic") - F.col("other") * (n_toxic / n_other)) ** 2 / (F.col("toxic") + F.col("other"))
    features = (_text_counts(sample).filter(F.col("toxic") + F.col("other") >= MIN_TEXTS)
                .select("code", ratio.alias("ratio"), share.alias("share"))
                .orderBy(F.desc("share"), "code").limit(max_features).toPandas())
    codes = features["code"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(codes)
    unscaled = ToxicityModel(codes[order], np.zeros(len(codes)), 0.0)
    scale = features["ratio"].to_numpy(float)[order]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = unscaled.slots()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([unscaled.present(t.as_py(), slots) for t in batch.column(0)],
                          pa.list_(pa.int64())), batch.column(1)], ["features", "toxic"])

    rows = sample.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(
        found, "features array<long>, toxic int").collect()
    weights, intercept = _logistic_weights([np.array(r[0], np.int64) for r in rows],
                                           np.array([r[1] for r in rows], float), scale)
    return ToxicityModel(unscaled.codes, weights * scale, intercept)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is likelier toxic) of every whole text."""
    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = model.slots()
        for batch in batches:
            scores = [model.score(t.as_py(), slots) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())],
                                             ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(per_batch, "doc_id long, score double")


def held_out(folds: int = 5) -> Column:
    """Whether a document is kept out of training, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0
