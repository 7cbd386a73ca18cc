"""A quality classifier learned from trusted positives and unlabelled text.

The network minimises the non-negative unbiased risk of positive-unlabelled
learning: the loss on trusted positives, weighted by the class prior, plus the
part of the loss on unlabelled text that positives don't explain, which is
never let below zero. Inputs are shares of byte-class pairs and of repeated
words and lines, so they work alike in every language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.text_stats import text_stats
from reviewlens.llm.words import text_chunks

_CLASS = np.zeros(256, np.int64)  # 0: other control bytes
for _i, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t\r", b"\n", b".,;:?'\"()-", b"!#*$%&|<>+=/\\@^_~`[]{}", range(0x80, 0x100))):
    _CLASS[list(_bytes)] = _i + 1
N_PAIRS = 81
N_FEATURES = N_PAIRS + 7


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``N_FEATURES`` inputs for each text of a chunk; 0 for empty ones."""
    n, sizes = len(offsets) - 1, np.maximum(np.diff(offsets), 1)
    classes = _CLASS[data]
    pairs = np.repeat(np.arange(n) * N_PAIRS, np.diff(offsets)) + classes * 9
    after = np.zeros_like(classes)
    after[:-1] = classes[1:]
    after[offsets[1:][np.diff(offsets) > 0] - 1] = 0  # a text's last byte doesn't see the next text
    pairs += after
    shares = np.bincount(pairs, minlength=n * N_PAIRS).reshape(n, N_PAIRS) / sizes[:, None]
    s = text_stats(data, offsets)
    words, lines = np.maximum(s["n_words"], 1), np.maximum(s["n_lines"], 1)
    rest = [np.log1p(s["n_words"]), s["word_chars"] / words, s["n_symbols"] / words, s["n_repeat_words"] / words,
            s["n_dup_lines"] / lines, np.log1p(s["n_words"] / lines), s["n_words"] == 0]
    return np.column_stack([np.sqrt(shares), *rest]).astype(np.float32)


@dataclass
class QualityModel:
    """Standardised inputs, one hidden layer, a logistic output."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    prior: float

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(np.clip((x - self.mean) / self.scale, -8, 8) @ self.weights[0] + self.weights[1], 0)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability that a text is good."""
        return 1 / (1 + np.exp(-np.clip(self.hidden(x) @ self.weights[2] + self.weights[3][0], -30, 30)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 32,
                            epochs: int = 30, batch: int = 512, rate: float = 0.002, seed: int = 0) -> QualityModel:
    """Minimise the non-negative risk with logistic losses by Adam."""
    rnd = np.random.default_rng(seed)
    both = np.concatenate([positive, unlabelled])
    mean, scale = both.mean(axis=0), both.std(axis=0) + 1e-3
    weights = [rnd.normal(0, (2 / both.shape[1]) ** 0.5, (both.shape[1], hidden)), np.zeros(hidden), rnd.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    model = QualityModel(mean, scale, weights, prior)
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    step = 0
    for _ in range(epochs):
        for _ in range(max(1, len(unlabelled) // batch)):
            p, u = positive[rnd.integers(0, len(positive), batch)], unlabelled[rnd.integers(0, len(unlabelled), batch)]
            x = np.clip((np.concatenate([p, u]) - mean) / scale, -8, 8)
            h = np.maximum(x @ weights[0] + weights[1], 0)
            good = 1 / (1 + np.exp(-np.clip(h @ weights[2] + weights[3][0], -30, 30)))
            loss_if_bad = -np.log(1 - good + 1e-12)
            negative_risk = loss_if_bad[batch:].mean() - prior * loss_if_bad[:batch].mean()
            slope = np.zeros(2 * batch)  # of the risk by each output
            if negative_risk >= 0:
                slope[:batch] = prior * (good[:batch] - 1) - prior * good[:batch]
                slope[batch:] = good[batch:]
            else:  # overfitted: undo the negative part
                slope[:batch], slope[batch:] = prior * good[:batch], -good[batch:]
            slope /= batch
            back = np.outer(slope, weights[2]) * (h > 0)
            step += 1
            for w, m, g in zip(weights, moments, (x.T @ back, back.sum(axis=0), h.T @ slope, slope.sum(keepdims=True))):
                g = g + 1e-4 * w
                m[0] += 0.1 * (g - m[0])
                m[1] += 0.001 * (g * g - m[1])
                w -= rate * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)
    return model


def _featured(batches):
    for batch in batches:
        for row, data, offsets in text_chunks(batch.column("text")):
            x = text_features(data, offsets)
            lists = pa.ListArray.from_arrays((np.arange(len(x) + 1) * N_FEATURES).astype(np.int32), x.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("positive").slice(row, len(x)), lists], names=["positive", "x"])


def train_quality_model(docs: DataFrame, labels: DataFrame, sample: int = 15_000, id_col: str = "doc_id",
                        text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit on at most ``sample`` trusted positives and ``sample`` unlabelled texts,
    both chosen by a hash of the id.

    ``labels`` holds 1 for good and 0 for bad documents; other values are left
    out. The class prior is the share of ones in all of ``labels``. Without any
    positive label or text, every text scores 0.5.
    """
    labels = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).alias("label")).where("label in (0, 1)")
    prior = labels.agg(F.avg("label")).first()[0]
    chosen = lambda ids, flag: ids.orderBy(F.xxhash64("doc_id", F.lit(flag)), "doc_id").limit(sample).select("doc_id", F.lit(flag).alias("positive"))
    ids = chosen(labels.where("label = 1").select("doc_id"), True).unionAll(chosen(docs.select(F.col(id_col).cast("long").alias("doc_id")), False))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(ids), "doc_id").select("doc_id", "positive", "text").mapInArrow(_featured, "positive boolean, x array<float>").toArrow()
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES) if len(rows) else np.zeros((0, N_FEATURES))
    x, positive = x[np.lexsort(x.T)] if len(x) else x, np.asarray(rows["positive"].to_numpy(zero_copy_only=False), bool)[np.lexsort(x.T)] if len(x) else np.zeros(0, bool)
    if not positive.any() or positive.all():
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), [np.zeros((N_FEATURES, 1)), np.zeros(1), np.zeros(1), np.zeros(1)], prior or 0.0)
    return fit_positive_unlabelled(x[positive], x[~positive], min(float(prior), 0.999))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) per row of ``docs``, from its whole text; null counts as empty."""
    def score(batches):
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(1)):
                n = len(offsets) - 1
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, n), pa.array(model.score(text_features(data, offsets)).astype(float))], names=["doc_id", "score"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores ``least`` or more."""
    place = docs.columns.index(text_col)

    def keep(batches):
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(place)):
                yield batch.slice(row, len(offsets) - 1).filter(pa.array(model.score(text_features(data, offsets)) >= least))

    return docs.mapInArrow(keep, docs.schema)
