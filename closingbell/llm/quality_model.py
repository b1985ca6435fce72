"""Quality classifier from trusted positives and unlabelled text (PU learning).

No text is ever called bad in training. The risk of the bad class is that of
the unlabelled texts minus the share that good ones among them cause, which
the class prior gives. On a finite sample this difference can fall below zero,
a sign of overfitting; training then steps back from it instead of following
it (the non-negative risk estimator).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell.llm.rows import utf8_values

#: Texts to train on, about: positives and unlabelled. Features of so many are held by the driver (2 MB).
POSITIVES, UNLABELLED = 6000, 12_000
STEPS, STEP_SIZE, DECAY, HIDDEN = 600, 0.01, 1e-4, 16

_GROUPS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".",
    "comma": b",;:",
    "loud": b"!?",
    "symbol": b"#*$%&|<>=_~^@+\\/{}[]",
    "quote": b"\"'()-",
    "line": b"\n",
    "space": b" \t",
}
_GROUP_OF_BYTE = np.zeros((256, len(_GROUPS) + 1))
for _i, _group in enumerate(_GROUPS.values()):
    _GROUP_OF_BYTE[list(_group), _i] = 1
_GROUP_OF_BYTE[128:, -1] = 1


def text_features(text: bytes | None) -> np.ndarray:
    """Numbers that describe a whole text: its characters, words and lines, and how much of them repeats."""
    text = text or b""
    characters = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _GROUP_OF_BYTE
    words, lines = text.split(), text.split(b"\n")
    n_words, counts = max(1, len(words)), Counter(words)
    top = sum(n for _, n in counts.most_common(3))
    same_as_next = sum(map(bytes.__eq__, words, words[1:]))
    shares = [
        len(counts) / n_words**0.8,
        top / n_words,
        same_as_next / n_words,
        1 - len(set(lines)) / len(lines),
        len(text) / n_words / 10,
        np.log1p(len(words)) / 5,
        np.log1p(len(text) / len(lines)) / 5,
    ]
    return np.concatenate([np.sqrt(characters / max(1, len(text))), shares]).astype(np.float64)


@dataclass
class QualityModel:
    """A network with one hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, bias, last, offset = self.weights
        hidden = np.tanh(inputs @ first + bias)
        return hidden, hidden @ last + offset

    def scores(self, features: np.ndarray) -> np.ndarray:
        """For each row of features, how likely the text is a good one."""
        inputs = np.clip((features - self.mean) / self.scale, -8, 8)
        return 1 / (1 + np.exp(-self._forward(inputs)[1]))

    @classmethod
    def fit(cls, positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
        """Minimise the non-negative unbiased risk with the sigmoid loss's smooth relative, the logistic loss."""
        mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
        random = np.random.default_rng(11)
        width = unlabelled.shape[1]
        weights = [random.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
        model = cls(mean, scale, weights)
        inputs = np.clip((np.concatenate([positive, unlabelled]) - mean) / scale, -8, 8)
        is_positive = np.arange(len(inputs)) < len(positive)
        share = np.where(is_positive, 1 / max(1, len(positive)), 1 / max(1, len(unlabelled)))
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        for step in range(1, STEPS + 1):
            hidden, out = model._forward(inputs)
            good = 1 / (1 + np.exp(-out))
            as_bad = np.logaddexp(0, out)  # loss of calling a text good when it counts as bad
            sign = np.where(is_positive, -prior, 1.0)
            bad_risk = (sign * share * as_bad).sum()
            slope = sign * share * good
            if bad_risk >= 0:
                slope = slope + np.where(is_positive, prior * share * (good - 1), 0)
            else:
                slope = -slope
            back = np.outer(slope, weights[2]) * (1 - hidden**2)
            slopes = [inputs.T @ back, back.sum(axis=0), hidden.T @ slope, slope.sum(keepdims=True)]
            for w, g, (m, v) in zip(weights, slopes, moments, strict=True):
                g = g + DECAY * w
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= STEP_SIZE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return model


def _by_hash(id_col: str, wanted: int, there: int) -> Column:
    """True for about ``wanted`` of ``there`` rows, the same ones on every run."""
    return F.pmod(F.xxhash64(F.lit(5), id_col), F.lit(1 << 30)) < int((1 << 30) * min(1.0, wanted / max(1, there)))


def _with_features(docs: DataFrame, text_col: str) -> DataFrame:
    """Features of each text, beside its flag ``trusted``."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(t).tolist() for t in utf8_values(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["trusted", "features"])

    return docs.select("trusted", text_col).mapInArrow(describe, "trusted boolean, features array<double>")


def learn_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> QualityModel | None:
    """Learn from the texts that ``labels`` mark 1 and from unlabelled ones; None without any positive.

    ``labels`` has ``id_col`` and ``label_col`` for a random part of the
    corpus. The share of ones among them estimates the class prior; the texts
    marked 0 are not used. Both samples are bounded by ``POSITIVES`` and
    ``UNLABELLED`` and chosen by a hash of the id, so rows with equal ids are
    drawn together; labels without an id mark no text.
    """
    marks = labels.where(F.col(label_col).isNotNull())
    n_labels, n_good = marks.agg(F.count("*"), F.count_if(F.col(label_col) == 1)).first()
    if not n_good:
        return None
    chosen = marks.where((F.col(label_col) == 1) & _by_hash(id_col, POSITIVES, n_good)).select(F.col(id_col).alias("_id"))
    texts = docs.select(id_col, text_col).join(F.broadcast(chosen.distinct()), F.col(id_col) == F.col("_id"), "left")
    drawn = _by_hash(id_col, UNLABELLED, docs.count())
    rows = _with_features(
        texts.withColumn("uses", F.array_compact(F.array(F.when(F.col("_id").isNotNull(), True), F.when(drawn, False))))
        .where(F.size("uses") > 0)
        .select(F.explode("uses").alias("trusted"), text_col),
        text_col,
    ).collect()
    positive = np.array([r.features for r in rows if r.trusted])
    unlabelled = np.array([r.features for r in rows if not r.trusted])
    if not len(positive) or not len(unlabelled):
        return None
    return QualityModel.fit(positive, unlabelled, min(n_good / n_labels, 0.99))


def score_quality(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: ``id_col`` and ``score``, from 0 to 1, higher for better texts.

    Only the text is looked at; null counts as empty. Without a model every
    score is 0.5. One row per input row; an empty table gives no rows.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8_values(batch.column(1))
            scores = np.full(len(texts), 0.5)
            if model is not None and texts:
                scores = model.scores(np.array([text_features(t) for t in texts]))
            yield pa.record_batch([batch.column(0), pa.array(scores)], [id_col, "score"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(score, f"`{id_col}` {kind}, score double")
