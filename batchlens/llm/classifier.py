"""A text-quality classifier: kernel ridge regression on text measurements.

Random Fourier features turn a Gaussian kernel into a plain dot product, so
that the model is the solution of a small set of linear equations. Their
sums run over all training rows in parallel. Isotonic regression then makes
probabilities of the raw scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.llm.statistics import MEASURES, measures
from batchlens.llm.words import map_rows
from batchlens.session import materialize

FEATURES = 256
#: Bins of equal width that raw scores are counted in before calibration.
BINS = 1000


def inputs(measured: np.ndarray) -> np.ndarray:
    """Model inputs from rows of MEASURES: sizes as logarithms, and shares."""
    m = dict(zip(MEASURES, measured.astype(float).T))
    words, lines, chars = (np.maximum(m[n], 1) for n in ("n_words", "n_lines", "word_chars"))
    return np.column_stack([
        np.log1p(m["n_words"]), np.log1p(m["n_lines"]), np.log1p(m["word_chars"] / words),
        *(np.sqrt(m[n] / words) for n in ("n_symbols", "n_repeat_words", "n_exclamations", "n_stops", "n_commas")),
        m["n_distinct_words"] / words, np.log(np.maximum(m["n_distinct_words"], 1)) / np.log1p(words),
        m["n_dup_lines"] / lines, *(np.sqrt(m[n] / chars) for n in ("n_upper", "n_digits")),
    ])


@dataclass
class Model:
    """A fitted classifier; small, so every task gets a copy."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray | None = None
    raw: np.ndarray | None = None
    calibrated: np.ndarray | None = None

    def features(self, measured: np.ndarray) -> np.ndarray:
        """Random Fourier features, and a constant."""
        z = (inputs(measured) - self.mean) / self.scale
        waves = np.cos(z @ self.directions + self.shifts) * np.sqrt(2 / len(self.shifts))
        return np.column_stack([waves, np.ones(len(z))])

    def raw_scores(self, measured: np.ndarray) -> np.ndarray:
        return np.clip(self.features(measured) @ self.weights, 0, 1)

    def scores(self, measured: np.ndarray) -> np.ndarray:
        """Calibrated scores from 0 to 1."""
        return np.interp(self.raw_scores(measured), self.raw, self.calibrated)


def isotonic(positives: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The rising sequence closest to positives / totals, by weight: while a
    value is above the next one, the two are put together."""
    merged: list[list[float]] = []
    for positive, total in zip(positives, totals):
        merged.append([positive, total, 1])
        while len(merged) > 1 and merged[-2][0] * merged[-1][1] >= merged[-1][0] * merged[-2][1]:
            last = merged.pop()
            merged[-1] = [a + b for a, b in zip(merged[-1], last)]
    return np.concatenate([np.full(int(n), p / t) for p, t, n in merged])


def _rows(batch: pa.RecordBatch, names: tuple[str, ...] = MEASURES) -> np.ndarray:
    return np.column_stack([batch.column(n).to_numpy(zero_copy_only=False) for n in names])


def _summed(rows: DataFrame, function) -> np.ndarray:
    """The sum over all rows of ``function(measured, label)``, a matrix. Each
    task adds up its own rows; Spark adds the tasks' matrices row by row."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + function(_rows(batch), batch.column("label").to_numpy().astype(float))
        if not np.isscalar(total):
            n, m = total.shape
            yield {"i": np.repeat(np.arange(n), m), "j": np.tile(np.arange(m), n), "value": total.ravel()}

    cells = map_rows(rows, "i long, j long, value double", add).groupBy("i", "j").agg(F.sum("value").alias("value"))
    found = cells.toPandas()
    if found.empty:
        raise ValueError("there are no labelled rows to learn from")
    return found.pivot(index="i", columns="j", values="value").to_numpy()


def fit(measured: DataFrame, calibrate: Column, features: int = FEATURES,
        penalty: float = 1.0, seed: int = 7) -> Model:
    """Learn from rows with MEASURES and a ``label`` of 0 or 1. Rows where
    ``calibrate`` is true set the calibration, all others the weights, so
    that the calibration sees scores of rows the weights don't know."""
    learn, hold = measured.where(~calibrate), measured.where(calibrate)
    moments = _summed(learn, lambda m, _: np.stack(
        [(x := inputs(m)).sum(axis=0), (x ** 2).sum(axis=0), np.full(x.shape[1], float(len(x)))]))
    mean = moments[0] / moments[2]
    scale = np.sqrt(np.maximum(moments[1] / moments[2] - mean ** 2, 1e-6))
    random = np.random.default_rng(seed)
    model = Model(mean, scale, random.normal(size=(len(mean), features)) / np.sqrt(len(mean)) * 1.5,
                  random.uniform(0, 2 * np.pi, features))

    def equations(m: np.ndarray, label: np.ndarray) -> np.ndarray:
        x = model.features(m)
        return x.T @ np.column_stack([x, label])

    sums = _summed(learn, equations)
    model.weights = np.linalg.solve(sums[:, :-1] + penalty * np.eye(len(sums)), sums[:, -1])

    def histogram(m: np.ndarray, label: np.ndarray) -> np.ndarray:
        bins = np.minimum((model.raw_scores(m) * BINS).astype(int), BINS - 1)
        return np.stack([np.bincount(bins, label, BINS), np.bincount(bins, None, BINS)]).astype(float)

    if hold.isEmpty():
        model.raw = model.calibrated = np.array([0.0, 1.0])
        return model
    positives, totals = _summed(hold, histogram)
    used = np.flatnonzero(totals)
    model.raw, model.calibrated = (used + 0.5) / BINS, isotonic(positives[used], totals[used])
    return model


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, calibrate: Column,
                  id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """(id, score: double from 0 to 1) for every row of ``docs``; a higher
    score makes label 1 likelier.

    Only labelled rows where ``learn_from`` (a condition on the id) is true
    are learned from; of these, rows where ``calibrate`` is true only set the
    calibration. Scores depend on the text alone. A null text is scored as
    an empty one; null ids and repeated rows are scored like any others. A
    null label is no label. Without labels for the calibration, scores are
    not calibrated; without any to learn from, a ValueError says so. No
    documents give no rows.
    """
    ids = docs.select(F.col(id_col).alias("id"), measures(text_col).alias("measured"))
    measured = materialize(ids.select("id", "measured.*"), "measured")
    if measured.isEmpty():
        return measured.select(F.col("id").alias(id_col), F.lit(0.0).alias("score"))
    known = labels.where(learn_from & F.col(label_col).isNotNull()).select(
        F.col(id_col), F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    rows = materialize(known.join(measured, "id").select(
        *MEASURES, "label", calibrate.alias("calibrate")), "labelled")
    model = fit(rows, F.col("calibrate"))

    @F.pandas_udf("double")
    def score(*columns: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.column_stack(columns)))

    return measured.select(F.col("id").alias(id_col), score(*MEASURES).alias("score"))
