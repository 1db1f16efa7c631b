"""A trained quality score for documents.

A text becomes a few statistics of its form.  Random Fourier features of them approximate a Gaussian
kernel, so a linear ridge fit on the features draws curved borders.  Each partition of the training rows sends
only its part of the normal equations.  Isotonic regression on training rows that the fit has not
seen turns the ridge output into the share of good documents at that output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upkeep.llm.common import checkpointed

FEATURES = 256
WIDTH = 1.5
RIDGE = 1.0
SEED = 11
STATISTICS = 13

_CLASSES = np.zeros(256, np.uint8)  # other bytes, of letters in most scripts, are class 0
for _n, _chars in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\n\x0b\x0c", b".,;:!?'\"()-", b"#*$%&|<>@^_~`=+/\\[]{}"], 1):
    _CLASSES[list(_chars)] = _n


def statistics(text: str | None) -> list[float]:
    """Statistics of a text's form, each roughly between 0 and 3.  A null text counts as empty."""
    text = text if isinstance(text, str) else ""
    words, lines = text.split(), [x for x in text.split("\n") if x]
    n, raw = len(words), np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    kinds = np.bincount(_CLASSES[raw], minlength=7) / max(1, len(raw))
    different = len(set(words))
    length = sum(map(len, words)) / max(1, n)
    return [
        np.log1p(n) / 4, different / max(1, n), np.log1p(different) / 4, min(length, 30) / 5,
        1 - len(set(lines)) / max(1, len(lines)), np.log1p(n / max(1, len(lines))) / 3,
        kinds[1] * 2, kinds[2] * 4, kinds[3] * 4, kinds[4] * 3, kinds[5] * 5, kinds[6] * 8,
        np.count_nonzero(raw == 33) / max(1, n),
    ]


def _waves() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(SEED)
    return draw.normal(0, 1 / WIDTH, (STATISTICS, FEATURES)) * 2, draw.uniform(0, 2 * np.pi, FEATURES)


def fourier(stats: np.ndarray) -> np.ndarray:
    """Random Fourier features of rows of statistics, with a constant in front."""
    directions, phases = _waves()
    return np.hstack([np.ones((len(stats), 1)), np.cos(stats @ directions + phases) * np.sqrt(2 / FEATURES)])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights, and the calibrated score at rising ridge outputs."""

    weights: np.ndarray
    outputs: np.ndarray
    scores: np.ndarray

    def score(self, texts: pd.Series) -> np.ndarray:
        if not len(texts):
            return np.zeros(0)
        raw = fourier(np.array([statistics(t) for t in texts])) @ self.weights
        return np.clip(np.interp(raw, self.outputs, self.scores), 0, 1)


def fit_quality(examples: DataFrame) -> QualityModel:
    """Fit on (text string, label 0 or 1).  The caller bounds the number of rows.

    Three quarters of the rows, by a hash of the text, fit the ridge weights; the others calibrate.  Without rows every
    score is 1: nothing is known against any text.
    """
    measure = F.pandas_udf(lambda t: pd.Series([statistics(x) for x in t]), "array<double>")
    rows = checkpointed(examples.select(
        measure("text").alias("stats"), F.col("label").cast("double").alias("label"),
        (F.pmod(F.xxhash64("text"), F.lit(4)) == 0).alias("calibrates"),
    ))

    def equations(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for frame in frames:
            if len(frame):
                z = fourier(np.stack(frame.stats))
                total += z.T @ np.hstack([z, frame.label.to_numpy()[:, None]])
        yield pd.DataFrame({"row": np.arange(FEATURES + 1), "sums": list(total)})

    parts = rows.where("not calibrates").coalesce(16).mapInPandas(equations, "row int, sums array<double>")
    total = np.zeros((FEATURES + 1, FEATURES + 2))
    for part in parts.toLocalIterator():  # 16 times as many rows as features at most
        total[part["row"]] += part.sums
    if not total[0, 0]:
        return QualityModel(np.zeros(FEATURES + 1), np.array([0.0]), np.array([1.0]))
    penalty = np.eye(FEATURES + 1) * RIDGE
    penalty[0, 0] = 1e-9
    weights = np.linalg.solve(total[:, :-1] + penalty, total[:, -1])

    apply = F.pandas_udf(lambda s: pd.Series(fourier(np.stack(s)) @ weights) if len(s) else pd.Series([], dtype=float), "double")
    held = rows.where("calibrates").select(array_to_vector(F.array(apply("stats"))).alias("features"), "label")
    if held.isEmpty():
        return QualityModel(weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    curve = IsotonicRegression().fit(held)
    return QualityModel(weights, curve.boundaries.toArray(), curve.predictions.toArray())


def quality_score(model: QualityModel, text: Column | str) -> Column:
    """The score of a text, 0 to 1; higher means likelier good."""
    shared = model

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.score(texts))

    return score(text)
