"""Toxic passages of documents, found as maximum-scoring segments of their words.

Every word has a score: how much likelier it is in toxic than in other documents, as a log-odds ratio with a
Dirichlet prior.  The prior keeps words that happened to occur in a few toxic documents near zero; those that do not stand out
share one small negative score.  A linear scan then finds all maximal segments of a text.  Karlin-Altschul
statistics tell how many segments as good a clean text of the same length would have by chance, and a logistic
curve turns the evidence of all segments together into a probability.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upkeep.llm.common import checkpointed

#: The prior counts as many words as this share of the training words.
PRIOR = 0.05
#: Standard errors by which a word's log-odds must exceed zero.
DISTINCT = 3.0
#: A segment is significant if clean texts as long have fewer than this many of them.
EXPECTED = 0.1
WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, the score of all other words, the segment density of clean text and the logistic curve."""

    words: dict[str, float]
    other: float
    density: float
    curve: tuple[float, float]

    def segments(self, text: str | None) -> list[tuple[int, int, float]]:
        """(first word, word after the last, evidence) of each significant passage, in text order."""
        words = WORD.findall(text.lower()) if isinstance(text, str) else []
        if self.words.keys().isdisjoint(words):
            return []
        hits = [(i, self.words[w]) for i, w in enumerate(words) if w in self.words]
        chance = np.log(self.density * len(words))
        found = ((a, b, s - chance) for a, b, s in maximal_segments(hits, self.other))
        return [x for x in found if x[2] > -np.log(EXPECTED)]

    def probability(self, evidence: float) -> float:
        a, b = self.curve
        return float(1 / (1 + np.exp(-(a + b * np.log1p(evidence)))))


def maximal_segments(hits: list[tuple[int, float]], other: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a sequence, in linear time.

    ``hits`` holds the places with a positive score; every place between them scores ``other``, which is negative.
    A candidate keeps the running total before and after it.  A new one joins the last candidate that began lower, if that one ended
    lower too; else it stands alone.
    """
    kept: list[tuple[int, int, float, float]] = []  # first, after last, total before, total after
    best: list[int] = []  # for each candidate, the index of the last one before it that began lower, or -1
    total, done = 0.0, 0
    for place, score in hits:
        total += other * (place - done)
        first, before, total, done = place, total, total + score, place + 1
        while True:
            j = len(kept) - 1
            while j >= 0 and kept[j][2] >= before:
                j = best[j]
            if j < 0 or kept[j][3] >= total:
                kept.append((first, done, before, total))
                best.append(j)
                break
            first, before = kept[j][0], kept[j][2]
            del kept[j:], best[j:]
    return [(a, b, after - before) for a, b, before, after in kept]


def fit_toxicity(examples: DataFrame) -> ToxicityModel:
    """Fit on (text string, label 0 or 1).  The caller bounds the number of rows, and so the words that stand out.

    Repeated texts count once, and so does a word that one text repeats.  Without toxic examples no word stands out and every score is low.
    """
    rows = checkpointed(examples.select("text", F.col("label").cast("int").alias("label")).dropna().dropDuplicates(["text"]))
    words = rows.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")).where("word != ''")
    counts = words.groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("all"))
    sums = words.agg(F.sum("label").alias("toxic"), F.count("*").alias("all")).first()
    n1, n0 = float(sums.toxic or 0), float(sums["all"] - (sums.toxic or 0))
    base = {row.label: row["count"] for row in rows.groupBy("label").count().collect()}
    rate = (base.get(1, 0) + 0.5) / (sum(base.values()) + 1)
    level = float(np.log(rate / (1 - rate))) if base else -5.0
    if not n1 or not n0:
        return ToxicityModel({}, -1.0, 1.0, (min(level, -2.0), 1.0))
    prior = PRIOR * F.col("all")
    size = PRIOR * (n1 + n0)
    toxic, clean = F.col("toxic") + prior, F.col("all") - F.col("toxic") + prior
    odds = F.log(toxic / (n1 + size - toxic)) - F.log(clean / (n0 + size - clean))
    distinct = counts.select("word", "toxic", "all", odds.alias("score"), (odds / F.sqrt(1 / toxic + 1 / clean)).alias("z")).where(F.col("z") > DISTINCT).collect()
    q1, q0 = sum(r.toxic for r in distinct) / n1, (sum(r["all"] - r.toxic for r in distinct) + 0.5) / n0
    other = min(float(np.log((1 - min(q1, 0.9)) / (1 - min(q0, 0.9)))), -1e-3)
    lexicon = {r.word: float(r.score) for r in distinct}
    density = 1.0
    if lexicon:
        @F.pandas_udf("struct<words: long, segments: long>")
        def chance(texts: pd.Series) -> pd.DataFrame:
            found = [WORD.findall(t.lower()) for t in texts]
            return pd.DataFrame({"words": [len(ws) for ws in found], "segments": [len(maximal_segments([(i, lexicon[w]) for i, w in enumerate(ws) if w in lexicon], other)) for ws in found]})

        clean_text = rows.where("label = 0").select(chance("text").alias("m")).agg(F.sum("m.words").alias("words"), F.sum("m.segments").alias("segments")).first()
        density = float((clean_text.segments + 1) * np.exp(min(lexicon.values())) / clean_text.words)
    model = ToxicityModel(lexicon, other, density, (0.0, 1.0))
    scored = rows.select(toxic_evidence(model, "text").alias("x"), "label").groupBy(F.round("x", 2).alias("x"), "label").count().collect()
    return ToxicityModel(lexicon, other, density, _logistic(np.array([[np.log1p(r.x), r.label, r["count"]] for r in scored]), level))


def _logistic(rows: np.ndarray, level: float) -> tuple[float, float]:
    """Intercept and slope of a weighted logistic regression with a weak pull of the slope towards 0, by Newton's method."""
    x = np.column_stack([np.ones(len(rows)), rows[:, 0]])
    w = np.array([level, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        pull = np.diag([1e-3, 1e-1])
        step = np.linalg.solve((x * (rows[:, 2] * p * (1 - p))[:, None]).T @ x + pull, x.T @ (rows[:, 2] * (rows[:, 1] - p)) - pull @ (w - [level, 0]))
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(max(w[1], 0.0))


def toxic_evidence(model: ToxicityModel, text: Column | str) -> Column:
    """The evidence of all significant segments of a text together; 0 without any."""

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        return pd.Series([sum(s for _, _, s in model.segments(t)) for t in texts], dtype=float)

    return evidence(text)


def toxic_passages(model: ToxicityModel, text: Column | str) -> Column:
    """struct(score, passages): the document's probability and its significant passages with their words' range and evidence.

    A null or empty text has no passages and the lowest score.
    """

    @F.pandas_udf("struct<score: double, passages: array<struct<first_word: int, end_word: int, evidence: double>>>")
    def find(texts: pd.Series) -> pd.DataFrame:
        found = [model.segments(t) for t in texts]
        return pd.DataFrame({
            "score": [model.probability(sum(s for _, _, s in f)) for f in found],
            "passages": [[{"first_word": a, "end_word": b, "evidence": s} for a, b, s in f] for f in found],
        })

    return find(text)
