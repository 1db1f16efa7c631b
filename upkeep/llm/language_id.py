"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A letter triple is the product of its letters' vectors, each shifted
by its place in the triple, so that order counts.  A text is the sum of its triples, and a language the sum of its example texts'
directions.  A text speaks the language whose vector has the largest cosine with its own.  Letters are told apart by case-folded
code point modulo 256, which keeps those of one script apart; everything that is not a letter is one separator.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upkeep.llm.common import chunks

DIMENSIONS = 512
SEED = 5
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """A symbol for each code point: 0 for all but letters, which get 1 to 255."""
    table = np.zeros(0x110000, np.uint8)
    for i in range(len(table)):
        c = chr(i)
        if c.isalpha():
            table[i] = ord(c.lower()[0]) % 255 + 1
    return table


@cache
def _vectors() -> np.ndarray:
    draw = np.random.default_rng(SEED)
    letters = draw.choice(np.array([-1, 1], np.int8), (256, DIMENSIONS))
    return np.stack([np.roll(letters, k, axis=1) for k in range(3)])


def profiles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The summed triple vectors of each text, and its number of letters."""
    points = [np.frombuffer(f"  {t} ".encode("utf-32-le", "replace"), "<u4") if isinstance(t, str) else np.full(3, 32, np.uint32) for t in texts]
    owner = np.repeat(np.arange(len(points)), [len(p) for p in points])
    symbols = _letters()[np.concatenate(points)]
    letters = np.bincount(owner, symbols > 0, len(texts))
    keep = np.append(True, (symbols[1:] > 0) | (symbols[:-1] > 0))  # a run of separators counts once
    symbols, owner = symbols[keep], owner[keep]
    used = np.flatnonzero(np.bincount(symbols, minlength=256))
    small = np.zeros(256, np.int64)
    small[used] = np.arange(len(used))
    s, k = small[symbols], len(used)
    triples = (s[:-2] * k + s[1:-1]) * k + s[2:]
    same = (owner[:-2] == owner[2:]) & (symbols[1:-1] > 0)
    triples, owner = triples[same], owner[:-2][same]
    seen = np.flatnonzero(np.bincount(triples, minlength=1))
    place = np.zeros(k ** 3, np.int32)
    place[seen] = np.arange(len(seen))
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    first, second, third = used[seen // (k * k)], used[seen // k % k], used[seen % k]
    v = _vectors()
    for at in range(0, len(seen), 8192):  # bounded also where many scripts meet
        part = slice(at, at + 8192)
        bound = (v[0][first[part]] * v[1][second[part]] * v[2][third[part]]).astype(np.float32)
        mine = (place[triples] >= at) & (place[triples] < at + 8192)
        counts = np.bincount(owner[mine] * len(bound) + place[triples[mine]] - at, minlength=len(texts) * len(bound))
        out += counts.reshape(len(texts), -1).astype(np.float32) @ bound
    return out, letters


@dataclass(frozen=True)
class LanguageModel:
    """Languages and a unit vector for each."""

    languages: list[str]
    vectors: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and cosine of each text; UNKNOWN and 0 for a text without letters, or if no language is known."""
        vectors, letters = profiles(texts)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        cosines = (vectors @ self.vectors.T) / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        best = cosines.argmax(axis=1)
        known = letters > 0
        return [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, known)], np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0.0).astype(float)


def fit_languages(examples: DataFrame) -> LanguageModel:
    """Bundle the examples (text string, label string) of each language.  Only one vector a language reaches the driver."""

    def bundle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for frame in chunks(frames, "text"):
            vectors, _ = profiles(frame.text.tolist())
            vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
            for language, rows in frame.groupby("label").indices.items():
                sums[language] = sums.get(language, 0) + vectors[rows].sum(axis=0).astype(float)
        if sums:
            yield pd.DataFrame({"label": list(sums), "sums": list(sums.values())})

    parts = examples.dropna().mapInPandas(bundle, "label string, sums array<double>")
    totals = parts.select("label", F.posexplode("sums").alias("i", "x")).groupBy("label", "i").agg(F.sum("x").alias("x"))
    rows = totals.groupBy("label").agg(F.sort_array(F.collect_list(F.struct("i", "x"))).alias("v")).orderBy("label").collect()
    vectors = np.array([[e.x for e in r.v] for r in rows], np.float32).reshape(len(rows), DIMENSIONS)
    return LanguageModel([r.label for r in rows], vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9))


def language(model: LanguageModel, text: Column | str) -> Column:
    """struct(lang, score) of a text."""

    @F.pandas_udf("struct<lang: string, score: double>")
    def identify(texts: pd.Series) -> pd.DataFrame:
        parts = [model.predict(f.text.tolist()) for f in chunks(iter([texts.to_frame("text")]), "text")]
        return pd.DataFrame({"lang": [x for langs, _ in parts for x in langs], "score": np.concatenate([s for _, s in parts]) if parts else np.zeros(0)})

    return identify(text)
