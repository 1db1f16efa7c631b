"""Grouping the spelling variants of words: which words differ by one letter, and which of them is the likely correct form.

Candidates come from a frequency-vector trie.  The letters are dealt into groups, and each level of the trie branches by how often a word
uses one group.  One inserted letter raises one count by one, and one replaced letter also lowers another, so a depth-first search
that may spend one surplus and one deficit reaches every near word.  The words at the leaves are then compared exactly.
Subtrees, named by the counts of the first groups, are spread over tasks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upkeep.llm.common import checkpointed

#: Letter groups, one for each level of the trie.  All other letters form a last group.
LETTERS = ["e", "n", "t", "i", "a", "r", "h", "o", "u", "s", "c", "l", "d", "g", "b", "mzfwyqxvpkj"]
#: Words in one piece of a subtree, and in one trie.
PIECE_WORDS = 20_000
#: Different words that a task counts before it hands them on.
COUNTED_WORDS = 200_000

_LEVEL = {letter: level for level, group in enumerate(LETTERS) for letter in group}
_LATIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 0xC0 or 97 <= b <= 122 else 32 for b in range(256))


def letters_only(text: str) -> bytes:
    """A text in Latin-1, a byte for each character: letters from A to Z lower-cased, those from À to ÿ as they are, all else as spaces."""
    return text.encode("latin-1", "replace").translate(_LATIN)


def word_counts(docs: DataFrame, text: str, shortest: int) -> DataFrame:
    """(word, n): how often each word of at least ``shortest`` letters occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def rows() -> pa.RecordBatch:
            words = [w.decode("latin-1") for w in counts if len(w) >= shortest]
            numbers = [n for w, n in counts.items() if len(w) >= shortest]
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(numbers, pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                counts.update(letters_only(value.as_py() or "").split())
                if len(counts) >= COUNTED_WORDS:
                    yield rows()
        yield rows()

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def trie(words: list[str], shortest: int) -> dict:
    """Words by their letter-group counts.  A leaf lists (word, its first letters, its last letters)."""
    root: dict = {}
    half = shortest // 2
    for word in words:
        counts = [0] * (len(LETTERS) + 1)
        for letter in word:
            counts[_LEVEL.get(letter, -1)] += 1
        node = root
        for count in counts[:-1]:
            node = node.setdefault(count, {})
        node.setdefault(counts[-1], []).append((word, word[:half], word[len(word) - half:]))
    return root


def one_edit_apart(x: str, y: str) -> bool:
    """Whether y is x with one letter replaced or inserted."""
    for i, (a, b) in enumerate(zip(x, y)):
        if a != b:
            return x[i:] == y[i + 1:] if len(x) < len(y) else x[i + 1:] == y[i + 1:]
    return len(x) + 1 == len(y)


def near_pairs(x: dict | list, y: dict | list, found: list[tuple[str, str]], depth: int = 0, spent: int = 0) -> None:
    """Add to ``found`` each pair of near words (one below x, one below y) for which y has the first surplus, or comes later.

    ``spent`` is 0 before the surplus, 1 after it, and 2 after the deficit too.
    """
    if depth > len(LETTERS):
        for word, head, tail in x:
            for other, start, end in y:
                # One edit leaves the first letters or the last ones as they are.
                if (head == start or tail == end) and (spent or word < other) and one_edit_apart(word, other):
                    found.append((word, other))
        return
    for count, below in x.items():
        if count in y:
            near_pairs(below, y[count], found, depth + 1, spent)
        if spent < 2 and count + 1 - 2 * spent in y:
            near_pairs(below, y[count + 1 - 2 * spent], found, depth + 1, spent + 1)


def near_words(words: DataFrame, shortest: int) -> DataFrame:
    """(word, other) for all pairs of ``words`` (word, distinct, of at least ``shortest`` letters) one edit apart, in both directions.

    A subtree with more than PIECE_WORDS words is searched in pieces, so no task holds an unbounded number of them.
    """
    total = words.count()
    depth = min(len(LETTERS) - 1, max(1, math.ceil(math.log(max(total, 1) / PIECE_WORDS, 3))))
    counts = [F.length("word") - F.length(F.replace("word", F.lit(letter))) for letter in LETTERS[:depth]]

    def subtree(*changes: tuple[int, int]) -> Column:
        return F.concat_ws(",", *[c + dict(changes).get(i, 0) for i, c in enumerate(counts)])

    own = words.select("word", subtree().alias("subtree"))
    sizes = own.groupBy("subtree").agg(F.ceil(F.count("*") / PIECE_WORDS).cast("int").alias("pieces"))
    indexed = own.join(sizes, "subtree").select("word", "subtree", F.pmod(F.xxhash64("word"), "pieces").cast("int").alias("piece"), F.lit(True).alias("indexed"))
    reached = [subtree()] + [subtree((i, -1)) for i in range(depth)] + [subtree((i, -1), (j, 1)) for i, j in combinations(range(depth), 2)]
    asking = words.select("word", F.explode(F.array(*reached)).alias("subtree")).join(sizes, "subtree")
    asking = asking.select("word", "subtree", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"), F.lit(False).alias("indexed"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[str, str]] = []
        index, asking = trie(rows.word[rows.indexed].tolist(), shortest), sorted(rows.word[~rows.indexed])
        for start in range(0, len(asking), PIECE_WORDS):
            near_pairs(index, trie(asking[start:start + PIECE_WORDS], shortest), found)
        return pd.DataFrame(found, columns=["word", "other"], dtype=object)

    pieces = indexed.unionByName(asking).repartition("subtree", "piece")  # or all pieces of a subtree would share a task
    pairs = pieces.groupBy("subtree", "piece").applyInPandas(search, "word string, other string")
    return pairs.select(F.explode(F.array(F.struct("word", "other"), F.struct(F.col("other").alias("word"), F.col("word").alias("other")))).alias("pair")).select("pair.*")


def spelling_variants(docs: DataFrame, text: str = "text", shortest: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """The likely correct form of each word in all texts.

    A word is a run of Latin letters (A to Z, a to z, À to ÿ), of which only A to Z are lower-cased, with at least ``shortest`` letters and
    ``least`` occurrences.  Two words are near if one inserted, deleted or replaced letter turns one into the other.  A word's form is its most
    frequent near word, the first in code-point order among equals, if that occurs at least ``times`` (2 or more) as often.

    Returns (word, form, root, n, n_near, form_n): its form or null, the last word reached by following forms, its occurrences, the number of its
    near words, and the occurrences of its form.  Null texts hold no words.  Other columns of ``docs`` are ignored.
    """
    words = checkpointed(word_counts(docs, text, shortest).where(F.col("n") >= least))
    known = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    best = near_words(words.select("word"), shortest).join(known, "other").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("minus"), "other")).alias("best")
    )
    is_form = -F.col("best.minus") >= times * F.col("n")
    judged = checkpointed(words.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.minus")).alias("form_n"),
    ))
    links = judged.where("form is not null").select("word", F.col("form").alias("root"))
    most = words.agg(F.max("n")).first()[0] or 1
    steps = 1 + int(math.log(most, times))  # a form occurs so many times as often that no chain is longer
    for _ in range(steps.bit_length()):  # each round doubles the steps that are followed
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        links = checkpointed(links.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root")))
    return judged.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
