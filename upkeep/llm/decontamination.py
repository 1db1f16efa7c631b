"""Benchmark passages in training documents, found by winnowing, in built-in SQL functions only.

The words of a text are hashed in overlapping grams, and of each sliding window of gram hashes only the smallest is kept.
Two texts that share a span at least as long as window and gram together therefore keep a common hash.  Joining the
kept hashes finds every document and item that can share a span; from each common hash the match is then
extended over the words themselves, so that results are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from upkeep.llm.common import bounded_broadcast

SPAN = 10
GRAM = 5
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column | str, exact: bool = True) -> Column:
    """ASCII digits and letters and all other characters beyond ASCII make words; A to Z are lower-cased.

    Without ``exact`` letters beyond ASCII are lower-cased too.  That is faster, has the same word borders, and makes equal
    whatever is equal with ``exact``: a capital sigma becomes σ or ς by what follows it, so both count as σ.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.array_remove(F.split(F.translate(text, _UPPER, _LOWER) if exact else F.replace(F.lower(text), F.lit("ς"), F.lit("σ")), BREAKS), "")


def grams(row_words: str, gram: int) -> Column:
    """The hash of the ``gram`` words from each word on, as far as there are so many."""
    return F.transform(
        F.slice(row_words, 1, F.greatest(F.size(row_words) - (gram - 1), F.lit(0))),
        lambda w, i: F.xxhash64(w, *[F.get(row_words, i + k) for k in range(1, gram)]),
    )


def fingerprints(rows: DataFrame, keys: list[str], text: str, span: int, gram: int) -> DataFrame:
    """(keys, hash): the smallest gram hash of every window of grams that ``span`` words hold."""
    window = span - gram + 1
    hashed = rows.select(*keys, words(text, exact=False).alias("_words")).select(*keys, grams("_words", gram).alias("_grams"))
    kept = F.transform(
        F.slice("_grams", 1, F.greatest(F.size("_grams") - (window - 1), F.lit(0))),
        lambda h, i: F.least(h, *[F.get("_grams", i + k) for k in range(1, window)]) if window > 1 else h,
    )
    return hashed.select(*keys, F.explode(F.array_distinct(kept)).alias("hash"))


def benchmark_hits(docs: DataFrame, items: DataFrame, span: int = SPAN, gram: int = GRAM) -> DataFrame:
    """Where documents (doc_id, text) hold ``span`` consecutive words of items (item_id, text).

    An item of fewer words, but at least one, must occur whole.  Returns a row for each shared span: doc_id, item_id,
    start (index of its first word in the document), words (its length).  Longer matches give overlapping spans.  Null texts have no words.  Rows that
    repeat an item count once; doc_id must be unique.
    """
    tests = items.select("item_id", "text", words("text").alias("item_words")).where("size(item_words) > 0").dropDuplicates(["item_id", "text"]).withColumn("span", F.least(F.size("item_words"), F.lit(span)))
    found = None
    for length in sorted(r.span for r in tests.select("span").distinct().collect()):  # ``span`` values at most
        part, k = tests.where(F.col("span") == length), min(gram, length)
        marks = bounded_broadcast(fingerprints(part, ["item_id"], "text", length, k).distinct())
        pairs = fingerprints(docs, ["doc_id"], "text", length, k).join(marks, "hash").select("doc_id", "item_id").distinct()
        hits = _extended(docs, part, bounded_broadcast(pairs), length, k)
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        return docs.sparkSession.createDataFrame([], f"doc_id {dict(docs.dtypes)['doc_id']}, item_id {dict(items.dtypes)['item_id']}, start int, words int")
    return found


def _extended(docs: DataFrame, items: DataFrame, pairs: DataFrame, span: int, gram: int) -> DataFrame:
    """From grams that a document and an item have in common to all shared spans around them."""
    rows = (
        docs.select("doc_id", "text").join(pairs, "doc_id")
        .select("doc_id", "item_id", words("text").alias("doc_words"))
        .join(items.select("item_id", "item_words"), "item_id")
        .withColumn("doc_grams", grams("doc_words", gram))
        .withColumn("item_grams", grams("item_words", gram))
        .withColumn("item_spans", F.transform(F.sequence(F.lit(1), F.size("item_words") - (span - 1)), lambda i: F.array_join(F.slice("item_words", i, span), " ")))
    )
    last = F.size("doc_words") - span
    common = F.filter(F.transform("doc_grams", lambda h, i: F.when(F.array_contains("item_grams", h), i)), lambda i: i.isNotNull())
    starts = F.array_distinct(F.flatten(F.transform(common, lambda i: F.filter(
        F.sequence(i - (span - gram), i), lambda s: (s >= 0) & (s <= last)
    ))))
    shared = F.filter(starts, lambda s: F.array_contains("item_spans", F.array_join(F.slice("doc_words", s + 1, span), " ")))
    return rows.select("doc_id", "item_id", F.explode(shared).alias("start"), F.lit(span).alias("words"))


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """For each document: doc_id, n_words, n_hit (words inside shared spans), items (sorted ids as text).

    A document without words, or that shares nothing, has no items.
    """
    hits = benchmark_hits(docs, items).groupBy("doc_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set(F.sequence("start", F.expr("start + words - 1")))))).cast("long").alias("n_hit"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
    )
    return docs.select("doc_id", F.size(words("text", exact=False)).cast("long").alias("n_words")).join(bounded_broadcast(hits), "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )
