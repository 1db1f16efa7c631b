"""Ranked lexical search: the best documents for each of a set of query texts.

Two passes.  The first keeps, for each document, its length and how often it holds the terms that any query asks for, in a scratch
table from which the corpus-wide counts follow.  The second scores blocks of documents term at a time: a query's terms are taken from the
rarest to the most frequent, and a document gets an accumulator when it first holds one.  As soon as all terms that are left could
together not lift a new document to the query's k-th best partial score, no further accumulators are created, and the frequent terms only
update those that exist.  Scores are exact.  Each task returns its k best documents of a query, and the best of these are the result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from upkeep.llm.common import checkpointed, scratch

#: Bytes of query texts that are searched in one go; larger query sets take several.
QUERY_BYTES = 16 << 20
#: Postings held by a task at a time.
BLOCK_POSTINGS = 4_000_000

#: A term is a run of ASCII letters and digits and of all characters beyond ASCII.  Only A to Z are lower-cased.
_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8, repeats included."""
    return text.encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split() if text else []


def _postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, tfs): a document's number of terms, and the known terms it holds with their occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.get
        for batch in batches:
            lengths, ends, ids, tfs = [], [0], [], []
            for text in batch.column("text"):
                found = terms(text.as_py())
                lengths.append(len(found))
                for term, tf in Counter(found).items():
                    number = known(term)
                    if number is not None:
                        ids.append(number)
                        tfs.append(tf)
                ends.append(len(ids))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, t)) for v, t in ((ids, pa.int32()), (tfs, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), *lists], ["doc_id", "n", "terms", "tfs"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n long, terms array<int>, tfs array<long>")


def best_documents(query: list[tuple[int, int]], postings: dict[int, tuple[np.ndarray, np.ndarray]], docs: int, k: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the k best of a query, and their exact scores.

    ``query`` holds (term, factor) from the rarest term on; ``postings`` the ascending documents of a term and their values.
    A document's score is the sum of factor times value.  Documents below ``floor``, the k-th best score known so far, may be left out.
    """
    held = [(factor, *postings[term]) for term, factor in query if term in postings]
    bounds = [factor * int(values.max()) for factor, _, values in held]
    left, scores, survivors = sum(bounds), np.zeros(docs, np.int64), None
    for (factor, where, values), bound in zip(held, bounds):
        if survivors is None:
            reached = scores[scores > 0]
            kth = max(floor, int(np.partition(reached, -k)[-k]) if len(reached) >= k else 0)
            if left < kth:
                survivors = np.flatnonzero(scores)
        if survivors is None:
            scores[where] += factor * values
        else:
            at = np.minimum(np.searchsorted(where, survivors), len(where) - 1)
            hit = where[at] == survivors
            scores[survivors[hit]] += factor * values[at[hit]]
        left -= bound
    found = np.flatnonzero(scores)
    if len(found) > k:
        found = found[scores[found] >= np.partition(scores[found], -k)[-k]]
    return found, scores[found]


def _search(counted: DataFrame, queries: list[tuple[int, list[tuple[int, int]]]], norm: tuple[int, int], k: int) -> DataFrame:
    """The k best documents of each query among those of every task: (item, doc_id, score)."""
    documents, total = norm

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column("terms").flatten())
            if size >= BLOCK_POSTINGS:
                yield pa.Table.from_batches(held).combine_chunks()
                held, size = [], 0
        if held:
            yield pa.Table.from_batches(held).combine_chunks()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: [] for item, _ in queries}
        for block in blocks(batches):
            column = {name: block.column(name).combine_chunks() for name in block.column_names}
            ids, n = column["doc_id"].to_pylist(), column["n"].to_numpy()
            m = 100 - 25 + 25 * n * documents // total
            sizes = np.diff(column["terms"].offsets.to_numpy())
            where, tf = np.repeat(np.arange(len(n)), sizes), column["tfs"].flatten().to_numpy()
            values = 1_000_000_000 * tf // (1000 * tf + 12 * m[where])
            term = column["terms"].flatten().to_numpy()
            order = np.argsort(term, kind="stable")
            term, where, values = term[order], where[order], values[order]
            cuts = np.flatnonzero(np.diff(term, prepend=-1))
            postings = {int(term[a]): (where[a:b], values[a:b]) for a, b in zip(cuts, [*cuts[1:], len(term)])}
            for item, query in queries:
                rows = best[item]
                found, scores = best_documents(query, postings, len(n), k, rows[-1][0] if len(rows) == k else 0)
                rows += [(score, ids[i]) for i, score in zip(found.tolist(), scores.tolist())]
                rows.sort(key=lambda row: (-row[0], row[1] is None, row[1]))
                del rows[k:]
        rows = [(item, doc, score) for item, found in best.items() for score, doc in found]
        columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.int64(), pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])

    return counted.where("size(terms) > 0").mapInArrow(search, "item int, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The k documents (doc_id, text) with the highest scores above 0 for each item (item_id, text).

    Returns (item_id, rank int, doc_id long, score long); equal scores rank by ascending doc_id, a null one last.  A term in df of N documents
    with any term weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``, and its occurrences count less the more there are and the longer
    the document is.  Null and empty texts hold no terms: such documents are never found, and such items find nothing.  Equal
    documents are ranked side by side.  Several texts of one item_id are one item.  Other columns of either table are ignored.

    Queries are read in blocks of bounded size; each block is searched in all documents.
    """
    spark = docs.sparkSession
    items = checkpointed(items.groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_set("text")), " ").alias("text")))
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    results = []
    for part in range(parts):
        wanted = [(r.item_id, Counter(terms(r.text))) for r in items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()]
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*[w for _, w in wanted])))}
        with scratch(spark) as keep:
            counted = keep(_postings(docs, vocabulary))
            documents, total = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
            df = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # a row for each query term
            weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * count + 1))) for t, count in df.items()}
            queries = []
            for number, (_, asked) in enumerate(wanted):
                own = sorted((df[t], t, times) for t, times in ((vocabulary[word], times) for word, times in asked.items()) if t in df)
                queries.append((number, [(t, weight[t] * times) for _, t, times in own if weight[t]]))
            names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(wanted)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
            place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
            top = _search(counted, queries, (documents, total), k).withColumn("rank", place).where(F.col("rank") <= k)
            results.append(checkpointed(top.join(names, "item").select("item_id", "rank", "doc_id", "score")))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found
