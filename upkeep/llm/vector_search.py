"""Approximate nearest neighbours by cosine with a forest of hash prefixes.

Every task indexes its vectors in forests of a bounded size.  A tree is a sorted array of 60-bit strings, each bit the side of a random plane
on which a vector lies, so vectors that share a prefix are neighbours in the array.  A search descends every tree to the longest prefix that
the query shares with a vector, then ascends in all trees at once, bit by bit, until enough candidates share the prefix.  How many are
enough, each forest finds out itself by comparing a few of its searches with exact ones.  Candidates are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from upkeep.llm.common import checkpointed

TREES = 12
BITS = 60
#: Vector components in one forest.
FOREST_VALUES = 1 << 23
#: Bytes of query vectors that are searched in one go; larger query sets take several.
QUERY_BYTES = 32 << 20
#: Searches that a forest compares with exact ones, and the share of neighbours that they must find.
TRIALS = 64
RECALL = 0.97
#: A search takes at least this many entries of all trees, so tables of few vectors are searched whole.
LEAST_ENTRIES = 1000


class Forest:
    """Sorted hash strings of unit vectors."""

    def __init__(self, vectors: np.ndarray):
        planes = np.random.default_rng(vectors.shape[1]).normal(size=(TREES, vectors.shape[1], BITS)).astype(np.float32)
        self.vectors, self.planes, self.enough = vectors, planes, 1
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        weights = np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64)
        return np.stack([((vectors @ p > 0) * weights).sum(axis=1, dtype=np.uint64) for p in self.planes])

    def ranges(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the vectors that share each prefix length with a query start and end: [length, tree, query]."""
        strings = self.strings(queries)
        deepest = min(BITS, len(self.vectors).bit_length() + 8)  # longer prefixes rarely tell vectors apart
        starts, ends = (np.zeros((deepest + 1, TREES, len(queries)), np.int64) for _ in range(2))
        for length in range(deepest + 1):
            rest = np.uint64(BITS - length)
            first = strings >> rest << rest
            last = first + ((np.uint64(1) << rest) - np.uint64(1))
            for tree in range(TREES):
                starts[length, tree] = np.searchsorted(self.sorted[tree], first[tree])
                ends[length, tree] = np.searchsorted(self.sorted[tree], last[tree], "right")
        return starts, ends

    def calibrate(self, trials: np.ndarray, k: int) -> None:
        """Set how many candidates are enough to find RECALL of the k nearest vectors of the trial queries."""
        starts, ends = self.ranges(trials)
        near = np.argsort(-(trials @ self.vectors.T), axis=1, kind="stable")[:, :k]
        places = np.argsort(self.order, axis=1)[:, near]  # [tree, query, neighbour]
        shared = ((places >= starts[..., None]) & (places < ends[..., None])).any(axis=1).sum(axis=0) - 1  # longest prefix in any tree
        held = (ends - starts).sum(axis=1)
        self.enough = max(LEAST_ENTRIES, int(np.quantile(held[shared, np.arange(len(trials))[:, None]], RECALL, method="higher")))

    def search(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """The candidates of each query."""
        starts, ends = self.ranges(queries)
        held = (ends - starts).sum(axis=1)
        length = np.maximum((held >= self.enough).sum(axis=0) - 1, 0)
        for q, stop in enumerate(length.tolist()):
            if stop == 0:
                yield np.arange(len(self.vectors))
                continue
            found = np.zeros(len(self.vectors), bool)
            for tree in range(TREES):
                found[self.order[tree, starts[stop, tree, q]:ends[stop, tree, q]]] = True
            yield np.flatnonzero(found)


def usable(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, vectors in double precision) of a batch (id, vector), for each length of its vectors.

    Leaves out rows without an id and vectors that are null, empty or zero or hold null or non-finite components.
    """
    ids, lists = batch.column(0), batch.column(1)
    sizes = np.asarray(lists.value_lengths().fill_null(0))
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(sizes) - sizes
    known = ~np.asarray(ids.is_null())
    numbers = ids.fill_null(0).to_numpy()
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero((sizes == size) & known)
        vectors = values[starts[rows][:, None] + np.arange(size)]
        good = np.isfinite(vectors).all(axis=1) & (vectors != 0).any(axis=1)
        yield numbers[rows[good]], vectors[good]


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _nearest(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query, ids, cosines) of at least the k nearest vectors found for each query, its own id left out."""
    order = np.argsort(ids, kind="stable")
    ids, units = ids[order], _unit(vectors[order])
    # Copies of a vector have equal cosines, so only the k + 1 smallest ids of each can be in a result.
    _, first, copy = np.unique(units.view(np.dtype((np.void, units.shape[1] * 8))).ravel(), return_index=True, return_inverse=True)
    by_copy = np.argsort(copy, kind="stable")
    bounds = np.searchsorted(copy[by_copy], np.arange(len(first) + 1))
    distinct = units[first]
    forest = Forest(distinct.astype(np.float32))
    targets = _unit(queries)
    short = targets.astype(np.float32)
    forest.calibrate(short[np.linspace(0, len(short) - 1, min(TRIALS, len(short))).astype(int)], min(k + 1, len(distinct)))  # a query may find itself
    for query, target, quick, candidates in zip(query_ids, targets, short, forest.search(short)):
        if len(candidates) > 4 * k + 16:  # a safe margin for single precision
            rough = forest.vectors[candidates] @ quick
            least = np.partition(rough, -(k + 1))[-(k + 1)] - 1e-5
            candidates = candidates[rough >= least]
        cosines = (distinct[candidates] * target).sum(axis=1)
        keep = np.argsort(-cosines, kind="stable")
        keep = keep[cosines[keep] >= cosines[keep[min(k, len(keep) - 1)]]]
        found = [by_copy[bounds[c]:min(bounds[c] + k + 1, bounds[c + 1])] for c in candidates[keep]]
        scores = np.repeat(cosines[keep], [len(f) for f in found])
        near = ids[np.concatenate(found)]
        other = near != query
        best = np.lexsort((near[other], -scores[other]))[:k]
        yield query, near[other][best], scores[other][best]


def nearest_vectors(queries: DataFrame, rows: DataFrame, k: int = 5) -> DataFrame:
    """The k nearest of ``rows`` (id long, vector array) to each of ``queries`` (same columns), by cosine.

    Returns (query_id, rank int, id, score double), nearest first; equal cosines rank by ascending id.  A query never finds its own id, and an id
    that occurs more than once is found once.  Vectors are compared with those of equal length only.  Vectors that are null, zero or empty or hold a
    null or non-finite component, and rows without an id, take no part.

    Queries are read in blocks of bounded size; each block is searched in all rows.
    """
    spark = rows.sparkSession
    queries = checkpointed(queries.toDF("id", "vector").where("id is not null and size(vector) > 0"))
    parts = 1 + 8 * (queries.agg(F.sum(F.size("vector"))).first()[0] or 0) // QUERY_BYTES
    schema, results = "query_id long, id long, score double", []
    for part in range(parts):
        wanted: dict[int, list] = {}
        for batch in queries.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow().to_batches():
            for ids, vectors in usable(batch):
                wanted.setdefault(vectors.shape[1], []).append((ids, vectors))
        asked = {size: tuple(map(np.concatenate, zip(*blocks))) for size, blocks in wanted.items()}

        def search(batches: Iterator[pa.RecordBatch], asked=asked) -> Iterator[pa.RecordBatch]:
            held: dict[int, list] = {}

            def answers(size: int) -> Iterator[pa.RecordBatch]:
                ids, vectors = map(np.concatenate, zip(*held.pop(size)))
                if size in asked and len(ids):
                    found = list(_nearest(ids, vectors, *asked[size], k))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]), pa.int64()),
                        pa.array(np.concatenate([i for _, i, _ in found]), pa.int64()), pa.array(np.concatenate([s for _, _, s in found]), pa.float64()),
                    ], ["query_id", "id", "score"])

            for batch in batches:
                for ids, vectors in usable(batch):
                    held.setdefault(vectors.shape[1], []).append((ids, vectors))
                    if sum(len(i) for i, _ in held[vectors.shape[1]]) >= FOREST_VALUES / vectors.shape[1]:
                        yield from answers(vectors.shape[1])
            for size in list(held):
                yield from answers(size)

        found = rows.toDF("id", "vector").mapInArrow(search, schema).groupBy("query_id", "id").agg(F.max("score").alias("score"))
        place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
        results.append(found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "id", "score"))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found
