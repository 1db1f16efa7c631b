"""Near-duplicate documents: all pairs whose word shingles have a Jaccard similarity of 0.8 or more, joined exactly.

Two sets that similar differ in few members: at most a ninth of their summed sizes.  So the universe of shingle hashes
is cut into more segments than that, a number fixed for each band of sizes.  Members that differ touch at most one segment each, and
at least one segment that is not empty must hold the same subset in both.  That gives three steps.

1. Every set emits a key for each of its subsets.  A set with more unshared keys than its allowed differences
   has no partner and is done.  Most documents end here, and what travels is two numbers a key.  Those that stay are tried
   again with a segment for each member, which also finds sets that share only a long passage.
2. What is left also indexes the one-deletion neighbourhoods of some segments.  A segment without a near match
   counts for two differences.  What is still missing is allocated to the set's cheapest shared keys, those that the fewest sets have.
3. Candidates of these keys are verified on the whole sets.  A set is first compared with the most central member it meets.
   Only sets that are then still in different groups are compared with each other, and only if two lower bounds of their
   difference leave room for a match: the members that either has alone, and the bits in which their parity sketches differ.  So
   a group of thousands of copies costs about one comparison a member, and no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window
from xxhash import xxh3_64_intdigest

from upkeep.llm.common import bounded_broadcast, checkpointed, chunks, scratch

SHINGLE = 5
#: Upper set sizes of the bands.
BANDS = np.unique((1.7 ** np.arange(1, 48)).astype(np.int64))
#: Sets up to this size get so many segments that each member has its own.
SMALL = 64
#: 64-bit words of a parity sketch.
SKETCH = 16
NEIGHBOURHOODS = 4  # one segment in so many is indexed with its one-deletion neighbourhood

_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _ODD[1]
    x = (x ^ (x >> np.uint64(27))) * _ODD[2]
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the different five-word shingles of a text.

    A to Z are lower-cased, and words are runs of anything but ASCII white space.  Fewer than five words make one shingle; no words make none.
    """
    words = text.encode("utf-8", "replace").lower().split() if isinstance(text, str) else []
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = total * _ODD[0] + hashes[k:len(hashes) - width + 1 + k]
    return np.unique(_mix(total))


def segments(band: np.ndarray) -> np.ndarray:
    """Segments of a band: over a quarter of its largest size, so that enough of them are not empty."""
    size = BANDS[band]
    return np.where(size <= SMALL, 1 << 16, (size * 0.27).astype(np.int64) + 16)


def bands(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For set sizes: their band, whether smaller partners can lie in the band below, and the differences allowed in each."""
    own = np.searchsorted(BANDS, sizes)
    below = BANDS[np.maximum(own - 1, 0)]
    reaches = (own > 0) & (5 * below >= 4 * sizes)
    return own, reaches, sizes // 4, (below + sizes) // 9


def subset_keys(sets: list[np.ndarray], neighbourhoods: bool = False) -> dict[str, np.ndarray]:
    """Keys of all non-empty segments, in the own band and, where partners can lie there, the one below.

    Returns arrays: key, owner (index of the set), lower (in the band below).  With ``neighbourhoods`` also segment and kind: 0 for a
    subset, 1 for a subset of a segment that has its neighbourhood indexed, 2 for a key of such a neighbourhood (the subset itself, or it without one member).
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    own, reaches, _, _ = bands(sizes)
    members = np.concatenate([*sets, np.zeros(0, np.uint64)])
    holder = np.repeat(np.arange(len(sets)), sizes)
    found: dict[str, list] = {"key": [], "owner": [], "lower": [], "segment": [], "kind": []}
    for lower in (False, True):
        mine = reaches[holder] if lower else np.ones(len(holder), bool)
        x, owner = members[mine], holder[mine]
        if not len(x):
            continue
        band = own[owner] - lower
        segment = (_mix(x ^ _ODD[3]) % segments(band).astype(np.uint64)).astype(np.int64)
        order = np.lexsort((segment, owner))
        x, owner, segment, band = _mix(x[order] + _ODD[0]), owner[order], segment[order], band[order]
        first = np.flatnonzero(np.append(True, (segment[1:] != segment[:-1]) | (owner[1:] != owner[:-1])))
        sums = np.add.reduceat(x, first)
        salt = _mix((band[first].astype(np.uint64) << np.uint64(40)) + segment[first].astype(np.uint64))
        full = _mix(sums ^ salt)
        near = segment[first] % NEIGHBOURHOODS == 0 if neighbourhoods else np.zeros(len(first), bool)
        parts = [(full, owner[first], segment[first], near.astype(np.int8))]
        if neighbourhoods:
            run = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(x))))
            some = near[run]
            less = _mix((sums[run[some]] - x[some]) ^ salt[run[some]] ^ _ODD[1])
            same = _mix(sums[near] ^ salt[near] ^ _ODD[1])
            for keys, runs in ((less, run[some]), (same, np.flatnonzero(near))):
                parts.append((keys, owner[first][runs], segment[first][runs], np.full(len(keys), 2, np.int8)))
        for key, who, where, kind in parts:
            for name, values in zip(found, (key, who, np.full(len(key), lower), where, kind)):
                found[name].append(values)
    kinds = {"key": np.uint64, "owner": np.int64, "lower": bool, "segment": np.int64, "kind": np.int8}
    return {k: np.concatenate(v) if v else np.zeros(0, kinds[k]) for k, v in found.items()}


def _digests(sets: list[np.ndarray]) -> np.ndarray:
    """Two 64-bit digests of each set."""
    return np.array([(int(_mix(s).sum()), int(_mix(s ^ _ODD[2]).sum())) for s in sets], np.uint64).reshape(-1, 2).astype(np.int64)


def parity_sketch(members: np.ndarray) -> np.ndarray:
    """SKETCH words whose bits say whether an odd number of members hash to them.

    A member that only one of two sets has changes one bit, so their sketches differ in no more bits than the sets do in members.
    """
    odd = np.bincount((_mix(members ^ _ODD[0]) % np.uint64(64 * SKETCH)).astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in chunks(frames, "text"):
        sets = [shingles(t) for t in frame.text]
        digests, sizes = _digests(sets), np.array([len(s) for s in sets], np.int64)
        _, reaches, own, below = bands(sizes)
        yield pd.DataFrame({"doc_id": frame.doc_id, "n_shingles": sizes, "digest": digests[:, 0], "check": digests[:, 1], "most_own": own, "most_lower": np.where(reaches, below, -1)})


def _keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """48 bits of each key, so that the shuffle is small; two keys that agree by chance only keep a set in play.

    slot is twice the doc_id, plus 1 for keys of the band below.
    """
    for frame in chunks(frames, "text"):
        keys = subset_keys([shingles(t) for t in frame.text])
        yield pd.DataFrame({"key": (keys["key"] >> np.uint64(16)).astype(np.int64), "slot": frame.doc_id.to_numpy(np.int64)[keys["owner"]] * 2 + keys["lower"]})


def _members(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in chunks(frames, "text"):
        sets = [shingles(t) for t in frame.text]
        yield pd.DataFrame({"id": frame.doc_id, "members": [s.astype(np.int64) for s in sets], "sketch": [parity_sketch(s) for s in sets]})


def _near_keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for whole in frames:
        for start in range(0, len(whole), 128):
            frame = whole.iloc[start:start + 128]
            keys = subset_keys([np.asarray(m).astype(np.uint64) for m in frame.members], neighbourhoods=True)
            yield pd.DataFrame({"key": keys["key"].astype(np.int64), "id": frame.id.to_numpy()[keys["owner"]], **{k: keys[k] for k in ("lower", "segment", "kind")}})


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): a row (node, component) for each linked node; component is its smallest node."""
    both = checkpointed(links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct())
    labels = checkpointed(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("component")).withColumnRenamed("a", "node"))
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, F.col("node") == F.col("a")).select("node", "component", F.least("component", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("far"))
        step = checkpointed(lower.join(jump, "next").select("node", F.col("far").alias("component"), (F.col("far") != F.col("component")).alias("moved")))
        labels = step.drop("moved")
        if step.where("moved").isEmpty():
            return labels


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("members").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("members").alias("y"))
    both, common = F.size("x") + F.size("y"), F.size(F.array_intersect("x", "y"))
    return pairs.join(left, "a").join(right, "b").where(100 * common >= 80 * (both - common)).select("a", "b")


def _probes(segments: DataFrame, limits: DataFrame) -> DataFrame:
    """Allocate each set's missing differences to its cheapest shared keys; returns the chosen (key, id).

    A segment without a near match counts for two differences, one whose subset no other set has for one.
    """
    slot = ["id", "lower"]
    free = F.when(F.col("near") == 1, 2).when(F.col("sets") == 1, 1).otherwise(0)
    unmatched = segments.groupBy(*slot).agg(F.sum(free).alias("free"))
    missing = limits.join(unmatched, slot).select(*slot, (F.col("most") + 1 - F.col("free")).alias("missing")).where("missing > 0")
    cheapest = Window.partitionBy(*slot).orderBy("sets", "key")
    shared = segments.where("sets > 1").join(missing, slot)
    return shared.withColumn("place", F.row_number().over(cheapest)).where("place <= missing").select("key", "id")


def _links(sets: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links (a, b) between similar sets (id, members) that connect all that similarity connects."""
    own, lower = F.col("most_own").alias("most"), F.col("most_lower").alias("most")
    limits = sets.select("id", F.lit(False).alias("lower"), own).union(sets.select("id", F.lit(True), lower).where("most >= 0"))
    keys = sets.select("id", "members").mapInPandas(_near_keys, "key long, id long, lower boolean, segment int, kind byte")
    counted = keys.withColumn("sets", F.count("*").over(Window.partitionBy("key")))
    subset = F.max(F.when(F.col("kind") < 2, F.struct("sets", "key")))
    segments = keep(counted.groupBy("id", "lower", "segment").agg(subset.alias("subset"), F.max(F.when(F.col("kind") == 2, F.col("sets"))).alias("near")).select("id", "lower", "subset.*", "near"))
    chosen = keep(_probes(segments, limits))
    met = keep(segments.where("sets > 1").select("key", "id", "sets").join(chosen.select("key").distinct(), "key", "left_semi"))

    central = met.groupBy("id").agg(F.sum("sets").alias("weight"))
    hubs = met.join(central, "id").groupBy("key").agg(F.max(F.struct("weight", "id")).alias("hub"))
    first = (
        chosen.join(hubs, "key").where("id != hub.id").groupBy("id", "hub").count()
        .groupBy("id").agg(F.max(F.struct("count", "hub")).alias("best")).select(F.col("id").alias("a"), F.col("best.hub.id").alias("b"))
    )
    links = keep(_verified(first, sets))

    groups = components(links)
    words = range(SKETCH)
    known = bounded_broadcast(
        sets.select("id", F.size("members").alias("size"), "alone", *[F.col("sketch")[k].alias(f"w{k}") for k in words])
        .join(groups, F.col("id") == F.col("node"), "left").withColumn("group", F.coalesce("component", "id")).drop("node", "component"),
        100_000,
    )
    grouped = lambda rows: rows.select("key", "id").join(known, "id")
    # At each key all but the largest group are compared with everything, so the largest is never compared with itself.
    sizes = grouped(met).groupBy("key", "group").count()
    largest = keep(sizes.groupBy("key").agg(F.max_by("group", F.struct("count", "group")).alias("largest"), F.count("*").alias("groups")).where("groups > 1").drop("groups"))
    inside, probes = [grouped(rows).join(largest, "key").withColumn("minor", F.col("group") != F.col("largest")).drop("largest") for rows in (met, chosen)]
    others = inside.select("key", *[F.col(c).alias(f"met_{c}") for c in inside.columns if c != "key"])
    differing = sum(F.bit_count(F.col(f"w{k}").bitwiseXOR(F.col(f"met_w{k}"))) for k in words)
    room = F.col("size") + F.col("met_size")
    possible = (F.col("group") != F.col("met_group")) & (9 * (F.col("alone") + F.col("met_alone")) <= room) & (9 * differing <= room)
    across = (
        probes.join(others.where("met_minor"), "key").where(possible)
        .union(probes.where("minor").join(others.where("not met_minor"), "key").where(possible))
        .select(F.least("id", "met_id").alias("a"), F.greatest("id", "met_id").alias("b")).distinct()
    )
    return links.union(_verified(across, sets))


def _alone(sets: DataFrame) -> DataFrame:
    """(id, alone): members that no other set has, for the sets with no more of them than differences allowed.

    This is the finest partition, a segment for each member.
    """
    unshared = sets.select("id", F.explode("members").alias("member")).groupBy("member").agg(F.min("id").alias("id"), F.max("id").alias("last")).where("id = last")
    counts = sets.select("id", "most_own").join(unshared.groupBy("id").agg(F.count("*").alias("alone")), "id", "left")
    return bounded_broadcast(counts.select("id", F.coalesce("alone", F.lit(0)).alias("alone"), "most_own").where("alone <= most_own").drop("most_own"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """For each row of (doc_id long, text string): doc_id, n_shingles, component_id.

    component_id is the smallest doc_id that links of similarity 0.8 or more reach; a document without words is linked with nothing.
    doc_id must be unique and within 62 bits; rows with a null doc_id come back with nulls.
    """
    texts, exact = docs.select("doc_id", "text"), ["digest", "check", "n_shingles"]
    named = texts.where("doc_id is not null")
    with scratch(docs.sparkSession) as keep:
        sized = keep(named.mapInPandas(_sets, "doc_id long, n_shingles long, digest long, check long, most_own long, most_lower long"))
        copied = sized.where("n_shingles > 0").groupBy(*exact).agg(F.min("doc_id").alias("id"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
        copies = bounded_broadcast(sized.join(copied, exact).where("doc_id != id").select("doc_id", "id"))
        different = named.join(copies, "doc_id", "left_anti")

        unshared = (
            different.mapInPandas(_keys, "key long, slot long")
            .groupBy("key").agg(F.min("slot").alias("slot"), F.max("slot").alias("last"))
            .where("slot = last").groupBy("slot").agg(F.count("*").alias("unshared"))
        )
        by_doc = unshared.groupBy(F.shiftright("slot", 1).alias("doc_id")).agg(
            F.sum(F.when(F.col("slot") % 2 == 0, F.col("unshared"))).alias("own"), F.sum(F.when(F.col("slot") % 2 != 0, F.col("unshared"))).alias("below")
        )
        candidates = sized.where("n_shingles > 0").join(copies, "doc_id", "left_anti").join(by_doc, "doc_id", "left")
        open_sets = bounded_broadcast(candidates.where(
            (F.coalesce("own", F.lit(0)) <= F.col("most_own")) | (F.coalesce("below", F.lit(0)) <= F.col("most_lower"))
        ).select(F.col("doc_id").alias("id"), "most_own", "most_lower"))

        members = named.join(open_sets.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").mapInPandas(_members, "id long, members array<long>, sketch array<long>")
        sets = keep(members.join(open_sets, "id"))
        groups = components(_links(sets.join(_alone(sets), "id"), keep))
        result = (
            sized.select("doc_id", "n_shingles").join(copies, "doc_id", "left").withColumn("node", F.coalesce("id", "doc_id"))
            .join(groups, "node", "left").select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
        )
        return checkpointed(result.union(texts.where("doc_id is null").select("doc_id", F.lit(None).cast("long"), F.lit(None).cast("long"))))
