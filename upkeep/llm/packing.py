"""Packing documents into training sequences of a fixed length, best fit first.

A sequence never holds two pieces of one source or of one cluster of duplicates.  Documents are dealt at random into groups of
bounded size, and each group is packed by one task: pieces go from long to short, each into the open sequence whose remaining
room fits it most tightly among those without a conflict.  Open sequences are kept in order of their remaining room, with bitmaps of the
sources and clusters they hold, and the search moves on to the next larger room until a sequence is compatible.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_ROWS = 4096

SCHEMA = "bin long, position int, doc_id long, first_token long, tokens long, bin_tokens long"


def best_fit(pieces: list[tuple[int, int, int]], capacity: int) -> list[int]:
    """The sequence of each piece (length, source bits, cluster bits), in order from long to short.

    Room, then age, orders the open sequences, so ties go to the older one.  Full sequences are closed.
    """
    rooms: list[tuple[int, int]] = []
    held: list[tuple[int, int]] = []
    placed = [0] * len(pieces)
    for n in sorted(range(len(pieces)), key=lambda i: -pieces[i][0]):
        length, source, cluster = pieces[n]
        at = bisect_left(rooms, (length, -1))
        while at < len(rooms):
            sources, clusters = held[rooms[at][1]]
            if not (sources & source or clusters & cluster):
                break
            at += 1
        if at < len(rooms):
            room, where = rooms.pop(at)
        else:
            room, where = capacity, len(held)
            held.append((0, 0))
        placed[n] = where
        held[where] = (held[where][0] | source, held[where][1] | cluster)
        if room > length:
            insort(rooms, (room - length, where))
    return placed


def pack_documents(docs: DataFrame, capacity: int, groups: int) -> DataFrame:
    """Pack rows (doc_id long, tokens long, source string, cluster long) into sequences of ``capacity`` tokens.

    A document longer than a sequence is cut into full sequences and a rest, so no token is lost.  One without tokens takes a place
    in a sequence of its group with length 0.  A null source or cluster conflicts with nothing.  Pieces of equal length are
    placed by doc_id, compared as text.  Returns SCHEMA: for every piece its
    sequence and place, the token of the document it starts with, its length, and the tokens of the whole sequence.
    """

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        bits: dict[tuple[str, object], int] = {}
        bit = lambda kind, value: 0 if pd.isna(value) else 1 << bits.setdefault((kind, value), len(bits))
        rows, pieces = [], []
        frame = frame.sort_values(list(frame.columns))  # the same sequences whatever order the rows come in
        for doc, tokens, source, cluster in zip(frame.doc_id, frame.tokens, frame.source, frame.cluster):
            own = bit("source", source), bit("cluster", cluster)
            for start in range(0, max(tokens, 1), capacity):
                rows.append((doc, start, min(capacity, tokens - start)))
                pieces.append((rows[-1][2], *own))
        out = pd.DataFrame(rows, columns=["doc_id", "first_token", "tokens"])
        out["bin"] = best_fit(pieces, capacity)
        out = out.sort_values("bin", kind="stable")
        out["position"] = out.groupby("bin").cumcount()
        out["bin_tokens"] = out.groupby("bin").tokens.transform("sum")
        out["bin"] += int(frame.group.iloc[0]) << 32
        return out[[c.split()[0] for c in SCHEMA.split(", ")]]

    group = F.pmod(F.xxhash64("doc_id", "cluster"), F.lit(groups))
    rows = docs.select(F.col("doc_id").cast("string"), F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"), "source", F.col("cluster").cast("string"), group.alias("group"))
    packed = rows.groupBy("group").applyInPandas(pack, SCHEMA.replace("doc_id long", "doc_id string"))  # pandas would round ids beside nulls
    return packed.withColumn("doc_id", F.col("doc_id").cast("long"))
