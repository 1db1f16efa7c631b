"""Byte-balanced shards of indivisible groups by Karmarkar-Karp differencing.

Rows that must stay together (here: equal texts) form a group.  Groups are dealt by hash into a fixed
number of units, and a unit is never split.  Only the units' sizes, at most ``UNITS`` numbers at any
size of the input, reach the differencing: it starts with one partial partition for each unit and again
and again combines the two with the largest spread, the heaviest shard of one with the lightest
of the other.  That leaves shards that differ by far less than one unit, unless one group alone is larger than
a shard should be.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


UNITS = 1 << 15
ROWS_PER_BLOCK = 200_000


def differencing(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item, by k-way Karmarkar-Karp differencing.

    A partial partition is a list of (bytes above its lightest shard, tree of items), heaviest first.
    """
    if not sizes:
        return []
    partial = [(-s, i, [(s, i)] + [(0, None)] * (shards - 1)) for i, s in enumerate(sizes)]
    heapq.heapify(partial)
    serial = len(sizes)
    while len(partial) > 1:
        _, _, a = heapq.heappop(partial)
        _, _, b = heapq.heappop(partial)
        merged = sorted(((x[0] + y[0], (x[1], y[1])) for x, y in zip(a, reversed(b))), key=lambda p: -p[0])
        least = merged[-1][0]
        merged = [(s - least, tree) for s, tree in merged]
        heapq.heappush(partial, (-merged[0][0], serial, merged))
        serial += 1
    shard_of = [0] * len(sizes)
    for shard, (_, tree) in enumerate(partial[0][2]):
        rest = [tree]
        while rest:
            node = rest.pop()
            if isinstance(node, tuple):
                rest += node
            elif node is not None:
                shard_of[node] = shard
    return shard_of


def balanced_shards(rows: DataFrame, size: str, group: Column, shards: int = 8, order: str | None = None) -> DataFrame:
    """Add shard (0 to ``shards`` - 1) and slot, the row's place in its shard, gapless from 0.

    ``size`` is a column of byte sizes (null counts as 0).  Rows with an equal ``group`` share a shard, and so
    do rows whose group is null.  ``order`` is a column that orders the slots within blocks of a shard; ties may be
    placed either way.  An empty table gives an empty result.  Columns named shard or slot are replaced.
    """
    units = rows.withColumn("_unit", F.pmod(F.xxhash64(group), F.lit(UNITS)).cast("int"))
    sums = units.groupBy("_unit").agg(F.sum(F.coalesce(size, F.lit(0))).cast("long").alias("bytes"), F.count("*").alias("rows")).orderBy("_unit").collect()
    shard_of = differencing([r.bytes for r in sums], shards)
    deal = rows.sparkSession.createDataFrame([(r._unit, s) for r, s in zip(sums, shard_of)], "_unit int, shard int")
    replaced = [c for c in ("shard", "slot") if c != order]
    dealt = units.drop(*replaced).join(F.broadcast(deal), "_unit").drop("_unit")  # at most UNITS rows
    blocks = 1 + sum(r.rows for r in sums) // ROWS_PER_BLOCK
    return numbered(dealt, "shard", blocks, order)


def numbered(rows: DataFrame, part: str, blocks: int, order: str | None = None) -> DataFrame:
    """Add slot: 0, 1, 2 ... within each ``part``, counted in blocks so that no task holds a whole part."""
    keys = [F.col(order)] if order else [F.xxhash64(*[c for c in rows.columns])]
    spread = rows.withColumn("_block", F.pmod(F.xxhash64(*keys), F.lit(blocks)).cast("int"))
    counts = spread.groupBy(part, "_block").count()
    before = Window.partitionBy(part).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(part, "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(part, "_block").orderBy(*keys)
    return (
        spread.withColumn("_place", F.row_number().over(inside))
        .join(offsets, [part, "_block"])
        .withColumn("slot", (F.col("_before") + F.col("_place") - 1).cast("long"))
        .drop("_block", "_before", "_place")
    )


def write_shards(rows: DataFrame, folder: str, order: str = "slot") -> None:
    """Write rows that carry shard and slot to a new folder, ``shard=N`` for each shard, in blocks of slots."""
    block = F.floor(F.col(order) / ROWS_PER_BLOCK)
    rows.repartition("shard", block).sortWithinPartitions("shard", order).write.partitionBy("shard").parquet(folder)
