"""Ordered scans split into buckets, so no single key becomes one window partition.

A window over a whole key (one machine's history, one signal) puts every row
of that key into one task.  These helpers run the window per ``(key, bucket)``
and carry what crosses a bucket boundary through a small table with one row
per bucket, whose own window is cheap even for the busiest key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def _same(cols: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return cond


def bucketed_next(df: DataFrame, keys: Sequence[str], bucket: str, order: str, out: str) -> DataFrame:
    """Add ``out``: the next ``order`` value within ``keys`` (null after the last row).

    Buckets must increase with ``order``.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, bucket).orderBy(order)
    firsts = (df.groupBy(*keys, bucket).agg(F.min(order).alias("_bfirst"))
              .withColumn("_bnext", F.lead("_bfirst").over(Window.partitionBy(*keys).orderBy(bucket)))
              .drop("_bfirst"))
    return (df.withColumn("_inext", F.lead(order).over(w))
            .join(firsts, keys + [bucket], "left")
            .withColumn(out, F.coalesce(F.col("_inext"), F.col("_bnext")))
            .drop("_inext", "_bnext"))


def bucketed_runs(df: DataFrame, keys: Sequence[str], bucket: str, order: str,
                  values: Sequence[str], out: str = "run_id") -> DataFrame:
    """Number maximal runs of equal ``values`` (nulls equal) in ``order`` within ``keys``.

    ``out`` counts runs from 1 and increases along ``order``.  Buckets must
    increase with ``order``.
    """
    keys, values = list(keys), list(values)
    w = Window.partitionBy(*keys, bucket).orderBy(order)
    prev = df
    for v in values:
        prev = prev.withColumn(f"_p_{v}", F.lag(v).over(w))
    prev = prev.withColumn("_first", F.lag(order).over(w).isNull())
    inner_change = (~F.col("_first")) & ~_same(values, "", "_p_")
    prev = prev.withColumn("_chg", inner_change.cast("long"))

    first_s = F.min(F.struct(order, *values)).alias("_fs")
    last_s = F.max(F.struct(order, *values)).alias("_ls")
    per = prev.groupBy(*keys, bucket).agg(first_s, last_s, F.sum("_chg").alias("_ninner"))
    bw = Window.partitionBy(*keys).orderBy(bucket)
    per = per.withColumn("_pls", F.lag("_ls").over(bw))
    differs = F.col("_pls").isNull()
    for v in values:
        differs = differs | ~F.col(f"_fs.{v}").eqNullSafe(F.col(f"_pls.{v}"))
    per = (per.withColumn("_fnew", differs.cast("long"))
           .withColumn("_nnew", F.col("_ninner") + F.col("_fnew"))
           .withColumn("_off", F.coalesce(
               F.sum("_nnew").over(bw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
           .select(*keys, bucket, "_fnew", "_off"))
    step = F.when(F.col("_first"), F.col("_fnew")).otherwise(F.col("_chg"))
    res = (prev.join(per, keys + [bucket], "left")
           .withColumn("_step", step)
           .withColumn(out, F.col("_off") + F.sum("_step").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return res.drop("_first", "_chg", "_fnew", "_off", "_step", *[f"_p_{v}" for v in values])
