"""Hourly process-current series: look-back, gapless grid, gap filling, shutdowns and cumulative current.

Every function takes ``keys``, the columns naming one series: ``["batch_id", "pos"]``
for a forecast request, ``["code"]`` for a machine's whole history.  A series has
one row an hour, at most 8,784 a year, so ordered scans are plain windows over it.
All of them share the one shuffle by ``keys``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec, functions as F

from upkeep.functions import timecols as tc
from upkeep.session import spread

LOOKBACK_DAYS = 280          # 40 weeks
TRAINING_HOURS = 1440        # 60 days of hours
HORIZON_HOURS = 1440
SHUTDOWN_MIN_HOURS = 3
WEEK_HOURS = 168
ANCHOR_COLUMNS = ("first_ds", "last_idx", "anchor_idx", "anchor_ds")


def lookback_history(hourly: DataFrame, requests: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Stored hours of each anchored request's code strictly after ``anchor - days``, with no upper bound.

    ``requests`` holds ``batch_id, pos, code, anchor`` (other columns pass through).
    """
    req = requests.where(F.col("anchor").isNotNull())
    h = hourly.select(F.col("code").alias("_code"), "time_stamp", "pamp_avg")
    cut = F.timestamp_add("DAY", F.lit(-days), F.col("anchor"))
    return (req.join(h, (req["code"] == h["_code"]) & (h["time_stamp"] > cut))
            .drop("_code"))


def lookback_spans(hourly: DataFrame, requests: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Anchored requests with a stored hour inside the look-back: the first one (``first_ds``) and the grid hours after it (``last_idx``).

    Each request takes its place among the stored hours of its machine in one ordered scan, so that it never meets all of them.
    """
    asked = requests.where(F.col("anchor").isNotNull()).select(
        "code", F.timestamp_add("DAY", F.lit(-days), F.col("anchor")).alias("_at"), F.struct(*requests.columns).alias("_request"))
    stored = hourly.select("code", F.col("time_stamp").alias("_at"), F.col("time_stamp").alias("_hour"))
    # Latest first; an hour at the very start of a look-back lies outside it, and so comes after the request.
    later = Window.partitionBy("code").orderBy(F.col("_at").desc(), F.col("_hour").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    placed = asked.unionByName(stored, allowMissingColumns=True).where(F.col("code").isNotNull() & F.col("_at").isNotNull()).withColumns(
        {"first_ds": F.min("_hour").over(later), "_last": F.max("_hour").over(later)})
    last = F.floor(tc.hours_between(F.col("_last"), F.col("first_ds"))).cast("int")
    return placed.where(F.col("_request").isNotNull() & F.col("first_ds").isNotNull()).select("_request.*", "first_ds", last.alias("last_idx"))


def no_history_requests(hourly: DataFrame, requests: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Anchored requests with no stored hour inside the look-back, with the code's newest stored hour."""
    req = requests.where(F.col("anchor").isNotNull())
    hit = lookback_history(hourly, req, days).select("batch_id", "pos").distinct()
    last = hourly.groupBy("code").agg(F.max("time_stamp").alias("last_stored"))
    return (req.join(hit, ["batch_id", "pos"], "left_anti").join(last, "code", "left")
            .select("batch_id", "pos", "inst_id", "code", "anchor", "last_stored"))


def gap_grid(rows: DataFrame, keys: Sequence[str], value: str = "pamp_avg", carry: Sequence[str] = ()) -> DataFrame:
    """A gapless hourly grid per series from its first to its last stored hour.

    Output: ``keys, *carry, ds, idx, <value>, present``.  ``idx`` counts hours
    from the first; a stored row off the hourly steps is ignored.  The series are dealt over tasks
    by the size of the grid, for the scans that follow.
    """
    keys, carry = list(keys), list(carry)
    hours = lambda later, earlier: F.floor(tc.hours_between(F.col(later), F.col(earlier))).cast("int")
    spans = rows.groupBy(*keys).agg(F.min("time_stamp").alias("first"), F.max("time_stamp").alias("last"))
    size = spans.agg(F.sum(hours("last", "first") + 1)).first()[0] or 0
    stored = spread(rows.select(*keys, *carry, "time_stamp", value), size, *keys)
    # Each stored hour is followed by the missing ones up to the next, so the grid needs no join and no shuffle of its own.
    series = Window.partitionBy(*keys).orderBy("time_stamp")
    whole = series.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    numbered = (stored.withColumns({"_first": F.min("time_stamp").over(whole), "_last": F.max("time_stamp").over(whole)})
                .withColumn("_at", ((tc.floor_seconds(F.col("time_stamp")) - tc.floor_seconds(F.col("_first"))) / tc.HOUR).cast("int")).where(tc.add_hours(F.col("_first"), F.col("_at")) == F.col("time_stamp"))
                .withColumn("_next", F.coalesce(F.lead("_at").over(series), hours("_last", "_first") + 1)))
    until = F.greatest(F.col("_next") - 1, F.col("_at"))  # an hour that is stored twice stays twice
    here = F.col("idx") == F.col("_at")
    return numbered.withColumn("idx", F.explode(F.sequence("_at", until))).select(
        *keys, *carry, tc.add_hours(F.col("_first"), F.col("idx")).alias("ds"), "idx", F.when(here, F.col(value)).alias(value), here.alias("present"))


def _until(keys: Sequence[str], *order: Column) -> WindowSpec:
    """Each row of a series together with all rows before it in the given order."""
    return Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)


def fill_linear(grid: DataFrame, keys: Sequence[str], value: str = "pamp_avg", out: str = "value") -> DataFrame:
    """Fill nulls linearly in ``idx`` between known neighbours; hold the last value; leave leading nulls."""
    known = F.when(F.col(value).isNotNull(), F.struct(F.col("idx").alias("i"), F.col(value).alias("v")))
    df = (grid.withColumn("_p", F.last(known, ignorenulls=True).over(_until(keys, F.col("idx"))))
          .withColumn("_n", F.last(known, ignorenulls=True).over(_until(keys, F.col("idx").desc()))))
    p_i, p_v, n_i, n_v = F.col("_p.i"), F.col("_p.v"), F.col("_n.i"), F.col("_n.v")
    filled = (F.when(F.col(value).isNotNull(), F.col(value))
              .when(F.col("_p").isNull(), F.lit(None).cast("double"))
              .when(F.col("_n").isNull(), p_v)
              .otherwise(p_v + (n_v - p_v) * (F.col("idx") - p_i) / (n_i - p_i)))
    return df.withColumn(out, filled).drop("_p", "_n")


def _is_zero(value: str) -> Column:
    return F.coalesce(F.col(value) == 0, F.lit(False))


def zero_runs(filled: DataFrame, keys: Sequence[str], value: str = "value",
              min_len: int = SHUTDOWN_MIN_HOURS, extra: dict[str, Column] | None = None) -> DataFrame:
    """Maximal runs of at least ``min_len`` rows whose value is exactly 0 (a null is not zero).

    Output: ``keys, run_start, run_end, first_idx, last_idx, hours`` plus any
    ``extra`` aggregates over the run's rows.
    """
    # all zero hours of a run have as many other hours before them
    others = F.sum((~_is_zero(value)).cast("int")).over(_until(keys, F.col("idx")))
    aggs = [F.min("ds").alias("run_start"), F.max("ds").alias("run_end"), F.min("idx").alias("first_idx"),
            F.max("idx").alias("last_idx"), F.count(F.lit(1)).cast("int").alias("hours")]
    aggs += [c.alias(n) for n, c in (extra or {}).items()]
    return (filled.withColumn("_run", others).where(_is_zero(value)).groupBy(*keys, "_run").agg(*aggs)
            .where(F.col("hours") >= min_len).drop("_run"))


def cumulative_current(filled: DataFrame, keys: Sequence[str], value: str = "value",
                       min_len: int = SHUTDOWN_MIN_HOURS) -> DataFrame:
    """Running sum of ``value`` that restarts on the last hour of each shutdown.

    A row resets when it and the two rows before it are exactly 0 and the next
    row is not 0 or does not exist, i.e. it ends a zero run of ``min_len`` or
    more.  Adds ``y`` and ``is_reset``.  The sum holds through a shutdown and
    leading nulls give null.
    """
    series = Window.partitionBy(*keys).orderBy("idx")
    zeros = F.sum(F.col("_zero").cast("int")).over(series.rowsBetween(1 - min_len, 0))
    df = filled.withColumn("_zero", _is_zero(value))
    df = df.withColumn("is_reset", (zeros == min_len) & ~F.lead("_zero", 1, False).over(series))
    df = df.withColumn("_seg", F.sum(F.col("is_reset").cast("int")).over(_until(keys, F.col("idx"))))
    y = F.when(F.col(value).isNotNull(), F.sum(value).over(_until([*keys, "_seg"], F.col("idx"))))
    return df.withColumn("y", y).drop("_zero", "_seg")


def operating_cycles(cum: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Each machine's cycles between shutdowns: span, load, and the first hour that reached the service threshold.

    ``cum`` is the cumulative series per ``code``.  A cycle starts at the first hour or at a reset, so every
    hour belongs to exactly one.  A machine has one row an hour, which bounds the window over its resets.
    """
    series = Window.partitionBy("code").orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    numbered = cum.select("code", "idx", "ds", "y", F.sum(F.col("is_reset").cast("int")).over(series).alias("cycle"))
    reached = F.when(F.col("y") >= F.col("threshold"), F.col("ds"))
    cycles = (numbered.join(thresholds.select("code", "threshold"), "code", "left").groupBy("code", "cycle")
              .agg(F.min("ds").alias("cycle_start"), F.max("ds").alias("cycle_end"),
                   F.count(F.lit(1)).cast("int").alias("hours"), F.max_by("y", "idx").alias("load"),
                   F.first("threshold").alias("threshold"), F.min(reached).alias("reached_at")))
    last = F.max("cycle").over(Window.partitionBy("code"))
    return cycles.withColumn("is_last", F.col("cycle") == last).drop("cycle")


def nearest_anchor(series_bounds: DataFrame) -> DataFrame:
    """The grid hour standing for each anchor: exact, else nearest, ties to the earlier hour.

    ``series_bounds`` has the ``first_ds``, ``last_idx`` and ``anchor`` of a series in each row.
    On a regular hourly grid this is arithmetic: no scan of the series.
    """
    x = tc.hours_between(F.col("anchor"), F.col("first_ds"))
    idx = F.ceil(x - F.lit(0.5)).cast("int")
    idx = F.least(F.greatest(idx, F.lit(0)), F.col("last_idx"))
    return (series_bounds.withColumn("anchor_idx", idx)
            .withColumn("anchor_ds", tc.add_hours(F.col("first_ds"), F.col("anchor_idx"))))


def with_anchor_hour(cum: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``cum`` with the bounds of its series and the hour standing for the anchor (``ANCHOR_COLUMNS``) in every row.

    The rows of a series are together already, so this takes no shuffle, unlike a join with one row per series.
    """
    series = Window.partitionBy(*keys)
    return nearest_anchor(cum.withColumns({"first_ds": F.min("ds").over(series), "last_idx": F.max("idx").over(series)}))


def window_before_anchor(anchored: DataFrame, hours: int = TRAINING_HOURS, offset: int = 0) -> DataFrame:
    """The ``hours`` rows ending ``offset`` hours before the anchor hour, of series that have as many before it."""
    end = F.col("anchor_idx") - offset
    return anchored.where((end >= hours) & (F.col("idx") > end - hours) & (F.col("idx") <= end))


def training_window(cum: DataFrame, anchors: DataFrame, keys: Sequence[str],
                    hours: int = TRAINING_HOURS, offset: int = 0) -> DataFrame:
    """The ``hours`` rows ending ``offset`` hours before each accepted anchor hour."""
    keys = list(keys)
    return window_before_anchor(cum.join(anchors.select(*keys, "anchor_idx"), keys), hours, offset).drop("anchor_idx")


def future_grid(last: DataFrame, hours: int = HORIZON_HOURS) -> DataFrame:
    """Hourly stamps ``ds_last + h`` for ``h`` in ``1..hours``, with midnights marked.

    ``last`` has ``ds_last`` and ``idx_last`` per series; ``idx`` continues the
    training axis so models can evaluate the future on the hours they were fit on.
    """
    g = last.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(hours))))
    g = (g.withColumn("ds", tc.add_hours(F.col("ds_last"), F.col("h")))
         .withColumn("idx", (F.col("idx_last") + F.col("h")).cast("int")))
    return g.withColumn("is_midnight", tc.is_midnight(F.col("ds")))


def future_midnights(last: DataFrame, hours: int = HORIZON_HOURS) -> DataFrame:
    """The midnights of :func:`future_grid`, without going through its other hours."""
    second = F.pmod(tc.micros(F.col("ds_last")), F.lit(tc.DAY * 1_000_000)) / 1_000_000
    whole = last.withColumn("_first", F.lit(24) - (second / tc.HOUR).cast("int")).where((second % tc.HOUR == 0) & (F.col("_first") <= hours))
    g = whole.withColumn("h", F.explode(F.sequence(F.col("_first"), F.lit(hours), F.lit(24)))).drop("_first")
    return g.withColumns({"ds": tc.add_hours(F.col("ds_last"), F.col("h")), "idx": (F.col("idx_last") + F.col("h")).cast("int"), "is_midnight": F.lit(True)})
