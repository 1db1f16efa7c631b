"""Role signals, their spans, and sample-and-hold on a one-second grid, kept as intervals.

A signal's held value at whole second ``s`` is its latest sample at or before
``s``.  Nothing here makes one row per second: each change point covers
``[t, next_t)``, intervals are split at clock hours, and the three signals are
aligned inside each ``(code, hour)``.  That keeps every window partition to
one machine-hour, however much data one machine has.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Window, functions as F

from upkeep.functions import timecols as tc
from upkeep.functions.buckets import bucketed_next, bucketed_runs
from upkeep.functions.roles import AMP, AMP_TOTAL, OPEN, ROLES, VALVE, is_open, sorted_roles
from upkeep.operators.samples import clean_samples
from upkeep.operators.tags import complete_codes, tag_role_resolution
from upkeep.session import materialize, spread


def named_signals(tags: DataFrame, analog: DataFrame, digital: DataFrame) -> DataFrame:
    """Cleaned samples of each code's chosen role tags, as ``(code, role, time_stamp, num_val, str_val, seq)``.

    Current and meter total come from the analog table, the valve from the
    digital one.  The last-arrival reduction runs first, keyed by tag and
    time stamp, so a tag holding a large share of all samples is spread over
    many tasks; only then are the samples joined to the (small) chosen-tag
    list, which adaptive execution broadcasts when it is small enough.
    """
    chosen = tag_role_resolution(tags).select("code", "role", "tag_id")
    a_tags = chosen.where(F.col("role").isin(AMP, AMP_TOTAL))
    d_tags = chosen.where(F.col("role") == VALVE)
    a = clean_samples(analog)
    d = clean_samples(digital)
    a = a.join(a_tags, "tag_id").select(
        "code", "role", "time_stamp", F.col("tag_val").alias("num_val"),
        F.lit(None).cast("string").alias("str_val"), "seq")
    d = d.join(d_tags, "tag_id").select(
        "code", "role", "time_stamp", F.lit(None).cast("double").alias("num_val"),
        F.col("tag_val").alias("str_val"), "seq")
    return a.unionByName(d)


def _has_value():
    return F.when(F.col("role") == VALVE, F.col("str_val").isNotNull()).otherwise(F.col("num_val").isNotNull())


def signal_bounds(named: DataFrame) -> DataFrame:
    """First and last time with a value, and the sample count, per ``(code, role)``."""
    valued = F.when(_has_value(), F.col("time_stamp"))
    return named.groupBy("code", "role").agg(
        F.min(valued).alias("first_valid"), F.max(valued).alias("last_valid"),
        F.count(F.lit(1)).alias("samples"))


def span_details(tags: DataFrame, named: DataFrame) -> DataFrame:
    """Per code with all three roles: span, grid bounds, valve start, and the first valve sample time."""
    codes = complete_codes(tag_role_resolution(tags))
    valued = _has_value()
    aggs = []
    for r in ROLES:
        aggs.append(F.min(F.when((F.col("role") == r) & valued, F.col("time_stamp"))).alias(f"first_{r}"))
        aggs.append(F.max(F.when((F.col("role") == r) & valued, F.col("time_stamp"))).alias(f"last_{r}"))
    aggs.append(F.min("time_stamp").alias("earliest"))
    is_valve = F.col("role") == VALVE
    aggs.append(F.min(F.when(is_valve, F.col("time_stamp"))).alias("valve_first_ts"))
    aggs.append(F.min_by(F.when(is_valve, F.col("str_val")), F.when(is_valve, F.col("time_stamp"))).alias("valve_first_val"))
    per = named.groupBy("code").agg(*aggs)
    firsts = [F.col(f"first_{r}") for r in ROLES]
    lasts = [F.col(f"last_{r}") for r in ROLES]
    all_set = F.lit(True)
    for c in firsts:
        all_set = all_set & c.isNotNull()
    span_start = F.when(all_set, F.least(*firsts))
    span_end = F.when(all_set, F.least(*lasts))
    out = codes.join(per, "code", "left").select(
        "code",
        span_start.alias("span_start"), span_end.alias("span_end"),
        tc.floor_seconds(F.col("earliest")).alias("grid_start_sec"),
        tc.floor_seconds(span_end).alias("grid_end_sec"),
        F.coalesce(F.col("valve_first_val") == F.lit(OPEN), F.lit(False)).alias("valve_opens_first"),
        "valve_first_ts",
        *[F.col(f"first_{r}") for r in ROLES],
    )
    return out.withColumn("grid_start", tc.from_seconds(F.col("grid_start_sec"))) \
              .withColumn("grid_end", tc.from_seconds(F.col("grid_end_sec")))


def common_span(tags: DataFrame, named: DataFrame) -> DataFrame:
    """Per code with all three roles: grid and span bounds and whether the valve starts open."""
    return span_details(tags, named).select(
        "code", "grid_start", "grid_end", "span_start", "span_end", "valve_opens_first")


def change_points(named: DataFrame, spans: DataFrame) -> DataFrame:
    """Per ``(code, role)``, the whole seconds at which the held value changes, inside the grid.

    Each sample takes effect at the first whole second at or after it; within
    a second the latest sample wins.  A valve that starts ``OPEN`` is also open
    from the span start.  Every role is seeded with an uncovered null at the
    grid start, so the three signals tile the grid exactly.
    Columns: ``code, role, sec, covered, num_val, str_val, grid_end_sec``.
    """
    live = spans.where(F.col("span_start").isNotNull()).select(
        "code", "span_start", "grid_start_sec", "grid_end_sec", "valve_opens_first", "valve_first_ts")
    samples = named.join(live.select("code"), "code", "left_semi").select(
        "code", "role", "time_stamp", "num_val", "str_val", F.lit(1).alias("prio"))
    opened = live.where(F.col("valve_opens_first") & (F.col("span_start") < F.col("valve_first_ts"))).select(
        "code", F.lit(VALVE).alias("role"), F.col("span_start").alias("time_stamp"),
        F.lit(None).cast("double").alias("num_val"), F.lit(OPEN).alias("str_val"), F.lit(1).alias("prio"))
    timed = samples.unionByName(opened).withColumn("sec", tc.ceil_seconds(F.col("time_stamp")))
    roles = F.array(*[F.lit(r) for r in ROLES])
    seeds = live.select(
        "code", F.explode(roles).alias("role"), F.lit(None).cast("timestamp_ntz").alias("time_stamp"),
        F.lit(None).cast("double").alias("num_val"), F.lit(None).cast("string").alias("str_val"),
        F.lit(0).alias("prio"), F.col("grid_start_sec").alias("sec"))
    # Latest sample within each second wins; a seed, which has no time stamp, only where no sample exists.
    pts = timed.unionByName(seeds).withColumn("hb", tc.hour_floor(F.col("sec")))
    return (last_per_second(pts, ["code", "role", "hb"], "time_stamp").join(live.select("code", "grid_end_sec"), "code")
            .where(F.col("sec") <= F.col("grid_end_sec"))
            .select("code", "role", "sec", (F.col("prio") == 1).alias("covered"),
                    "num_val", "str_val", "grid_end_sec"))


def last_per_second(rows: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """The last row of every ``sec`` by ``order``.  ``keys`` name a signal and an hour, so a busy signal stays split.

    One sort finds them; an aggregate that keeps texts would sort before and after its shuffle.
    """
    following = F.lead("sec").over(Window.partitionBy(*keys).orderBy("sec", *order))
    return rows.withColumn("_sec", following).where(F.col("_sec").isNull() | (F.col("_sec") != F.col("sec"))).drop("_sec")


def held_intervals(points: DataFrame) -> DataFrame:
    """Change points with their end: ``[sec, end_sec)``, the last one ending after the grid end."""
    with_hour = points.withColumn("hb", tc.hour_floor(F.col("sec")))
    nxt = bucketed_next(with_hour, ["code", "role"], "hb", "sec", "next_sec")
    return nxt.withColumn("end_sec", F.coalesce(F.col("next_sec"), F.col("grid_end_sec") + 1)).drop("next_sec")


def hour_pieces(intervals: DataFrame) -> DataFrame:
    """Split held intervals at clock hours: one row per interval and hour it touches."""
    hours = F.sequence(tc.hour_floor(F.col("sec")), tc.hour_floor(F.col("end_sec") - 1), F.lit(tc.HOUR))
    return (intervals.withColumn("h", F.explode(hours))
            .withColumn("start", F.greatest(F.col("sec"), F.col("h")))
            .withColumn("end", F.least(F.col("end_sec"), F.col("h") + tc.HOUR))
            .select("code", "role", "h", "start", "end", "covered", "num_val", "str_val", "grid_end_sec"))


def aligned_pieces(pieces: DataFrame) -> DataFrame:
    """Align the three signals inside each ``(code, hour)``.

    Every role has a piece starting at each hour start (or the grid start), so
    the state at any change point is the latest piece of each role at or
    before it within the same hour.  Columns:
    ``code, h, start, end, seconds, amp, amp_total, valve``.
    """
    w = Window.partitionBy("code", "h").orderBy("start")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    held = lambda role, value: F.last(F.when(F.col("role") == role, F.struct(F.col(value).alias("v"))), ignorenulls=True).over(run).getField("v")
    out = (pieces.select("code", "h", "start", "grid_end_sec", held(AMP, "num_val").alias("amp"), held(AMP_TOTAL, "num_val").alias("amp_total"),
                         held(VALVE, "str_val").alias("valve"), F.lead("start").over(w).alias("next_start"))
           # of pieces that start together, the last one has seen the others
           .where(F.col("next_start").isNull() | (F.col("next_start") != F.col("start")))
           .withColumn("end", F.coalesce("next_start", F.least(F.col("h") + tc.HOUR, F.col("grid_end_sec") + 1))))
    return out.select("code", "h", "start", "end", (F.col("end") - F.col("start")).alias("seconds"),
                      "amp", "amp_total", "valve")


class SignalGrid:
    """The interval form of the aligned one-second grid, built once per set of inputs.

    Each stage is computed on first use and written once to the checkpoint
    folder, so later stages plan against a table instead of the whole chain,
    and a lost executor never forces a recomputation from the raw samples.
    """

    def __init__(self, tags: DataFrame, analog: DataFrame, digital: DataFrame):
        self.tags = tags
        self._analog = analog
        self._digital = digital

    @cached_property
    def named(self) -> DataFrame:
        return materialize(named_signals(self.tags, self._analog, self._digital), "named-signals")

    @cached_property
    def spans(self) -> DataFrame:
        return materialize(span_details(self.tags, self.named), "spans")

    @cached_property
    def points(self) -> DataFrame:
        return materialize(change_points(self.named, self.spans), "change-points")

    @cached_property
    def intervals(self) -> DataFrame:
        return materialize(held_intervals(self.points), "held-intervals")

    @cached_property
    def pieces(self) -> DataFrame:
        return hour_pieces(self.intervals)

    @cached_property
    def aligned(self) -> DataFrame:
        return materialize(aligned_pieces(self.pieces), "aligned-pieces")


def held_signal_intervals(grid: SignalGrid) -> DataFrame:
    """Each role signal as maximal runs of one held value over covered grid seconds."""
    iv = spread(grid.intervals.withColumn("hb", tc.hour_floor(F.col("sec"))), grid.intervals.count(), "code", "role", "hb")
    runs = bucketed_runs(iv, ["code", "role"], "hb", "sec", ["covered", "num_val", "str_val"])
    merged = runs.groupBy("code", "role", "run_id").agg(
        F.min("sec").alias("s"), F.max("end_sec").alias("e"),
        F.first("covered").alias("covered"), F.first("num_val").alias("num_val"),
        F.first("str_val").alias("str_val"))
    return merged.where(F.col("covered")).select(
        "code", "role", tc.from_seconds(F.col("s")).alias("start_ts"), tc.from_seconds(F.col("e")).alias("end_ts"),
        "num_val", "str_val")


def aligned_state_intervals(grid: SignalGrid) -> DataFrame:
    """Maximal runs of one ``(amp, amp_total, valve)`` triple per code, not split at hours."""
    pieces = spread(grid.aligned, grid.aligned.count(), "code", "h")
    runs = bucketed_runs(pieces, ["code"], "h", "start", ["amp", "amp_total", "valve"])
    merged = runs.groupBy("code", "run_id").agg(
        F.min("start").alias("s"), F.max("end").alias("e"),
        F.first("amp").alias("amp"), F.first("amp_total").alias("amp_total"), F.first("valve").alias("valve"))
    return merged.select(
        "code", tc.from_seconds(F.col("s")).alias("start_ts"), tc.from_seconds(F.col("e")).alias("end_ts"),
        (F.col("e") - F.col("s")).alias("seconds"), "amp", "amp_total", "valve")


def second_grid_window(grid: SignalGrid, start: str = "2026-02-26 06:00:00", end: str = "2026-02-26 07:00:00",
                       codes: list[str] | None = None) -> DataFrame:
    """One row per grid second in ``[start, end)`` for the chosen codes (all by default)."""
    lo = tc.ceil_seconds(F.lit(start).cast("timestamp_ntz"))
    hi = tc.ceil_seconds(F.lit(end).cast("timestamp_ntz"))
    al = grid.aligned
    if codes is not None:
        al = al.where(F.col("code").isin(list(codes)))
    al = al.where((F.col("end") > lo) & (F.col("start") < hi))
    secs = F.sequence(F.greatest(F.col("start"), lo), F.least(F.col("end"), hi) - 1)
    out = al.withColumn("s", F.explode(secs))
    return out.select(
        "code", tc.from_seconds(F.col("s")).alias("second_ts"), "amp", "amp_total", "valve",
        F.when(is_open(F.col("valve")), F.col("amp")).otherwise(F.lit(0.0)).alias("pamp"),
        F.when(is_open(F.col("valve")), F.lit(0)).otherwise(F.lit(1)).alias("non_process"))


def empty_signal_check(grid: SignalGrid) -> DataFrame:
    """Codes with all three roles where some signal holds no value anywhere in the clipped grid."""
    valued = F.when(F.col("role") == VALVE, F.col("str_val").isNotNull()).otherwise(F.col("num_val").isNotNull())
    has = (grid.points.where(F.col("covered") & valued).groupBy("code")
           .agg(*[F.max(F.col("role") == r).alias(f"has_{r}") for r in ROLES]))
    per = grid.spans.select("code").join(has, "code", "left")
    empty = sorted_roles({r: ~F.coalesce(F.col(f"has_{r}"), F.lit(False)) for r in ROLES})
    return per.select("code", empty.alias("empty_roles")).where(F.size("empty_roles") > 0)


def first_whole_hour(grid: SignalGrid) -> DataFrame:
    """Per code with a span, the first ``hh:00:00`` grid second where any signal holds a value."""
    al = grid.aligned
    any_value = F.col("amp").isNotNull() | F.col("amp_total").isNotNull() | F.col("valve").isNotNull()
    first = (al.where((F.pmod(F.col("start"), F.lit(tc.HOUR)) == 0) & any_value)
             .groupBy("code").agg(F.min("start").alias("fh")))
    live = grid.spans.where(F.col("span_start").isNotNull()).select("code")
    return live.join(first, "code", "left").select("code", tc.from_seconds(F.col("fh")).alias("first_hour"))
