"""Forecast inputs per request or per machine: look-back, grid, fill, cumulative current, windows."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from upkeep.operators import series as sr
from upkeep.session import materialize
from upkeep.sources import requests as rq, tables as tb

REQUEST_KEYS = ["batch_id", "pos"]
CODE_KEYS = ["code"]
MACHINE_SERIES = ["code", "first_ds"]


class SeriesPlan:
    """The chain from stored hours to training windows and future hours, for one kind of series.

    ``anchored`` holds one row per series with its ``keys``, ``code`` and
    ``anchor``.  With ``up_to_anchor``, hours after the anchor are left out.
    The cumulative series is written once to the checkpoint folder when first used.

    All requests for a machine whose look-backs start at the same stored hour have the same series up to the newest hour.  It is
    computed once and each request cuts its window from it, so the work follows the stored hours, not the requests times the hours.
    """

    def __init__(self, hourly: DataFrame, anchored: DataFrame, keys: list[str],
                 lookback_days: int = sr.LOOKBACK_DAYS, training_hours: int = sr.TRAINING_HOURS,
                 horizon_hours: int = sr.HORIZON_HOURS, up_to_anchor: bool = False):
        self.keys = keys
        self.up_to_anchor = up_to_anchor
        self.carry = [c for c in ("code", "anchor") if c not in keys]
        self.hourly = hourly
        self.anchored = anchored
        self.lookback_days = lookback_days
        self.training_hours = training_hours
        self.horizon_hours = horizon_hours

    @cached_property
    def lookback(self) -> DataFrame:
        rows = sr.lookback_history(self.hourly, self.anchored, self.lookback_days)
        return rows.where(F.col("time_stamp") <= F.col("anchor")) if self.up_to_anchor else rows

    @cached_property
    def grid(self) -> DataFrame:
        return sr.gap_grid(self.lookback, self.keys, carry=self.carry)

    @cached_property
    def filled(self) -> DataFrame:
        return sr.fill_linear(self.grid, self.keys)

    @cached_property
    def anchored_cumulative(self) -> DataFrame:
        """The cumulative series with the hour standing for the series' anchor in every row, so that cutting windows needs no join."""
        if self.shared:
            return self.machine_series.join(self.anchors, MACHINE_SERIES)
        return materialize(sr.with_anchor_hour(sr.cumulative_current(self.filled, self.keys), self.keys), "series-cumulative")

    @property
    def shared(self) -> bool:
        """Whether several series can belong to one machine and differ in their anchors alone."""
        return "code" not in self.keys and not self.up_to_anchor

    @cached_property
    def machine_series(self) -> DataFrame:
        """The cumulative series from each stored hour at which some look-back starts."""
        starts = self.anchors.select(*MACHINE_SERIES).distinct()
        rows = self.hourly.select("code", "time_stamp", "pamp_avg").join(starts, "code").where(F.col("time_stamp") >= F.col("first_ds"))
        filled = sr.fill_linear(sr.gap_grid(rows, MACHINE_SERIES), MACHINE_SERIES)
        return materialize(sr.cumulative_current(filled, MACHINE_SERIES).select(*MACHINE_SERIES, "idx", "ds", "y"), "series-cumulative")

    @cached_property
    def cumulative(self) -> DataFrame:
        return self.anchored_cumulative.drop(*sr.ANCHOR_COLUMNS)

    @cached_property
    def anchors(self) -> DataFrame:
        """One row per series that has stored hours, with the hour standing for its anchor."""
        if self.shared:
            spans = sr.lookback_spans(self.hourly, self.anchored.select(*self.keys, *self.carry), self.lookback_days)
            return materialize(sr.nearest_anchor(spans), "series-anchors")
        columns = [*self.carry, *sr.ANCHOR_COLUMNS]
        return self.anchored_cumulative.where(F.col("idx") == 0).groupBy(*self.keys).agg(*[F.first(c).alias(c) for c in columns])

    @cached_property
    def training(self) -> DataFrame:
        return sr.window_before_anchor(self.anchored_cumulative, self.training_hours).drop(*sr.ANCHOR_COLUMNS)

    @cached_property
    def last(self) -> DataFrame:
        """The last hour of each training window."""
        code = [] if "code" in self.keys else ["code"]
        return self.anchors.where(F.col("anchor_idx") >= self.training_hours).select(
            *self.keys, F.col("anchor_ds").alias("ds_last"), F.col("anchor_idx").alias("idx_last"), *code)

    @cached_property
    def future(self) -> DataFrame:
        return sr.future_grid(self.last, self.horizon_hours)

    @cached_property
    def midnights(self) -> DataFrame:
        return sr.future_midnights(self.last, self.horizon_hours)


def anchored_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast requests of valid files that carry a readable anchor."""
    parsed = rq.parse_request_batches(tb.read_requests(spark, folder))
    return (rq.forecast_requests(parsed).where(F.col("anchor").isNotNull())
            .select("batch_id", "pos", "inst_id", "code", "anchor", "received_at"))


def request_plan(spark: SparkSession, folder: str) -> SeriesPlan:
    return SeriesPlan(tb.read_hourly(spark, folder), anchored_requests(spark, folder), REQUEST_KEYS)


def fleet_anchors(hourly: DataFrame) -> DataFrame:
    """Each machine anchored at its latest stored hour."""
    return hourly.groupBy("code").agg(F.max("time_stamp").alias("anchor"))


def fleet_plan(spark: SparkSession, folder: str) -> SeriesPlan:
    hourly = tb.read_hourly(spark, folder)
    return SeriesPlan(hourly, fleet_anchors(hourly), CODE_KEYS)


def whole_history(hourly: DataFrame) -> DataFrame:
    """Every machine's whole stored history on a gapless grid, filled, with cumulative current."""
    rows = hourly.select("code", "time_stamp", "pamp_avg")
    filled = sr.fill_linear(sr.gap_grid(rows, CODE_KEYS), CODE_KEYS)
    return materialize(sr.cumulative_current(filled, CODE_KEYS), "history-cumulative")


# Named jobs ---------------------------------------------------------------

def lookback_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stored hourly process current of each anchored request, from 40 weeks before its anchor on."""
    p = request_plan(spark, folder)
    return p.lookback.select("batch_id", "pos", "code", "anchor", "time_stamp", "pamp_avg")


def no_history_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Anchored requests with no stored hour inside the 40-week look-back."""
    return sr.no_history_requests(tb.read_hourly(spark, folder), anchored_requests(spark, folder))


def hourly_gap_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Gapless hourly grid per request, with missing hours marked."""
    return request_plan(spark, folder).grid.select("batch_id", "pos", "code", "ds", "idx", "pamp_avg", "present")


def interpolated_current(spark: SparkSession, folder: str) -> DataFrame:
    """Per request, process current with interior gaps filled linearly and trailing gaps held."""
    return request_plan(spark, folder).filled.select("batch_id", "pos", "code", "ds", "idx", "value")


def shutdown_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Per request, runs of three or more hours of exactly zero current after filling."""
    p = request_plan(spark, folder)
    carry = {"code": F.first("code")}
    return sr.zero_runs(p.filled, REQUEST_KEYS, extra=carry).select(
        "batch_id", "pos", "code", "run_start", "run_end", "hours")


def cumulative_current(spark: SparkSession, folder: str) -> DataFrame:
    """Per request, cumulative current since the last shutdown."""
    return request_plan(spark, folder).cumulative.select("batch_id", "pos", "code", "ds", "idx", "y")


def nearest_anchor_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per request, the grid hour standing for its anchor."""
    return request_plan(spark, folder).anchors.select("batch_id", "pos", "code", "anchor", "anchor_ds", "anchor_idx")


def short_history_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests whose anchor hour has fewer than 1,440 grid hours before it."""
    p = request_plan(spark, folder)
    req = p.anchored.select("batch_id", "pos", "inst_id")
    return (p.anchors.where(F.col("anchor_idx") < sr.TRAINING_HOURS).join(req, REQUEST_KEYS)
            .select("batch_id", "pos", "inst_id", "code", "anchor_idx"))


def training_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted request, the 1,440 cumulative-current rows ending at its anchor hour."""
    return request_plan(spark, folder).training.select("batch_id", "pos", "code", "ds", "y")


def future_hour_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted request, the 1,440 hours after its training window, midnights marked."""
    return request_plan(spark, folder).future.select("batch_id", "pos", "code", "h", "ds", "is_midnight")


def hourly_history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of missing or null hours in each machine's stored history."""
    rows = tb.read_hourly(spark, folder).select("code", "time_stamp", "pamp_avg")
    grid = sr.gap_grid(rows, CODE_KEYS)
    gaps = grid.withColumn("gap", ~F.col("present") | F.col("pamp_avg").isNull())
    runs = sr.zero_runs(gaps.withColumn("g0", F.when(F.col("gap"), F.lit(0.0)).otherwise(F.lit(1.0))),
                        CODE_KEYS, value="g0", min_len=1,
                        extra={"n_present": F.sum(F.col("present").cast("int"))})
    kind = (F.when(F.col("n_present") == 0, "missing").when(F.col("n_present") == F.col("hours"), "null")
            .otherwise("mixed"))
    return runs.select("code", F.col("run_start").alias("gap_start"), F.col("run_end").alias("gap_end"),
                       "hours", kind.alias("kind"))


def shutdown_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Every shutdown in each machine's whole stored history, with the hours that were filled in."""
    rows = tb.read_hourly(spark, folder).select("code", "time_stamp", "pamp_avg")
    filled = sr.fill_linear(sr.gap_grid(rows, CODE_KEYS), CODE_KEYS)
    filled_flag = (~F.col("present") | F.col("pamp_avg").isNull()).cast("int")
    runs = sr.zero_runs(filled, CODE_KEYS, extra={"filled_hours": F.sum(filled_flag).cast("int")})
    return runs.select("code", "run_start", "run_end", "hours", "filled_hours")
