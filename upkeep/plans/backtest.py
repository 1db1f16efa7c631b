"""Replay of past weeks: when the forecasts of each week expected an inspection, and when it was really due."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from upkeep.functions import timecols as tc
from upkeep.models import grouped
from upkeep.operators import orders as od, series as sr
from upkeep.plans.series import CODE_KEYS, SeriesPlan, whole_history
from upkeep.session import materialize
from upkeep.sources import tables as tb

CUTOFF_KEYS = ["code", "cutoff"]


def _monday_from(stamp: Column) -> Column:
    """The first Monday 00:00 at or after a time stamp."""
    day = F.to_date(stamp)
    monday = F.date_sub(day, F.weekday(day))
    return F.when(monday.cast("timestamp_ntz") == stamp, monday).otherwise(F.date_add(monday, 7)).cast("timestamp_ntz")


def weekly_cutoffs(hourly: DataFrame) -> DataFrame:
    """``code, cutoff, anchor, first_stored``: every Monday 00:00 within a machine's stored hours, and the latest stored hour up to it.

    Stored hours are first reduced to the newest one per week, so no hour meets more than one cutoff.
    """
    newest = hourly.groupBy("code", _monday_from(F.col("time_stamp")).alias("cutoff")).agg(F.max("time_stamp").alias("newest"))
    spans = hourly.groupBy("code").agg(F.min("time_stamp").alias("first_stored"), F.max("time_stamp").alias("last_stored"))
    first = F.to_date(_monday_from(F.col("first_stored")))
    weeks = F.sequence(F.lit(0), F.floor(F.datediff("last_stored", first) / 7).cast("int"))
    mondays = spans.where(F.datediff("last_stored", first) >= 0).withColumn("week", F.explode(weeks)).select(
        "code", "first_stored", F.date_add(first, F.col("week") * 7).cast("timestamp_ntz").alias("cutoff"))
    so_far = Window.partitionBy("code").orderBy("cutoff").rowsBetween(Window.unboundedPreceding, 0)
    return mondays.join(newest, CUTOFF_KEYS, "left").select(*CUTOFF_KEYS, F.max("newest").over(so_far).alias("anchor"), "first_stored")


def reached_after(cum: DataFrame, thresholds: DataFrame) -> DataFrame:
    """``code, hour, over, next_reached, last_hour`` for each grid hour of machines that have a threshold.

    ``over`` tells whether the load has reached the threshold in that hour, ``next_reached`` is the first later hour in which it has.
    A machine has one row an hour, which bounds the windows.
    """
    over = F.coalesce(F.col("y") >= F.col("threshold"), F.lit(False))
    later = Window.partitionBy("code").orderBy(F.col("idx").desc())
    return cum.join(thresholds, "code").select(
        "code", F.col("ds").alias("hour"), over.alias("over"),
        F.min(F.when(over, F.col("ds"))).over(later.rowsBetween(Window.unboundedPreceding, -1)).alias("next_reached"),
        F.first("ds").over(later).alias("last_hour"))


def replay_inspections(hourly: DataFrame, capacity: DataFrame) -> DataFrame:
    """Per machine and past Monday: the date a forecast made then gives for reaching the service threshold, and the true one.

    A forecast sees only the hours stored up to its cutoff.  Weeks with too little history and machines without a threshold have
    no row.  A failed fit has no predicted date and sets ``fit_failed``.
    """
    thresholds = od.capacity_thresholds(capacity).where(F.col("threshold").isNotNull()).select("code", "threshold")
    enough = tc.hours_between(F.col("anchor"), F.col("first_stored")) > sr.TRAINING_HOURS - 1
    cutoffs = materialize(weekly_cutoffs(hourly).where(enough).join(thresholds, "code", "left_semi").drop("first_stored"), "cutoffs")
    plan = SeriesPlan(hourly, cutoffs, CUTOFF_KEYS, up_to_anchor=True)
    fits = materialize(grouped.forecast_with_status(plan.training, plan.midnights, CUTOFF_KEYS), "replayed-fits")
    failed = fits.groupBy(*CUTOFF_KEYS).agg(F.max(F.col("status") == grouped.FIT_FAILED).alias("fit_failed"))
    predicted = od.first_threshold_crossing(fits.where(F.col("status") == grouped.OK), thresholds, by=("cutoff",)).select(
        *CUTOFF_KEYS, F.to_date("crossing_ts").alias("predicted_date"))

    history = whole_history(hourly)
    starts = history.groupBy(*CODE_KEYS).agg(F.min("ds").alias("first_hour"))
    hours_in = F.floor(tc.hours_between(F.col("anchor"), F.col("first_hour"))).cast("int")
    replayed = (plan.anchors.where(F.col("anchor_idx") >= sr.TRAINING_HOURS).select(*CUTOFF_KEYS, "anchor")
                .join(starts, "code").withColumn("hour", tc.add_hours(F.col("first_hour"), hours_in)))
    return (replayed.join(reached_after(history, thresholds), ["code", "hour"]).join(thresholds, "code")
            .join(failed, CUTOFF_KEYS, "left").join(predicted, CUTOFF_KEYS, "left")
            .withColumn("actual_date", F.to_date("next_reached"))
            .select(*CUTOFF_KEYS, "anchor", "threshold", F.col("over").alias("over_at_anchor"), "predicted_date", "actual_date",
                    F.datediff("predicted_date", "actual_date").alias("error_days"), "last_hour",
                    F.coalesce("fit_failed", F.lit(True)).alias("fit_failed")))


def inspection_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted against true dates of reaching the service threshold, for every past week of every machine."""
    return replay_inspections(tb.read_hourly(spark, folder), tb.read_capacity(spark, folder))
