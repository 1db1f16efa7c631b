"""The nightly fleet run: summarise samples, forecast from the updated hours and plan inspections.

A night reads its result tables from one folder and writes them to another, so the next night starts
from what this one left, and a night that stopped can be run again into a new folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from upkeep.models import grouped
from upkeep.operators import hourly as hr, series as sr
from upkeep.operators.signals import SignalGrid
from upkeep.plans import orders as po
from upkeep.plans.series import CODE_KEYS, SeriesPlan, fleet_anchors
from upkeep.session import fresh_folder, materialize
from upkeep.sinks import tables as sk
from upkeep.sources import tables as tb

FIRST_NIGHT = datetime(2026, 2, 27)


def run_night(spark: SparkSession, plant: str, stored: str, target: str, until: datetime | None = None,
              clock: Column | None = None) -> DataFrame:
    """Run one night and return a status row per machine.

    ``plant`` holds the catalogue, samples, capacities and holidays; ``stored`` holds the hourly, forecast and order tables,
    which are written with this night's rows to the new folder ``target``.  Only samples before ``until`` count.
    """
    clock = clock if clock is not None else sk.run_clock()
    tags, analog, digital = tb.read_tags(spark, plant), tb.read_analog(spark, plant), tb.read_digital(spark, plant)
    if until is not None:
        seen = F.col("time_stamp") < F.lit(until.isoformat(sep=" ")).cast("timestamp_ntz")
        analog, digital = analog.where(seen), digital.where(seen)
    grid = SignalGrid(tags, analog, digital)
    hours = materialize(hr.equipment_hourly_summary(grid), "night-hours")
    sk.write_new_table(sk.upsert(tb.read_hourly(spark, stored), hours, ["code", "time_stamp"], clock),
                       tb.table_path(target, "hourly_summary"))

    updated = tb.read_hourly(spark, target)
    plan = SeriesPlan(updated, fleet_anchors(updated), CODE_KEYS)
    fits = materialize(grouped.forecast_with_status(plan.training, plan.midnights, CODE_KEYS), "night-fits")
    predictions = fits.where(F.col("status") == grouped.OK).drop("status")
    sk.write_new_table(sk.upsert(tb.read_forecast(spark, stored), predictions, ["code", "time_stamp"], clock),
                       tb.table_path(target, "load_forecast"))

    orders = materialize(po.schedule_from(spark, plant, predictions), "night-orders")
    sk.write_new_table(sk.append(tb.read_work_orders(spark, stored), orders, clock),
                       tb.table_path(target, "work_order_log"))

    failed = fits.where(F.col("status") == grouped.FIT_FAILED).select("code", F.lit(True).alias("failed"))
    forecast = (F.when(F.col("anchor").isNull(), "no_history").when(F.col("anchor_idx") < sr.TRAINING_HOURS, "short_history")
                .when(F.col("failed"), grouped.FIT_FAILED).otherwise(grouped.OK))
    return (tags.select("code").union(updated.select("code")).distinct()
            .join(hr.summary_status(tags, grid), "code", "left")
            .join(hours.groupBy("code").agg(F.count(F.lit(1)).alias("written")), "code", "left")
            .join(plan.anchors.select("code", "anchor", "anchor_idx"), "code", "left")
            .join(failed, "code", "left").join(orders.select("code", "pred_date"), "code", "left")
            .select("code", F.coalesce("result", F.lit("missing_tag")).alias("summary_result"),
                    F.coalesce("written", F.lit(0)).cast("long").alias("hours_written"), "anchor",
                    forecast.alias("forecast_result"), "pred_date"))


def nightly_fleet_runs(spark: SparkSession, folder: str, first_until: datetime = FIRST_NIGHT) -> DataFrame:
    """Two nights in a row: the first sees samples before ``first_until``, the second all samples and the first one's tables."""
    left = [fresh_folder(spark, "fleet-night") for _ in range(2)]
    first = run_night(spark, folder, folder, left[0], first_until)
    second = run_night(spark, folder, left[0], left[1])
    return first.select(F.lit(1).alias("night"), "*").union(second.select(F.lit(2).alias("night"), "*"))
