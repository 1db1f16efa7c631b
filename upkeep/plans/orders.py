"""Work-order jobs: thresholds, crossings, scheduling and the append-only log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from upkeep import schemas
from upkeep.operators import orders as od, workdays as wd
from upkeep.session import fresh_folder, materialize
from upkeep.sinks import tables as sk
from upkeep.sources import tables as tb


def capacity_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """One rated capacity per equipment and its service threshold."""
    return od.capacity_thresholds(tb.read_capacity(spark, folder))


def crossings_of(spark: SparkSession, folder: str, forecast: DataFrame) -> DataFrame:
    return od.first_threshold_crossing(forecast, capacity_thresholds(spark, folder))


def first_threshold_crossing(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest stored prediction per equipment inside its service band."""
    return crossings_of(spark, folder, tb.read_forecast(spark, folder))


def schedule_from(spark: SparkSession, folder: str, forecast: DataFrame) -> DataFrame:
    holidays = wd.holiday_dates(tb.read_holidays(spark, folder))
    return od.work_order_schedule(crossings_of(spark, folder, forecast), holidays)


def work_order_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Inspection orders from the stored forecasts, on business days."""
    return schedule_from(spark, folder, tb.read_forecast(spark, folder))


def unscheduled_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Crossings of the stored forecasts whose date found no business day."""
    holidays = wd.holiday_dates(tb.read_holidays(spark, folder))
    return od.unscheduled_crossings(crossings_of(spark, folder, tb.read_forecast(spark, folder)), holidays)


def work_order_append(spark: SparkSession, folder: str, clock=None) -> DataFrame:
    """The work-order log with this run's orders appended."""
    new = work_order_schedule(spark, folder)
    return sk.append(tb.read_work_orders(spark, folder), new, clock if clock is not None else sk.run_clock())


def latest_work_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The current planned inspection per equipment from the log."""
    return od.latest_work_orders(tb.read_work_orders(spark, folder))


def append_work_orders(orders: DataFrame, log_path: str, clock=None) -> str:
    """Append orders, stamped with the run's clock, to a work-order log folder."""
    stamped = orders.withColumn("txn_time", clock if clock is not None else sk.run_clock())
    return sk.append_rows(stamped.select("code", "pred_date", "work_type", "remark", "txn_time"), log_path)


def update_inspection_plan(spark: SparkSession, folder: str, additions: str, clock=None) -> DataFrame:
    """Compare the standing inspections with those that the stored forecasts call for, and append new and moved ones to ``additions``.

    The work-order log is the stored table and what earlier runs appended to ``additions``.  A rerun finds those orders
    unchanged and appends nothing.
    """
    log = tb.read_work_orders(spark, folder).unionByName(sk.read_or_empty(spark, additions, schemas.WORK_ORDER_LOG))
    due = materialize(work_order_schedule(spark, folder), "orders-due")
    changes = materialize(od.inspection_plan_changes(od.latest_work_orders(log), due, tb.read_forecast(spark, folder)), "plan-changes")
    changed = changes.where(F.col("change").isin("new", "moved")).select("code")
    append_work_orders(due.join(changed, "code", "left_semi"), additions, clock)
    return changes


def inspection_plan_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Which inspections are new, moved, unchanged or no longer called for."""
    return update_inspection_plan(spark, folder, fresh_folder(spark, "work-orders"))
