"""Service thresholds, threshold crossings and inspection work orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from upkeep.functions.roles import WORK_TYPE_REGULAR
from upkeep.operators.workdays import business_day_adjust

BAND_WIDTH = 1_000_000.0
HOURS_PER_DAY = 24


def _nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c)]


def capacity_thresholds(capacity: DataFrame) -> DataFrame:
    """One capacity row per code and its service threshold ``capa_value * 24 * design_op_days``.

    Several rows for a code: the smallest ``design_op_days``, then
    ``capa_value``, then ``plant`` wins, nulls last at each step.
    """
    pick = F.min(F.struct(*_nulls_last("design_op_days"), *_nulls_last("capa_value"), *_nulls_last("plant")))
    per = capacity.groupBy("code").agg(pick.alias("p"))
    return per.select(
        "code", F.col("p.plant").alias("plant"), F.col("p.design_op_days").alias("design_op_days"),
        F.col("p.capa_value").alias("capa_value"),
        (F.col("p.capa_value") * F.lit(float(HOURS_PER_DAY)) * F.col("p.design_op_days").cast("double"))
        .alias("threshold"))


def first_threshold_crossing(forecast: DataFrame, thresholds: DataFrame,
                             width: float | None = BAND_WIDTH, by: tuple[str, ...] = ()) -> DataFrame:
    """Earliest prediction per code (and per ``by`` columns) inside ``[threshold, threshold + width)``."""
    th = thresholds.where(F.col("threshold").isNotNull()).select("code", "threshold")
    j = forecast.join(th, "code")
    band = F.col("pred_amp_sum") >= F.col("threshold")
    if width is not None:
        band = band & (F.col("pred_amp_sum") < F.col("threshold") + F.lit(width))
    first = (j.where(band).groupBy(*by, "code", "threshold")
             .agg(F.min(F.struct("time_stamp", "pred_amp_sum")).alias("f")))
    return first.select(*by, "code", "threshold", F.col("f.time_stamp").alias("crossing_ts"),
                        F.col("f.pred_amp_sum").alias("pred_amp_sum"))


def work_order_candidates(crossings: DataFrame, holidays: DataFrame) -> DataFrame:
    """Each crossing with its business day, ``adjusted`` null when none was found."""
    c = crossings.withColumn("day", F.to_date("crossing_ts"))
    adj = business_day_adjust(c.select("day"), holidays)
    return c.join(adj, "day", "left")


def work_order_schedule(crossings: DataFrame, holidays: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Work orders ``(code, pred_date, work_type, remark)`` for crossings that found a business day."""
    cand = work_order_candidates(crossings, holidays)
    return (cand.where(F.col("adjusted").isNotNull())
            .select(*by, "code", F.col("adjusted").alias("pred_date"),
                    F.lit(WORK_TYPE_REGULAR).alias("work_type"), F.lit("").alias("remark")))


def unscheduled_crossings(crossings: DataFrame, holidays: DataFrame) -> DataFrame:
    """Crossings whose date found no business day, reported as ``no_business_day``."""
    cand = work_order_candidates(crossings, holidays)
    return cand.where(F.col("adjusted").isNull()).select(
        "code", "crossing_ts", F.lit("no_business_day").alias("result"))


def latest_work_orders(log: DataFrame) -> DataFrame:
    """The most recently written order per code, with the code's number of log rows."""
    key = F.struct("txn_time", "pred_date", F.col("remark").isNotNull().alias("_has"), "remark", "work_type")
    per = log.groupBy("code").agg(F.max(key).alias("k"), F.count(F.lit(1)).alias("orders"))
    return per.select("code", F.col("k.pred_date").alias("pred_date"), F.col("k.work_type").alias("work_type"),
                      F.col("k.remark").alias("remark"), F.col("k.txn_time").alias("txn_time"), "orders")


def inspection_plan_changes(standing: DataFrame, due: DataFrame, forecast: DataFrame) -> DataFrame:
    """How each machine's newly computed order (``due``) differs from its standing one; both hold one order per ``code``.

    ``change`` is ``new``, ``moved`` or ``unchanged``; a standing order without a new one is ``not_due`` if ``forecast`` has rows
    for the machine, else ``no_forecast``.
    """
    known = forecast.select("code").distinct().withColumn("forecast", F.lit(True))
    both = (standing.select("code", F.col("pred_date").alias("old_date")).join(due.select("code", F.col("pred_date").alias("new_date")), "code", "full")
            .join(known, "code", "left"))
    change = (F.when(F.col("old_date").isNull(), "new")
              .when(F.col("new_date").isNull(), F.when(F.col("forecast"), "not_due").otherwise("no_forecast"))
              .when(F.col("old_date") == F.col("new_date"), "unchanged").otherwise("moved"))
    return both.select("code", "old_date", "new_date", F.datediff("new_date", "old_date").alias("days_moved"), change.alias("change"))
