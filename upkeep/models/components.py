"""Hourly forecasts from stored trend-and-seasonality models, split into their parts, in built-in functions.

The parameters come from :func:`upkeep.models.grouped.fit_trend_seasonal`, so any horizon can be predicted later without fitting again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from upkeep.functions import timecols as tc
from upkeep.models.trend_seasonal import DAILY_ORDER, WEEKLY_ORDER

DAY_SECONDS, WEEK_SECONDS = 24 * tc.HOUR, 7 * 24 * tc.HOUR


def _waves(seconds: Column, period: int, order: int, first: int) -> Column:
    """The sum of sine and cosine terms over a period, with coefficients from place ``first`` of ``betas`` on."""
    turn = F.pmod(seconds, F.lit(period)) * (2 * math.pi / period)
    total = F.lit(0.0)
    for n in range(order):
        total = total + F.get("betas", F.lit(first + 2 * n)) * F.sin((n + 1) * turn) + F.get("betas", F.lit(first + 2 * n + 1)) * F.cos((n + 1) * turn)
    return total


def components(models: DataFrame, horizon_hours: int) -> DataFrame:
    """``trend``, ``daily`` and ``weekly`` parts and their sum ``predicted`` for each hour ``h`` = 1, 2 ... after each model's training window.

    All columns of ``models`` but its parameters are kept.  Models whose fit failed give no rows.
    """
    bends = F.zip_with("changepoint_hours", "deltas", lambda hour, delta: F.struct(hour.alias("hour"), delta.alias("delta")))
    # Every bend lies in the training window, so beyond it the trend is one line through the window's end, worked out once per model.
    line = {"slope": F.col("slope") + F.aggregate("deltas", F.lit(0.0), lambda total, delta: total + delta),
            "intercept": F.col("intercept") - F.aggregate(bends, F.lit(0.0), lambda total, b: total + b["delta"] * b["hour"]) / F.col("span_hours")}
    lines = models.where(F.col("y_scale").isNotNull()).withColumns(line).drop("changepoint_hours", "deltas")
    hours = lines.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon_hours))))
    at = hours.withColumn("ds", tc.add_hours(F.col("last_ds"), F.col("h")))
    share = tc.hours_between(F.col("ds"), F.col("origin_ds")) / F.col("span_hours")
    seconds = tc.floor_seconds(F.col("ds"))
    parts = {"trend": F.col("intercept") + F.col("slope") * share, "daily": _waves(seconds, DAY_SECONDS, DAILY_ORDER, 0),
             "weekly": _waves(seconds, WEEK_SECONDS, WEEKLY_ORDER, 2 * DAILY_ORDER)}
    out = at.withColumns({name: part * F.col("y_scale") for name, part in parts.items()})
    used = ("n", "y_scale", "first_ds", "origin_ds", "last_ds", "span_hours", "intercept", "slope", "betas", "sigma", "status")
    return out.withColumn("predicted", F.col("trend") + F.col("daily") + F.col("weekly")).drop(*used)
