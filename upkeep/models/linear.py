"""Least-squares straight line per training window, evaluated at future midnights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def linear_trend_forecast(training: DataFrame, future: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit ``y = a + b t`` (``t`` in hours since the window's first hour) and predict at midnights.

    Uses Spark's ``regr_slope`` / ``regr_intercept`` aggregates, which skip
    null ``y``; windows with fewer than two known values give no rows.
    """
    keys = list(keys)
    first = training.groupBy(*keys).agg(F.min("idx").alias("_i0"))
    tr = training.join(first, keys).withColumn("_t", (F.col("idx") - F.col("_i0")).cast("double"))
    fit = tr.groupBy(*keys).agg(
        F.regr_slope("y", "_t").alias("b"), F.regr_intercept("y", "_t").alias("a"),
        F.regr_count("y", "_t").alias("n"), F.first("_i0").alias("_i0"))
    fit = fit.where(F.col("n") >= 2)
    fut = future.where(F.col("is_midnight"))
    t = (F.col("idx") - F.col("_i0")).cast("double")
    carry = [] if "code" in keys else ["code"]
    return (fut.join(fit, keys)
            .select(*keys, *carry, F.col("ds").alias("time_stamp"), (F.col("a") + F.col("b") * t).alias("pred_amp_sum")))
