"""Calendar jobs: holiday dates and business-day adjustment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from upkeep.operators import workdays as wd
from upkeep.sources import tables as tb


def forecast_days(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct dates of the stored forecast stamps."""
    return tb.read_forecast(spark, folder).select(F.to_date("time_stamp").alias("day")).distinct()


def holiday_dates(spark: SparkSession, folder: str, country: str = wd.DEFAULT_COUNTRY,
                  years: list[int] | None = None) -> DataFrame:
    """Distinct holidays of one country over the chosen years (all by default)."""
    return wd.holiday_dates(tb.read_holidays(spark, folder), country, years)


def weekend_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast dates moved off weekends."""
    return wd.weekend_shift(forecast_days(spark, folder))


def business_day_adjust(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast dates moved to their inspection business day."""
    return wd.business_day_adjust(forecast_days(spark, folder), holiday_dates(spark, folder))


def business_day_table(spark: SparkSession, folder: str) -> DataFrame:
    """The adjusted business day of every date in the calendar's years."""
    return wd.business_day_table(holiday_dates(spark, folder))
