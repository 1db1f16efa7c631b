"""upkeep: fleet-wide equipment telemetry and maintenance planning on Spark.

The library turns raw sensor samples into hourly summaries, accumulates each
machine's process current since its last shutdown, forecasts it, and converts
the first forecast crossing of a service threshold into an inspection date on
a business day.  Every operator is a ``DataFrame -> DataFrame`` function that
handles all equipment in one Spark job.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
