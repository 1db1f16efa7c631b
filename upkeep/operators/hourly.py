"""Hourly summary: eight measures per equipment and clock hour, from the aligned grid intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from upkeep.functions import timecols as tc
from upkeep.functions.roles import is_open
from upkeep.operators.signals import SignalGrid, empty_signal_check

MEASURES = ["amp_max", "amp_min", "amp_avg", "pamp_max", "pamp_min", "pamp_avg", "amp_sum", "non_process"]
CURRENT_STATS = MEASURES[:6]
IDLE_SECONDS = 3600


def _weighted_mean(value, seconds):
    return F.try_divide(F.sum(value * seconds), F.sum(F.when(value.isNotNull(), seconds)))


def hourly_measures(grid: SignalGrid) -> DataFrame:
    """All eight measures per ``(code, time_stamp)`` with at least one grid second, before any filtering."""
    measured = measures_of(grid.aligned)
    return measured.withColumn("time_stamp", tc.from_seconds(F.col("h"))).select("code", "time_stamp", *MEASURES)


def measures_of(aligned: DataFrame) -> DataFrame:
    """All eight measures per ``(code, h)`` of aligned pieces.

    Means are weighted by the seconds each held value lasts, so they equal the
    mean over the one-second grid.
    """
    d = F.col("seconds")
    amp = F.col("amp")
    pamp = F.when(is_open(F.col("valve")), amp).otherwise(F.lit(0.0))
    return aligned.groupBy("code", "h").agg(
        F.max(amp).alias("amp_max"), F.min(amp).alias("amp_min"), _weighted_mean(amp, d).alias("amp_avg"),
        F.max(pamp).alias("pamp_max"), F.min(pamp).alias("pamp_min"), _weighted_mean(pamp, d).alias("pamp_avg"),
        F.max("amp_total").alias("amp_sum"),
        F.sum(F.when(is_open(F.col("valve")), F.lit(0)).otherwise(d)).cast("long").alias("non_process"))


def hourly_current_stats(measures: DataFrame) -> DataFrame:
    return measures.select("code", "time_stamp", "amp_max", "amp_min", "amp_avg")


def hourly_process_current_stats(measures: DataFrame) -> DataFrame:
    return measures.select("code", "time_stamp", "pamp_max", "pamp_min", "pamp_avg")


def hourly_meter_total(measures: DataFrame) -> DataFrame:
    return measures.select("code", "time_stamp", "amp_sum")


def hourly_non_process_seconds(measures: DataFrame) -> DataFrame:
    return measures.select("code", "time_stamp", "non_process")


def _idle(cols=CURRENT_STATS):
    total = F.lit(0.0)
    for c in cols:
        total = total + F.col(c)
    return total == 0


def complete_hours(grid: SignalGrid, measures: DataFrame | None = None) -> DataFrame:
    """Hours of codes that pass the empty-signal check, with every measure present (override not applied)."""
    m = measures if measures is not None else hourly_measures(grid)
    failing = empty_signal_check(grid).select("code")
    ok = grid.spans.select("code").join(failing, "code", "left_anti")
    return m.join(ok, "code", "left_semi").dropna(subset=MEASURES)


def with_idle_hours(complete: DataFrame) -> DataFrame:
    """The idle-hour override: an hour whose current statistics are all zero counts as fully idle."""
    return complete.withColumn("non_process", F.when(_idle(), F.lit(IDLE_SECONDS).cast("long"))
                               .otherwise(F.col("non_process")))


def untrimmed_hourly_summary(grid: SignalGrid, measures: DataFrame | None = None) -> DataFrame:
    """Complete hours after the idle-hour override."""
    return with_idle_hours(complete_hours(grid, measures))


def idle_hour_override(grid: SignalGrid, measures: DataFrame | None = None) -> DataFrame:
    """Complete hours whose non-process seconds the override raised to 3600."""
    c = complete_hours(grid, measures)
    return (c.where(_idle() & (F.col("non_process") < IDLE_SECONDS))
            .select("code", "time_stamp", F.col("non_process").alias("non_process_before")))


def trim_edge_hours(hourly: DataFrame, hour: str = "time_stamp") -> DataFrame:
    """Drop each code's earliest and latest hour: they may still be filling.

    Uses a per-code min/max aggregate joined back, not a window over the code,
    so a code with a large share of rows stays spread over many tasks.
    """
    edges = hourly.groupBy("code").agg(F.min(hour).alias("_lo"), F.max(hour).alias("_hi"))
    return (hourly.join(edges, "code")
            .where((F.col(hour) > F.col("_lo")) & (F.col(hour) < F.col("_hi")))
            .drop("_lo", "_hi"))


def equipment_hourly_summary(grid: SignalGrid) -> DataFrame:
    """Completed hours per equipment: the untrimmed summary without each code's first and last hour."""
    return trim_edge_hours(untrimmed_hourly_summary(grid)).select("code", "time_stamp", *MEASURES)


def summary_status(tags: DataFrame, grid: SignalGrid) -> DataFrame:
    """One status per catalogued code: ``success``, ``missing_tag`` or ``empty_signal``."""
    codes = tags.select("code").distinct()
    complete = grid.spans.select("code", F.lit(True).alias("complete"))
    failing = empty_signal_check(grid).select("code", F.lit(True).alias("empty"))
    return (codes.join(complete, "code", "left").join(failing, "code", "left")
            .select("code", F.when(F.col("complete").isNull(), "missing_tag")
                    .when(F.col("empty").isNotNull(), "empty_signal").otherwise("success").alias("result")))


def stored_hours_audit(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored hours that disagree with freshly summarised ones.

    ``missing``: summarised but not stored.  ``changed``: a measure differs by more than a millionth of the larger
    magnitude; ``changed_measures`` names them.  ``unsupported``: stored, and inside the code's summarised range, but no longer
    summarised.  Hours outside that range are not judged.  ``fresh`` is read twice.
    """
    keys = ["code", "time_stamp"]
    span = fresh.groupBy("code").agg(F.min("time_stamp").alias("first"), F.max("time_stamp").alias("last"))
    judged = stored.join(span, "code").where(F.col("time_stamp").between(F.col("first"), F.col("last")))
    sides = [rows.select(*keys, F.struct(*[_number(m) for m in MEASURES]).alias(side), *rest)
             for rows, side, rest in ((judged, "old", ["txn_time"]), (fresh, "new", []))]
    both = sides[0].join(sides[1], keys, "full")
    differing = F.array_compact(F.array(*[F.when(~_same(F.col(f"old.{m}"), F.col(f"new.{m}")), F.lit(m)) for m in sorted(MEASURES)]))
    names = F.when(F.col("old").isNotNull() & F.col("new").isNotNull(), differing).otherwise(F.array().cast("array<string>"))
    issue = (F.when(F.col("old").isNull(), "missing").when(F.col("new").isNull(), "unsupported")
             .when(F.size("changed_measures") > 0, "changed"))
    return (both.withColumn("changed_measures", names).withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select(*keys, "issue", "changed_measures", "txn_time"))


def _number(measure: str) -> Column:
    """A measure as a double, NaN as null."""
    return F.nanvl(F.col(measure).cast("double"), F.lit(None).cast("double")).alias(measure)


def _same(a: Column, b: Column) -> Column:
    close = F.abs(a - b) <= F.lit(1e-6) * F.greatest(F.abs(a), F.abs(b))
    return a.eqNullSafe(b) | F.coalesce(close, F.lit(False))
