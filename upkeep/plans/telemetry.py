"""Jobs over the tag catalogue and raw samples, up to the fleet hourly summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from upkeep.operators import hourly as hr, samples as sm, signals as sg, tags as tg
from upkeep.session import materialize
from upkeep.sinks import tables as sk
from upkeep.sources import tables as tb


def signal_grid(spark: SparkSession, folder: str) -> sg.SignalGrid:
    return sg.SignalGrid(tb.read_tags(spark, folder), tb.read_analog(spark, folder), tb.read_digital(spark, folder))


def tag_role_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """The tag chosen for each equipment's current, meter total and valve roles."""
    return tg.tag_role_resolution(tb.read_tags(spark, folder))


def tag_catalog_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Equipment with a missing role tag or a role carried by several tags."""
    return tg.tag_catalog_issues(tb.read_tags(spark, folder))


def clean_analog_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric samples reduced to the last arrival per tag and time stamp."""
    return sm.clean_samples(tb.read_analog(spark, folder))


def clean_digital_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Valve samples reduced to the last arrival per tag and time stamp."""
    return sm.clean_samples(tb.read_digital(spark, folder))


def sample_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw samples set aside: no time stamp, an uncatalogued tag, or overtaken by a later arrival."""
    return sm.sample_quarantine(tb.read_analog(spark, folder), tb.read_digital(spark, folder),
                                tb.read_tags(spark, folder))


def write_quarantine(spark: SparkSession, folder: str, target: str) -> str:
    """Write the quarantined samples to their own new table; the sample tables stay as they are."""
    return sk.write_new_table(sample_quarantine(spark, folder), target)


def duplicate_sample_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per tag: exact repeats, corrected stamps and late arrivals in the sample feed."""
    return sm.duplicate_sample_report(tb.read_analog(spark, folder), tb.read_digital(spark, folder))


def valve_state_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Valve texts other than exactly OPEN or CLOSE, per tag and text."""
    return sm.valve_state_anomalies(sm.clean_samples(tb.read_digital(spark, folder)))


def named_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned samples of every equipment's three role signals, in one long table."""
    return signal_grid(spark, folder).named


def signal_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """First and last valued time and sample count per equipment signal."""
    return sg.signal_bounds(signal_grid(spark, folder).named)


def common_span(spark: SparkSession, folder: str) -> DataFrame:
    """Per equipment, the summary span, its one-second grid bounds and whether the valve starts open."""
    g = signal_grid(spark, folder)
    return sg.common_span(g.tags, g.named)


def held_signal_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Each signal as sample-and-hold runs on whole seconds inside its equipment's grid."""
    return sg.held_signal_intervals(signal_grid(spark, folder))


def aligned_state_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of constant (current, meter total, valve) per equipment over its grid."""
    return sg.aligned_state_intervals(signal_grid(spark, folder))


def second_grid_window(spark: SparkSession, folder: str, start: str = "2026-02-26 06:00:00",
                       end: str = "2026-02-26 07:00:00", codes: list[str] | None = None) -> DataFrame:
    """One row per aligned grid second in a chosen window, for inspection."""
    return sg.second_grid_window(signal_grid(spark, folder), start, end, codes)


def empty_signal_check(spark: SparkSession, folder: str) -> DataFrame:
    """Equipment with a signal that holds no value inside its clipped span."""
    return sg.empty_signal_check(signal_grid(spark, folder))


def first_whole_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per equipment, the first whole clock hour on its grid where any signal holds a value."""
    return sg.first_whole_hour(signal_grid(spark, folder))


def hourly_current_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly max, min and time-weighted mean of the held current."""
    return hr.hourly_current_stats(hr.hourly_measures(signal_grid(spark, folder)))


def hourly_process_current_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly statistics of the current while the valve is open, closed seconds as zero."""
    return hr.hourly_process_current_stats(hr.hourly_measures(signal_grid(spark, folder)))


def hourly_meter_total(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly highest held meter-total reading."""
    return hr.hourly_meter_total(hr.hourly_measures(signal_grid(spark, folder)))


def hourly_non_process_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly count of grid seconds with the valve not exactly OPEN."""
    return hr.hourly_non_process_seconds(hr.hourly_measures(signal_grid(spark, folder)))


def untrimmed_hourly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Complete hourly rows after the idle-hour override, before edge hours are trimmed."""
    return hr.untrimmed_hourly_summary(signal_grid(spark, folder))


def idle_hour_override(spark: SparkSession, folder: str) -> DataFrame:
    """Hours forced to 3,600 idle seconds because every current statistic was zero."""
    return hr.idle_hour_override(signal_grid(spark, folder))


def equipment_hourly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The fleet hourly summary of completed hours."""
    return hr.equipment_hourly_summary(signal_grid(spark, folder))


def hourly_summary_merge(spark: SparkSession, folder: str, clock=None) -> DataFrame:
    """The stored hourly table with the fleet summary upserted on (code, time_stamp)."""
    new = equipment_hourly_summary(spark, folder)
    return sk.upsert(tb.read_hourly(spark, folder), new, ["code", "time_stamp"],
                     clock if clock is not None else sk.run_clock())


def stored_hours_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored hours that are missing, outdated or no longer supported by the raw samples."""
    fresh = materialize(equipment_hourly_summary(spark, folder), "audited-hours")
    return hr.stored_hours_audit(tb.read_hourly(spark, folder), fresh)


def summary_status(spark: SparkSession, folder: str) -> DataFrame:
    """One status per catalogued code for the fleet summary run."""
    g = signal_grid(spark, folder)
    return hr.summary_status(g.tags, g)


def run_hourly_summary(spark: SparkSession, folder: str, target: str, status_target: str | None = None,
                       clock=None) -> str:
    """Summarise every machine and write the merged hourly table (and statuses) to new folders."""
    merged = hourly_summary_merge(spark, folder, clock)
    sk.write_new_table(merged, target)
    if status_target:
        sk.write_new_table(summary_status(spark, folder), status_target)
    return target
