"""Hourly measures from carried state: an hour needs its own samples and what each signal held when it began.

A small table with one row per signal and hour (:func:`hour_ends`) tells what every later hour inherits, and from when to
when a machine is summarised.  So a late sample changes its own hour and those that inherit its value, and only their
samples are read again.  Samples belong to the hour of the first whole second at or after them, when they take effect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from upkeep.functions import timecols as tc
from upkeep.functions.roles import AMP, AMP_TOTAL, OPEN, ROLES, VALVE
from upkeep.operators import hourly as hr
from upkeep.operators.signals import aligned_pieces, last_per_second
from upkeep.operators.tags import complete_codes, tag_role_resolution

SIGNAL_HOUR = ["code", "role", "h"]


def role_samples(tags: DataFrame, analog: DataFrame, digital: DataFrame) -> DataFrame:
    """Samples of machines with all three role tags: ``code, role, h, day, time_stamp, num_val, str_val, seq``.

    ``h`` is the start of the sample's hour in seconds, ``day`` the date of that hour.  Repeats and corrections are kept.
    """
    resolved = tag_role_resolution(tags)
    chosen = resolved.join(complete_codes(resolved), "code", "left_semi").select("code", "role", "tag_id")
    no_number, no_text = F.lit(None).cast("double"), F.lit(None).cast("string")
    rows = (analog.select("tag_id", "time_stamp", F.col("tag_val").alias("num_val"), no_text.alias("str_val"), "seq", F.lit(False).alias("is_valve"))
            .unionByName(digital.select("tag_id", "time_stamp", no_number.alias("num_val"), F.col("tag_val").alias("str_val"), "seq", F.lit(True).alias("is_valve"))))
    own = rows.where(F.col("time_stamp").isNotNull()).join(chosen, "tag_id").where(F.col("is_valve") == (F.col("role") == VALVE))
    hour = tc.hour_floor(tc.ceil_seconds(F.col("time_stamp")))
    return (own.withColumn("h", hour).withColumn("day", F.to_date(tc.from_seconds(F.col("h"))))
            .select("code", "role", "h", "day", "time_stamp", "num_val", "str_val", "seq"))


def hour_ends(samples: DataFrame) -> DataFrame:
    """Per signal and hour with samples: the value held at its end (``v``), its first sample, and when it had values.

    Of samples with the same time stamp the last arrival counts.  ``seen`` is the first second at which the held value is not null.
    """
    following = F.lead("time_stamp").over(Window.partitionBy(*SIGNAL_HOUR).orderBy("time_stamp", "seq"))
    latest = samples.withColumn("following", following).where(F.col("following").isNull() | (F.col("following") != F.col("time_stamp")))
    sec = tc.ceil_seconds(F.col("time_stamp"))
    has_value = F.col("num_val").isNotNull() | F.col("str_val").isNotNull()
    ends_second = F.col("following").isNull() | (tc.ceil_seconds(F.col("following")) != sec)
    valued, v = F.when(has_value, F.col("time_stamp")), F.struct("num_val", "str_val")
    return latest.groupBy(*SIGNAL_HOUR).agg(
        F.max_by(v, "time_stamp").alias("v"), F.min("time_stamp").alias("first_ts"), F.min_by(v, "time_stamp").alias("first_v"),
        F.min(valued).alias("first_valid"), F.max(valued).alias("last_valid"), F.min(F.when(has_value & ends_second, sec)).alias("seen"))


def machine_spans(ends: DataFrame) -> DataFrame:
    """Per machine whose signals all had a value: the first and last second to summarise.

    ``opened`` is the second from which a valve that starts open counts as open, or null; ``complete`` tells whether every signal
    holds a value within the span.
    """
    of = lambda role, column: F.when(F.col("role") == role, F.col(column))
    per = ends.groupBy("code").agg(
        F.min("first_ts").alias("earliest"), F.min(of(VALVE, "first_ts")).alias("valve_ts"),
        F.min_by(of(VALVE, "first_v"), of(VALVE, "first_ts")).alias("valve_v"),
        *[F.min(of(r, "first_valid")).alias(f"first_{r}") for r in ROLES], *[F.max(of(r, "last_valid")).alias(f"last_{r}") for r in ROLES],
        *[F.min(of(r, "seen")).alias(f"seen_{r}") for r in ROLES]).dropna(subset=[f"first_{r}" for r in ROLES])
    start = F.least(*[F.col(f"first_{r}") for r in ROLES])
    end = tc.floor_seconds(F.least(*[F.col(f"last_{r}") for r in ROLES]))
    opens = (F.col("valve_v.str_val") == OPEN) & (start < F.col("valve_ts"))
    spans = per.select("code", tc.floor_seconds(F.col("earliest")).alias("first_sec"), end.alias("last_sec"),
                       F.when(opens & (tc.ceil_seconds(start) <= end), tc.ceil_seconds(start)).alias("opened"), "valve_ts",
                       *[f"seen_{r}" for r in ROLES])
    held = lambda r: F.coalesce(F.col(f"seen_{r}") <= F.col("last_sec"), F.lit(False))
    return spans.select("code", "first_sec", "last_sec", "opened", "valve_ts",
                        (held(AMP) & held(AMP_TOTAL) & (held(VALVE) | F.col("opened").isNotNull())).alias("complete"))


def hour_inputs(ends: DataFrame, spans: DataFrame) -> DataFrame:
    """``code, h, inputs``: for every hour of the spans, all that its measures depend on besides its own samples.

    These are its first second and the one after its last, the three values held when it begins, and the second at which
    a valve that starts open is taken as open.
    """
    first_valve = tc.hour_floor(tc.ceil_seconds(F.col("valve_ts")))
    opened = spans.where(tc.hour_floor(F.col("opened")) < first_valve).select(
        "code", F.lit(VALVE).alias("role"), tc.hour_floor(F.col("opened")).alias("h"),
        F.struct(F.lit(None).cast("double").alias("num_val"), F.lit(OPEN).alias("str_val")).alias("v"))
    last_hour = tc.hour_floor(F.col("last_sec"))
    following = F.lead("h").over(Window.partitionBy("code", "role").orderBy("h"))  # a row for each hour, not for each sample
    carried = (ends.select("code", "role", "h", "v").unionByName(opened).withColumn("next_h", following)
               .join(spans.select("code", last_hour.alias("last_h")), "code").where(F.col("h") < F.col("last_h"))
               .withColumn("h", F.explode(F.sequence(F.col("h") + tc.HOUR, F.least("next_h", "last_h"), F.lit(tc.HOUR))))
               .groupBy("code", "h").agg(*[F.max(F.when(F.col("role") == r, F.col("v"))).alias(r) for r in ROLES]))
    hours = spans.withColumn("h", F.explode(F.sequence(tc.hour_floor(F.col("first_sec")), last_hour, F.lit(tc.HOUR))))
    return hours.join(carried, ["code", "h"], "left").select("code", "h", F.struct(
        F.greatest("h", "first_sec").alias("start"), F.least(F.col("h") + tc.HOUR, F.col("last_sec") + 1).alias("end"),
        F.when(tc.hour_floor(F.col("opened")) == F.col("h"), F.col("opened")).alias("opened"),
        F.col(f"{AMP}.num_val").alias(AMP), F.col(f"{AMP_TOTAL}.num_val").alias(AMP_TOTAL), F.col(f"{VALVE}.str_val").alias(VALVE)).alias("inputs"))


def hours_measured(inputs: DataFrame, samples: DataFrame) -> DataFrame:
    """``code, h`` and the eight measures of the hours in ``inputs``, from the ``samples`` of those hours."""
    def point(role: str, sec: Column, value: Column, rank: int) -> Column:
        number, text = (F.lit(None), value) if role == VALVE else (value, F.lit(None))
        return F.struct(F.lit(role).alias("role"), sec.alias("sec"), number.cast("double").alias("num_val"), text.cast("string").alias("str_val"), F.lit(rank).alias("rank"))

    begins = [point(r, F.col("inputs.start"), F.col(f"inputs.{r}"), 0) for r in ROLES]
    opens = point(VALVE, F.col("inputs.opened"), F.lit(OPEN), 1)
    ends = inputs.select("code", "h", (F.col("inputs.end") - 1).alias("grid_end_sec"))
    held = inputs.select("code", "h", (F.col("inputs.end") - 1).alias("grid_end_sec"), F.inline(F.array(*begins, opens)))
    sampled = samples.join(ends, ["code", "h"]).withColumns({"sec": tc.ceil_seconds(F.col("time_stamp")), "rank": F.lit(2)})
    points = (held.withColumns({"time_stamp": F.lit(None).cast("timestamp_ntz"), "seq": F.lit(None).cast("long")})
              .unionByName(sampled.select(*held.columns, "time_stamp", "seq")).where(F.col("sec") <= F.col("grid_end_sec")))
    # Dealt by machine and hour once, which serves all steps that follow.
    pieces = last_per_second(points.repartition("code", "h"), ["code", "h", "role"], "rank", "time_stamp", "seq")
    return hr.measures_of(aligned_pieces(pieces.withColumnRenamed("sec", "start")))


def finished_hours(measured: DataFrame, spans: DataFrame) -> DataFrame:
    """The summary of measured hours: complete ones of complete machines, without each machine's first and last."""
    whole = measured.join(spans.where("complete").select("code"), "code", "left_semi").dropna(subset=hr.MEASURES)
    return hr.trim_edge_hours(hr.with_idle_hours(whole), "h").withColumn("time_stamp", tc.from_seconds(F.col("h"))).select("code", "time_stamp", *hr.MEASURES)
