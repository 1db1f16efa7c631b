"""Incremental and streaming hourly summaries that compute only the hours touched by new samples.

The state of a run lies in append-only tables below one folder: the samples of all machines by day, what each signal held at the
end of each hour, the measures of each hour together with what they were computed from, and the resulting changes of the
hourly table.  New samples add to the first.  An hour is computed again if it received samples, or if what it inherits from
earlier hours or its machine's span has changed; only the days of those hours are read.  The first and last hour of each
machine stay withheld.

Every run writes its rows under an attempt of its own and its mark last.  Rows count once their attempt is finished, so a run
that is stopped anywhere leaves nothing behind, and the next one starts from the last finished mark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from upkeep import schemas
from upkeep.operators import carried_hours as ch, hourly as hr
from upkeep.session import fresh_folder
from upkeep.sinks import tables as sk
from upkeep.sources import tables as tb
from upkeep.streaming.state import Attempt, batch_limit

KEYS = ["code", "time_stamp"]
MEASURES = hr.MEASURES
_VALUE = "struct<num_val: double, str_val: string>"
SAMPLES = "code string, role string, h long, day date, time_stamp timestamp_ntz, num_val double, str_val string, seq long"
ENDS = (f"code string, role string, h long, v {_VALUE}, first_ts timestamp_ntz, first_v {_VALUE}, "
        "first_valid timestamp_ntz, last_valid timestamp_ntz, seen long")
HOURS = ("code string, h long, inputs struct<start: long, end: long, opened: long, amp: double, amp_total: double, valve: string>, "
         "amp_max double, amp_min double, amp_avg double, pamp_max double, pamp_min double, pamp_avg double, amp_sum double, non_process long")
CHANGES = T.StructType(schemas.HOURLY_SUMMARY.fields + [T.StructField("withdrawn", T.BooleanType())])
#: A run reads whole days up to this many; beyond it, all days.
MOST_DAYS = 1000


def current_hourly(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The hourly table with a ``logged`` flag: the newest logged row of an hour, or the stored one if there is none or it was withdrawn."""
    newest = sk.latest_per_key(changes, KEYS, ["version"]).where(~F.col("withdrawn")).select(*stored.columns)
    kept = stored.join(newest.select(*KEYS), KEYS, "left_anti").select(*stored.columns)
    return kept.withColumn("logged", F.lit(False)).unionByName(newest.withColumn("logged", F.lit(True)))


def hourly_changes(recomputed: DataFrame, current: DataFrame) -> DataFrame:
    """What to log for the recomputed equipment: new or different (null-safe) hours, and logged hours that are gone."""
    cur = current.select(*KEYS, *[F.col(m).alias(f"_c_{m}") for m in MEASURES], "logged")
    both = recomputed.select(*KEYS, *MEASURES, F.lit(True).alias("_now")).join(cur, KEYS, "full")
    same = F.col("logged").isNotNull()
    for m in MEASURES:
        same = same & F.col(m).eqNullSafe(F.col(f"_c_{m}"))
    gone = F.col("_now").isNull()
    return both.where(F.when(gone, F.col("logged")).otherwise(~same)).select(*KEYS, *MEASURES, gone.alias("withdrawn"))


def samples_of(run: Attempt, hours: DataFrame) -> DataFrame:
    """All samples of the given hours (``h`` and any of ``code``, ``role``), read from the partitions of their days alone."""
    days = [r[0] for r in hours.select(F.to_date(F.timestamp_seconds("h").cast("timestamp_ntz")).alias("day")).distinct().limit(MOST_DAYS + 1).collect()]
    samples = run.rows("samples", SAMPLES)
    if len(days) <= MOST_DAYS:
        samples = samples.where(F.col("day").isin(days))
    return samples.join(hours, hours.columns, "left_semi")


def absorb(run: Attempt, tags: DataFrame, stored: DataFrame, analog: DataFrame, digital: DataFrame, marks: dict[str, int],
           clock: Column | None = None, follow: Callable[[Attempt], None] | None = None) -> None:
    """Add new samples to the state, compute the hours that they change, and finish with ``marks``.

    ``follow`` may add what depends on the changed hours; it counts together with them.
    """
    run.append(ch.role_samples(tags, analog, digital), "samples", SAMPLES, "day")
    touched = run.own("samples", SAMPLES).select(*ch.SIGNAL_HOUR).distinct()
    run.append(ch.hour_ends(samples_of(run, touched)), "ends", ENDS)
    codes = run.own("ends", ENDS).select("code").distinct()
    ends = run.latest("ends", ENDS, ch.SIGNAL_HOUR).join(codes, "code", "left_semi")
    spans = run.keep(ch.machine_spans(ends))

    before = run.latest("hours", HOURS, ["code", "h"]).join(codes, "code", "left_semi").select("code", "h", F.col("inputs").alias("before"))
    now = ch.hour_inputs(ends, spans).join(before, ["code", "h"], "full")
    sampled = touched.select("code", "h").distinct().withColumn("sampled", F.lit(True))
    due = run.keep(now.join(sampled, ["code", "h"], "left").where(
        (F.col("inputs").isNotNull() & F.col("sampled").isNotNull()) | ~F.col("inputs").eqNullSafe(F.col("before"))).select("code", "h", "inputs"))
    inputs = due.where(F.col("inputs").isNotNull())
    measured = ch.hours_measured(inputs, samples_of(run, inputs.select("code", "h")))
    run.append(due.join(measured, ["code", "h"], "left"), "hours", HOURS)

    hours = run.latest("hours", HOURS, ["code", "h"]).where(F.col("inputs").isNotNull()).join(codes, "code", "left_semi")
    current = current_hourly(stored, run.rows("hourly_log", CHANGES, own=False)).join(codes, "code", "left_semi")
    changes = hourly_changes(ch.finished_hours(hours.select("code", "h", *MEASURES), spans), current)
    run.append(changes.withColumn("txn_time", clock if clock is not None else sk.run_clock()), "hourly_log", CHANGES)
    if follow:
        follow(run)
    run.finish(marks)


def refresh_step(spark: SparkSession, folder: str, state_dir: str, upto: dict[str, int] | None = None,
                 clock: Column | None = None) -> dict[str, int]:
    """One incremental run: consume samples above the stored marks (up to ``upto``), upsert changed hours, return the new marks."""
    run = Attempt(spark, state_dir)
    marks, new, upto = run.marks(), {}, upto or {}
    tops = {}
    for source, table in (("analog", tb.read_analog(spark, folder)), ("digital", tb.read_digital(spark, folder))):
        new[source] = table.where(F.col("seq") > F.lit(marks.get(source, -1)))
        if source in upto:
            new[source] = new[source].where(F.col("seq") <= F.lit(upto[source]))
        top = new[source].agg(F.max("seq")).first()[0]
        tops[source] = marks.get(source, -1) if top is None else top
    if tops != {source: marks.get(source, -1) for source in tops}:
        # rows that arrive during the run have a greater seq and wait for the next one
        rows = [new[source].where(F.col("seq") <= F.lit(tops[source])) for source in ("analog", "digital")]
        absorb(run, tb.read_tags(spark, folder), tb.read_hourly(spark, folder), *rows, tops, clock)
    return tops


def maintained_hourly(spark: SparkSession, folder: str, state_dir: str) -> DataFrame:
    """The hourly table as maintained: stored rows with all changes of finished runs applied."""
    changes = Attempt(spark, state_dir).rows("hourly_log", CHANGES)
    return current_hourly(tb.read_hourly(spark, folder), changes).drop("logged")


def incremental_hourly_refresh(spark: SparkSession, folder: str, steps: int = 3) -> DataFrame:
    """Consume all samples in ``steps`` incremental runs, resuming from stored marks, and return the table."""
    state_dir = fresh_folder(spark, "hourly-refresh")
    tops = {"analog": tb.read_analog(spark, folder).agg(F.max("seq")).first()[0] or 0,
            "digital": tb.read_digital(spark, folder).agg(F.max("seq")).first()[0] or 0}
    for k in range(1, steps + 1):
        refresh_step(spark, folder, state_dir, {source: (top * k) // steps for source, top in tops.items()})
    return maintained_hourly(spark, folder, state_dir)


def _sample_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType, files_per_trigger: int | None) -> DataFrame:
    return (spark.readStream.schema(schema).options(**batch_limit(files_per_trigger))
            .parquet(tb.table_path(folder, name, "*.parquet")))


def start_hourly_stream(spark: SparkSession, folder: str, state_dir: str, files_per_trigger: int | None = None,
                        available_now: bool = True, follow: Callable[[Attempt], None] | None = None):
    """Keep the hourly table current from the sample tables read as streams, and with ``follow`` what depends on it.

    Each micro-batch is absorbed like an incremental run.  One that is replayed after a failure is skipped if its attempt had
    finished, so nothing is lost or counted twice.
    """
    no_number, no_text = F.lit(None).cast("double"), F.lit(None).cast("string")
    analog = _sample_stream(spark, folder, "analog_samples", schemas.ANALOG_SAMPLES, files_per_trigger).select(
        F.lit("analog").alias("source"), "tag_id", "time_stamp", F.nanvl("tag_val", no_number).alias("num_val"), no_text.alias("str_val"), "seq")
    digital = _sample_stream(spark, folder, "digital_samples", schemas.DIGITAL_SAMPLES, files_per_trigger).select(
        F.lit("digital").alias("source"), "tag_id", "time_stamp", no_number.alias("num_val"), F.col("tag_val").alias("str_val"), "seq")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        run = Attempt(session, state_dir)
        if run.marks().get("batch", -1) >= batch_id:
            return
        rows = [batch.where(F.col("source") == source).select("tag_id", "time_stamp", F.col(value).alias("tag_val"), "seq")
                for source, value in (("analog", "num_val"), ("digital", "str_val"))]
        absorb(run, tb.read_tags(session, folder), tb.read_hourly(session, folder), *rows, {"batch": batch_id}, follow=follow)

    writer = analog.unionByName(digital).writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{state_dir}/stream")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def streaming_hourly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Run the sample streams until every stored row is consumed and return the maintained table."""
    state_dir = fresh_folder(spark, "hourly-stream")
    start_hourly_stream(spark, folder, state_dir).awaitTermination()
    return maintained_hourly(spark, folder, state_dir)
