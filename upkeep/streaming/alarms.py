"""Load alarms kept current while samples arrive.

A machine is in alarm when its load since the last shutdown has reached its service threshold.  Whenever a run changes hours of a
machine, it computes the machine's latest operating cycle again and keeps it in the state, under the same attempt as the hours.
So alarms and hours count together, and a stopped run leaves neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from upkeep.operators import orders as od, series as sr
from upkeep.plans.series import whole_history
from upkeep.session import fresh_folder
from upkeep.sources import tables as tb
from upkeep.streaming import hourly as sh
from upkeep.streaming.state import Attempt

CYCLES = "code string, cycle_start timestamp_ntz, reached_at timestamp_ntz, load double, threshold double"
CYCLE = ["cycle_start", "reached_at", "load", "threshold"]


def latest_cycles(hourly: DataFrame, capacity: DataFrame) -> DataFrame:
    """The operating cycle that each machine is in at its last hour; ``reached_at`` is null below the threshold."""
    cycles = sr.operating_cycles(whole_history(hourly), od.capacity_thresholds(capacity))
    return cycles.where("is_last").select("code", *CYCLE)


def keep_cycles(run: Attempt, stored: DataFrame, capacity: DataFrame) -> None:
    """Add the latest cycle of each machine whose hours this run changed; one left without hours gets an empty row."""
    codes = run.keep(run.own("hourly_log", sh.CHANGES).select("code").distinct())
    changes = run.rows("hourly_log", sh.CHANGES).join(codes, "code", "left_semi")
    hours = sh.current_hourly(stored.join(codes, "code", "left_semi"), changes).drop("logged")
    run.append(codes.join(latest_cycles(hours, capacity), "code", "left"), "cycles", CYCLES)


def alarm_board(before: DataFrame, changed: DataFrame) -> DataFrame:
    """Alarms that are ``new``, ``standing`` or ``cleared``, from the cycles ``before`` and the newer ones of ``changed`` machines."""
    after = before.join(changed.select("code"), "code", "left_anti").unionByName(changed)
    alarms = [cycles.where(F.col("reached_at").isNotNull()).select("code", F.struct(*CYCLE).alias(name))
              for name, cycles in (("before", before), ("after", after))]
    status = F.when(F.col("before").isNull(), "new").when(F.col("after").isNull(), "cleared").otherwise("standing")
    return (alarms[0].join(alarms[1], "code", "full").select("code", status.alias("status"), F.coalesce("after", "before").alias("cycle"))
            .select("code", "status", "cycle.*"))


def start_alarm_stream(spark: SparkSession, folder: str, state_dir: str, files_per_trigger: int | None = None, available_now: bool = True):
    """Keep the hourly table and the latest cycles current from the sample tables read as streams."""
    def follow(run: Attempt) -> None:
        keep_cycles(run, tb.read_hourly(run.spark, folder), tb.read_capacity(run.spark, folder))

    return sh.start_hourly_stream(spark, folder, state_dir, files_per_trigger, available_now, follow)


def current_alarms(spark: SparkSession, folder: str, state_dir: str) -> DataFrame:
    """The alarm board as of the last finished run."""
    before = latest_cycles(tb.read_hourly(spark, folder), tb.read_capacity(spark, folder))
    return alarm_board(before, Attempt(spark, state_dir).latest("cycles", CYCLES, ["code"]))


def live_load_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Consume all samples as streams and return the alarms that are new, standing or cleared since."""
    state_dir = fresh_folder(spark, "alarm-stream")
    start_alarm_stream(spark, folder, state_dir).awaitTermination()
    return current_alarms(spark, folder, state_dir)
