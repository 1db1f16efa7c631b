"""Incremental and streaming runs end where the batch merge ends, and replays change nothing."""

import os

import pytest
from pyspark.sql import functions as F

from upkeep.plans import telemetry
from upkeep.session import fresh_folder
from upkeep.streaming import hourly as sh


def same_rows(a, b):
    a, b = a.drop("txn_time"), b.drop("txn_time")
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def merged(spark, small):
    return telemetry.hourly_summary_merge(spark, small)


def test_incremental_in_steps_equals_merge(spark, small, merged):
    assert same_rows(sh.incremental_hourly_refresh(spark, small, steps=4), merged)


def test_an_emptied_hour_is_withdrawn(spark, small, tmp_path):
    """Made-up corrections empty three hours that an earlier step had already summarised."""
    hours = telemetry.equipment_hourly_summary(spark, small)
    code, hour = hours.groupBy("code").agg(F.count("*").alias("n"), F.median(F.unix_micros(F.col("time_stamp").cast("timestamp")))).orderBy(F.desc("n"), "code").first()[0::2]
    own = F.col("tag_id").contains(f"-{code}-")
    analog = spark.read.parquet(f"{small}/analog_samples.parquet")
    top = analog.agg(F.max("seq")).first()[0]
    near = F.abs(F.unix_micros(F.col("time_stamp").cast("timestamp")) - hour) < 2 * 3_600_000_000
    wrong = analog.where(own & near).withColumns({"tag_val": F.lit(None).cast("double"), "seq": F.col("seq") + top + 1})
    folder = str(tmp_path)
    analog.where(own).unionByName(wrong).write.parquet(f"{folder}/analog_samples.parquet")
    spark.read.parquet(f"{small}/digital_samples.parquet").where(own).write.parquet(f"{folder}/digital_samples.parquet")
    for name in ("tag_master", "hourly_summary"):
        spark.read.parquet(f"{small}/{name}.parquet").where(F.col("code") == code).write.parquet(f"{folder}/{name}.parquet")
    state = fresh_folder(spark, "refresh-test")
    sh.refresh_step(spark, folder, state, {"analog": top})
    sh.refresh_step(spark, folder, state)
    assert spark.read.parquet(f"{state}/hourly_log").where("withdrawn").count() > 0
    assert same_rows(sh.maintained_hourly(spark, folder, state), telemetry.hourly_summary_merge(spark, folder))


def test_rerun_after_marks_logs_nothing(spark, small, merged):
    state = fresh_folder(spark, "refresh-test")
    sh.refresh_step(spark, small, state)
    log = spark.read.parquet(f"{state}/hourly_log").count()
    sh.refresh_step(spark, small, state)
    assert spark.read.parquet(f"{state}/hourly_log").count() == log
    assert same_rows(sh.maintained_hourly(spark, small, state), merged)


def test_untouched_hours_keep_txn_time(spark, small):
    state = fresh_folder(spark, "refresh-test")
    stored = spark.read.parquet(os.path.join(small, "hourly_summary.parquet"))
    sh.refresh_step(spark, small, state)
    after = sh.maintained_hourly(spark, small, state)
    logged = spark.read.parquet(f"{state}/hourly_log").select("code", "time_stamp")
    untouched = after.join(logged, ["code", "time_stamp"], "left_anti")
    kept = untouched.join(stored.select("code", "time_stamp", F.col("txn_time").alias("old")), ["code", "time_stamp"])
    assert kept.where(F.col("txn_time") != F.col("old")).count() == 0
    assert kept.count() == untouched.count()


def test_stream_equals_merge(spark, small, merged):
    assert same_rows(sh.streaming_hourly_summary(spark, small), merged)
