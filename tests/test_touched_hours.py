"""Incremental hourly runs: safe to stop anywhere, and reading only the hours that new samples touch."""

import re

import pytest
from pyspark.sql import functions as F

from upkeep.operators import carried_hours as ch
from upkeep.plans import telemetry
from upkeep.session import fresh_folder
from upkeep.streaming import hourly as sh


def rows(frame):
    return sorted(map(str, frame.drop("txn_time").collect()))


def test_a_late_sample_reads_only_its_own_day_and_changes_only_its_own_hours(spark, plant, tmp_path, monkeypatch, capsys):
    analog = spark.read.parquet(f"{plant}/analog_samples.parquet")
    late = analog.where("time_stamp is not null and tag_val > 0 and hour(time_stamp) = 9").orderBy("time_stamp").limit(1)
    top = analog.agg(F.max("seq")).first()[0]
    made_up = late.withColumns({"tag_val": F.lit(7777.0), "seq": F.lit(top + 1)})  # a correction made up for the test
    folder = str(tmp_path)
    analog.unionByName(made_up).write.parquet(f"{folder}/analog_samples.parquet")
    for name in ("tag_master", "hourly_summary", "digital_samples"):
        spark.read.parquet(f"{plant}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    state = fresh_folder(spark, "late")
    sh.refresh_step(spark, folder, state, {"analog": top})
    measured, seen = ch.hours_measured, []

    def watched(inputs, samples):
        capsys.readouterr()
        samples.explain()
        seen.append((inputs.count(), capsys.readouterr().out))
        return measured(inputs, samples)

    monkeypatch.setattr(ch, "hours_measured", watched)
    sh.refresh_step(spark, folder, state)
    (hours, plan), = seen
    read = re.findall(r"PartitionFilters: \[([^\]]*day[^\]]*)\]", plan)
    assert hours <= 2
    assert [re.findall(r"\d{4}-\d\d-\d\d", filters) for filters in read] == [[str(late.first().time_stamp.date())]]
    assert rows(sh.maintained_hourly(spark, folder, state)) == rows(telemetry.hourly_summary_merge(spark, folder))


def test_hour_ends_move_samples_once(spark):
    samples = spark.createDataFrame([], sh.SAMPLES)
    plan = ch.hour_ends(samples.repartition(2))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
