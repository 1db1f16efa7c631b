"""Micro-batches follow the bytes that wait, and chains of ordered scans get more tasks as tables grow."""

import json
from datetime import datetime, timedelta

import pytest

from upkeep import schemas, session
from upkeep.operators import series as sr, signals as sg
from upkeep.plans import telemetry
from upkeep.streaming import hourly as sh

T0 = datetime(2026, 2, 1)


def test_small_sample_files_share_a_micro_batch(spark, tmp_path, monkeypatch):
    for name, value, schema in (("analog_samples", 1.0, schemas.ANALOG_SAMPLES), ("digital_samples", "OPEN", schemas.DIGITAL_SAMPLES)):
        rows = [dict(tag_id="t", time_stamp=T0, tag_val=value, seq=n) for n in range(3)]
        spark.createDataFrame(rows, schema).repartition(3, "seq").write.option("maxRecordsPerFile", 1).parquet(f"{tmp_path}/{name}.parquet")
    taken = []
    monkeypatch.setattr(sh, "absorb", lambda run, tags, stored, analog, digital, marks, **rest: taken.append((analog.count(), digital.count())))
    for name in ("tag_master", "hourly_summary"):
        spark.createDataFrame([], schemas.TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    sh.start_hourly_stream(spark, str(tmp_path), f"{tmp_path}/state").awaitTermination()
    assert taken == [(3, 3)]


def test_long_grids_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    rows = [(code, T0 + timedelta(hours=h), 1.0) for code in "abc" for h in (0, 29)]
    grid = sr.gap_grid(spark.createDataFrame(rows, "code string, time_stamp timestamp_ntz, pamp_avg double"), ["code"])
    assert grid.count() == 90 and grid.rdd.getNumPartitions() == 9


@pytest.mark.parametrize("job", [sg.held_signal_intervals, sg.aligned_state_intervals])
def test_runs_of_many_samples_get_more_tasks(spark, plant, monkeypatch, job):
    rows = lambda: sorted(map(repr, job(telemetry.signal_grid(spark, plant)).collect()))
    few = rows()
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    assert "REPARTITION_BY_NUM" in job(telemetry.signal_grid(spark, plant))._jdf.queryExecution().toString()
    assert rows() == few
