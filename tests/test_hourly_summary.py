"""Hourly summary of one machine built by hand: hold, weighting, valve start, override, trimming."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from upkeep import schemas
from upkeep.operators import hourly as hr, signals as sg


def ts(hms: str) -> datetime:
    return datetime.strptime("2024-01-01 " + hms, "%Y-%m-%d %H:%M:%S.%f" if "." in hms else "%Y-%m-%d %H:%M:%S")


@pytest.fixture(scope="module")
def grid(spark):
    tags = spark.createDataFrame([
        ("A-1", "7", "전류", None), ("A-2", "7", "전류시간당합계", None), ("D-3", "7", "GAS_VALVE", None),
        ("A-9", "7", "전류 ", None),  # near-miss description: no role
    ], schemas.TAG_MASTER)
    amp = [("00:30:00", 10.0), ("01:15:00", 99.0), ("01:15:00", 20.0), ("02:00:00", 0.0), ("03:00:00", 40.0),
           ("03:30:00", None), ("03:45:00", 10.0), ("04:20:00", 10.0)]
    tot = [("00:30:00", 100.0), ("01:30:00", 150.0), ("03:10:00", 190.0), ("04:10:00", 200.0)]
    valve = [("00:45:00", "OPEN"), ("01:30:00", "CLOSE"), ("01:44:59.5", "OPEN"), ("04:30:00", "CLOSE")]
    seq = iter(range(1, 100))
    analog = ([("A-1", ts(t), v, next(seq)) for t, v in amp] + [("A-2", ts(t), v, next(seq)) for t, v in tot]
              + [("A-9", ts("00:10:00"), 5.0, next(seq))])
    digital = [("D-3", ts(t), v, next(seq)) for t, v in valve]
    return sg.SignalGrid(tags, spark.createDataFrame(analog, schemas.ANALOG_SAMPLES),
                         spark.createDataFrame(digital, schemas.DIGITAL_SAMPLES))


def test_untrimmed_hours(grid):
    rows = {r["time_stamp"].hour: r for r in hr.untrimmed_hourly_summary(grid).collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4]
    expect = {
        0: (10, 10, 10, 10, 10, 10, 100, 0),
        1: (20, 10, 17.5, 20, 0, 12.5, 150, 900),
        2: (0, 0, 0, 0, 0, 0, 150, 3600),
        3: (40, 10, 30, 40, 10, 30, 190, 0),
        4: (10, 10, 10, 10, 10, 10, 200, 0),
    }
    for h, want in expect.items():
        got = tuple(rows[h][m] for m in hr.MEASURES)
        assert got == pytest.approx(want), h


def test_span_and_grid(grid):
    span = sg.common_span(grid.tags, grid.named).collect()[0]
    assert span["span_start"] == ts("00:30:00")
    assert span["span_end"] == ts("04:10:00")
    assert span["grid_end"] == ts("04:10:00")
    assert span["valve_opens_first"] is True


def test_aligned_seconds_cover_grid(grid):
    total = sg.aligned_state_intervals(grid).agg(F.sum("seconds")).collect()[0][0]
    assert total == (4 * 3600 + 10 * 60) - 30 * 60 + 1


def test_edge_hours_trimmed(grid):
    hours = sorted(r["time_stamp"].hour for r in hr.equipment_hourly_summary(grid).collect())
    assert hours == [1, 2, 3]


def test_idle_override_reported(grid):
    rows = hr.idle_hour_override(grid).collect()
    assert [(r["time_stamp"].hour, r["non_process_before"]) for r in rows] == [(2, 0)]


def test_dense_window_agrees(grid):
    secs = sg.second_grid_window(grid, "2024-01-01 01:44:58", "2024-01-01 01:45:02").orderBy("second_ts").collect()
    assert [r["valve"] for r in secs] == ["CLOSE", "CLOSE", "OPEN", "OPEN"]
    assert [r["non_process"] for r in secs] == [1, 1, 0, 0]


def test_missing_valve_is_missing_tag(spark):
    tags = spark.createDataFrame([("A-1", "8", "전류", None), ("A-2", "8", "전류시간당합계", None)],
                                 schemas.TAG_MASTER)
    empty_a = spark.createDataFrame([], schemas.ANALOG_SAMPLES)
    empty_d = spark.createDataFrame([], schemas.DIGITAL_SAMPLES)
    g = sg.SignalGrid(tags, empty_a, empty_d)
    status = {r["code"]: r["result"] for r in hr.summary_status(tags, g).collect()}
    assert status == {"8": "missing_tag"}
