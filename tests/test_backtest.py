"""Past forecasts against what followed, on loads that rise by the same amount every hour."""

from datetime import date, datetime, timedelta

import pytest

from upkeep.plans import backtest as bt

START = datetime(2025, 12, 1)  # a Monday
STOPS = datetime(2026, 2, 9)


@pytest.fixture(scope="module")
def replayed(spark):
    hours = [START + timedelta(hours=k) for k in range(2100)]
    rows = [("steady", at, 10.0) for at in hours]
    rows += [("stops", at, 10.0 if at <= STOPS else 0.0) for at in hours]
    rows += [("silent", at, None) for at in hours] + [("unrated", at, 10.0) for at in hours] + [("young", at, 10.0) for at in hours[1000:]]
    hourly = spark.createDataFrame(rows, "code string, time_stamp timestamp_ntz, pamp_avg double")
    rated = [(code, "P1", 80, None if code == "unrated" else 10.05) for code in ("steady", "stops", "silent", "unrated", "young")]
    capacity = spark.createDataFrame(rated, "code string, plant string, design_op_days int, capa_value double")
    return {(r.code, r.cutoff): r for r in bt.replay_inspections(hourly, capacity).collect()}


def test_weeks_with_enough_history_of_rated_machines(replayed):
    mondays = [datetime(2026, 2, 2), datetime(2026, 2, 9), datetime(2026, 2, 16), datetime(2026, 2, 23)]
    assert sorted(replayed) == [(code, at) for code in ("silent", "steady", "stops") for at in mondays]


def test_dates_of_a_steady_load(replayed):
    # the load passes 10.05 * 24 * 80 = 19296 on February 19 at 09:00, so the first midnight above it is the next one
    for day in (2, 9, 16):
        row = replayed["steady", datetime(2026, 2, day)]
        assert (row.predicted_date, row.actual_date, row.error_days, row.over_at_anchor) == (date(2026, 2, 20), date(2026, 2, 19), 1, False)
    last = replayed["steady", datetime(2026, 2, 23)]
    assert last.over_at_anchor and last.actual_date == date(2026, 2, 23)
    assert last.last_hour == START + timedelta(hours=2099)


def test_later_hours_change_no_earlier_prediction(replayed):
    for day in (2, 9):
        at = datetime(2026, 2, day)
        assert replayed["stops", at].predicted_date == replayed["steady", at].predicted_date
        assert replayed["stops", at].actual_date is None and replayed["stops", at].error_days is None


def test_a_failed_fit_keeps_its_row(replayed):
    row = replayed["silent", datetime(2026, 2, 9)]
    assert row.fit_failed and row.predicted_date is None and not row.over_at_anchor


def test_cutoffs_start_at_the_first_monday_and_use_the_latest_hour(spark):
    stored = [datetime(2026, 1, 6, 5), datetime(2026, 1, 12), datetime(2026, 1, 20, 3), datetime(2026, 2, 2)]
    hourly = spark.createDataFrame([("a", at) for at in stored] + [("b", datetime(2026, 1, 6))], "code string, time_stamp timestamp_ntz")
    found = [(r.code, r.cutoff.day, r.anchor) for r in bt.weekly_cutoffs(hourly).orderBy("cutoff").collect()]
    assert found == [("a", 12, stored[1]), ("a", 19, stored[1]), ("a", 26, stored[2]), ("a", 2, stored[3])]
