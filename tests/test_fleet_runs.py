"""Operating cycles, the audit of stored hours, trend tuning and consecutive nightly runs."""

from datetime import datetime, timedelta

from test_series import series_frame
from upkeep import schemas
from upkeep.models import grouped
from upkeep.operators import hourly as hr, series as sr
from upkeep.plans import nightly

T0 = datetime(2024, 1, 1)


def test_cycles_split_at_resets(spark):
    grid = sr.gap_grid(series_frame(spark, [5, 5, 0, 0, 0, 2]), ["code"])
    cum = sr.cumulative_current(sr.fill_linear(grid, ["code"]), ["code"])
    limits = spark.createDataFrame([("s", 10.0)], "code string, threshold double")
    hour = lambda n: T0 + timedelta(hours=n - 1)
    rows = sr.operating_cycles(cum, limits).orderBy("cycle_start").collect()
    assert [tuple(r) for r in rows] == [
        ("s", hour(1), hour(4), 4, 10.0, 10.0, hour(2), False), ("s", hour(5), hour(6), 2, 2.0, 10.0, None, True)]


def test_audit_names_each_issue(spark):
    hours = [T0 + timedelta(hours=h) for h in range(6)]
    row = lambda h, high=2.0, low=1.0: ("s", hours[h], high, low, 1.5, high, low, 1.5, 9.0, 0)
    stored = spark.createDataFrame(
        [(*row(h, *v), T0) for h, v in ((0, ()), (1, ()), (2, (3.0, None)), (3, (2.0 + 1e-7,)), (4, ()))], schemas.HOURLY_SUMMARY)
    fresh = spark.createDataFrame([row(h) for h in (1, 2, 3, 5)], stored.drop("txn_time").schema)
    found = {r["time_stamp"]: (r["issue"], r["changed_measures"], r["txn_time"]) for r in hr.stored_hours_audit(stored, fresh).collect()}
    assert found == {hours[2]: ("changed", ["amp_max", "amp_min", "pamp_max", "pamp_min"], T0),
                     hours[4]: ("unsupported", [], T0), hours[5]: ("missing", [], None)}


def test_failed_fit_is_never_chosen(spark):
    errors = spark.createDataFrame(
        [("a", 1, 0.1, 10, 5.0, 4.0, False), ("a", 2, 0.1, 0, 0.0, 0.0, True), ("a", 1, 0.5, 10, 20.0, 50.0, False),
         ("a", 1, 0.7, 10, 20.0, 50.0, False), ("b", 1, 0.1, 0, 0.0, 0.0, False)],
        "code string, week int, flexibility double, n int, absolute double, squared double, failed boolean")
    found = {(r["code"], r["flexibility"]): (r["n"], r["mae"], r["chosen"]) for r in grouped.best_flexibility(errors).collect()}
    assert found == {("a", 0.1): (10, None, False), ("a", 0.5): (10, 2.0, True), ("a", 0.7): (10, 2.0, False), ("b", 0.1): (0, None, False)}
