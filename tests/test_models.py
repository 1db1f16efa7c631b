"""Forecast models: exact continuation of lines and seasons, no NaN on flat input, Holt recursion."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from upkeep.models import grouped, holt, linear, trend_seasonal
from upkeep.operators import series as sr

T0 = datetime(2024, 1, 1)


def epoch_days(hours):
    base = (T0 - datetime(1970, 1, 1)).total_seconds() / 86400.0
    return base + np.asarray(hours, dtype=float) / 24.0


def future_midnights():
    h = np.arange(1441, 2881)
    return h[(h % 24) == 0]


@pytest.mark.parametrize("make", [
    lambda h: 100.0 * h,
    lambda h: 100.0 * h + 500.0 * np.cos(2 * np.pi * h / 24.0),
])
def test_trend_seasonal_continues(make):
    h = np.arange(1, 1441, dtype=float)
    model = trend_seasonal.fit(h, make(h), epoch_days(h))
    fh = future_midnights().astype(float)
    pred = trend_seasonal.predict(model, fh, epoch_days(fh))
    assert np.allclose(pred, make(fh), rtol=1e-3)
    assert len(pred) == 60


def test_trend_seasonal_slope_change():
    h = np.arange(1, 1441, dtype=float)
    y = np.where(h <= 720, 100.0 * h, 72000.0 + 50.0 * (h - 720))
    model = trend_seasonal.fit(h, y, epoch_days(h))
    fh = future_midnights().astype(float)
    daily = np.diff(trend_seasonal.predict(model, fh, epoch_days(fh)))
    assert np.allclose(daily, 1200.0, rtol=0.05)


def test_trend_seasonal_all_zero():
    h = np.arange(1, 1441, dtype=float)
    model = trend_seasonal.fit(h, np.zeros_like(h), epoch_days(h))
    pred = trend_seasonal.predict(model, future_midnights().astype(float), epoch_days(future_midnights()))
    assert np.all(np.isfinite(pred)) and np.allclose(pred, 0.0)


def test_trend_seasonal_settles_in_few_steps(monkeypatch):
    """One extreme value among equal ones leaves many slope changes close to zero."""
    steps, solve = [], np.linalg.solve
    monkeypatch.setattr(np.linalg, "solve", lambda a, b: steps.append(1) or solve(a, b))
    h = np.arange(1440, dtype=float)
    trend_seasonal.fit(h, np.where(h == 700, 1e9, 1.0), epoch_days(h))
    assert len(steps) < 100


def test_grouped_seasonal_ets(spark):
    ys = [2.0 * i + 50.0 * np.cos(2 * np.pi * i / 24.0) for i in range(480)]
    fut = future_frame(spark, 480)
    out = grouped.forecast(training_frame(spark, ys), fut, ["batch_id", "pos"], kind="ets_seasonal").collect()
    assert len(out) == 60 and all(np.isfinite(r["pred_amp_sum"]) for r in out)


def training_frame(spark, ys, key=(1, 0)):
    rows = [(key[0], key[1], "c", i, T0 + timedelta(hours=i), None if y is None else float(y))
            for i, y in enumerate(ys)]
    return spark.createDataFrame(rows, "batch_id long, pos int, code string, idx int, ds timestamp_ntz, y double")


def future_frame(spark, n, key=(1, 0)):
    last = spark.createDataFrame([(key[0], key[1], "c", T0 + timedelta(hours=n - 1), n - 1)],
                                 "batch_id long, pos int, code string, ds_last timestamp_ntz, idx_last int")
    return sr.future_grid(last).where("is_midnight")


def test_holt_matches_recursion(spark):
    rng = np.random.default_rng(3)
    ys = list(np.cumsum(rng.uniform(0, 5, 200)))
    ys[17] = None  # a missing value is skipped
    out = holt.holt_smoothing(training_frame(spark, ys), future_frame(spark, 200), ["batch_id", "pos"]).collect()
    known = [v for v in ys if v is not None]
    lev, tr = known[0], known[1] - known[0]
    for y in known[1:]:
        new = 0.5 * y + 0.5 * (lev + tr)
        tr, lev = 0.1 * (new - lev) + 0.9 * tr, new
    for r in out:
        assert r["level"] == pytest.approx(lev) and r["trend"] == pytest.approx(tr)
        hours = (r["time_stamp"] - (T0 + timedelta(hours=199))).total_seconds() / 3600
        assert r["pred_amp_sum"] == pytest.approx(lev + hours * tr)
    assert len(out) == sum(1 for k in range(1, 1441) if (199 + k) % 24 == 0)


def test_linear_matches_polyfit(spark):
    rng = np.random.default_rng(5)
    ys = list(2.5 * np.arange(300) + rng.normal(0, 3, 300))
    out = linear.linear_trend_forecast(training_frame(spark, ys), future_frame(spark, 300), ["batch_id", "pos"])
    b, a = np.polyfit(np.arange(300), ys, 1)
    for r in out.collect():
        t = (r["time_stamp"] - T0).total_seconds() / 3600
        assert r["pred_amp_sum"] == pytest.approx(a + b * t, rel=1e-9)


def test_grouped_fit_failure_is_isolated(spark):
    good = training_frame(spark, list(np.arange(100.0)), key=(1, 0))
    bad = training_frame(spark, [None] * 5 + [1.0], key=(2, 0))
    fut = future_frame(spark, 100, key=(1, 0)).unionByName(future_frame(spark, 6, key=(2, 0)))
    res = grouped.forecast_with_status(good.unionByName(bad), fut, ["batch_id", "pos"], kind="ets").collect()
    status = {(r["batch_id"], r["status"]) for r in res}
    assert (1, "success") in status and (2, "fit_failed") in status


def test_fits_are_dealt_over_tasks_of_their_own(spark):
    """Rows that already lie by series would otherwise stay in the few partitions that adaptive execution leaves."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(grouped.TASKS_PER_CORE * spark.sparkContext.defaultParallelism))
    try:
        rows = training_frame(spark, range(50)).groupBy("batch_id", "pos").agg(*[F.first(c).alias(c) for c in ("code", "idx", "ds", "y")])
        plan = grouped.fit_trend_seasonal(rows, ["batch_id", "pos"])._jdf.queryExecution().executedPlan().toString()
        assert "REPARTITION_BY_NUM" in plan
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_flexibilities_share_the_work_on_a_window(monkeypatch):
    h, calls, qr = np.arange(1440.0), [], np.linalg.qr
    monkeypatch.setattr(np.linalg, "qr", lambda *a, **k: calls.append(1) or qr(*a, **k))
    fit = trend_seasonal.fitter(h, 3 * h, epoch_days(h))
    models = [fit(f) for f in (0.001, 0.5, 0.001)]
    assert len(calls) == 1 and models[0] == models[2]
