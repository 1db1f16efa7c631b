"""Gap filling, shutdown resets, anchors and training windows on hand-made series."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F, types as T

from upkeep.operators import series as sr
from upkeep.plans.series import SeriesPlan

KEYS = ["code"]
T0 = datetime(2024, 1, 1)


def series_frame(spark, values, code="s"):
    rows = [(code, T0 + timedelta(hours=i), None if v is None else float(v)) for i, v in enumerate(values) if v != "_"]
    schema = T.StructType([T.StructField("code", T.StringType()), T.StructField("time_stamp", T.TimestampNTZType()),
                           T.StructField("pamp_avg", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def cumulative(spark, values):
    grid = sr.gap_grid(series_frame(spark, values), KEYS)
    cum = sr.cumulative_current(sr.fill_linear(grid, KEYS), KEYS)
    return [r["y"] for r in cum.orderBy("idx").collect()]


@pytest.mark.parametrize("values, expected", [
    ([5, 5, 0, 0, 5, 0, 0, 0, 0, 2, "_", 6, 0, 0, 0], [5, 10, 10, 10, 15, 15, 15, 15, 0, 2, 6, 12, 12, 12, 0]),
    ([4, 0, "_", "_", 0, 1], [4, 4, 4, 4, 0, 1]),
    ([0, 0, 0, 7], [0, 0, 0, 7]),
    ([None, 3, None, 5, None], [None, 3, 7, 12, 17]),
])
def test_cumulative_current(spark, values, expected):
    assert cumulative(spark, values) == expected


def test_long_series(spark):
    # Several weeks with a shutdown and a long gap.
    vals = [1.0] * 160 + [0.0] * 10 + [2.0] * 200 + ["_"] * 300 + [4.0] * 20
    got = cumulative(spark, vals)
    filled = vals[:370] + [2.0 + (4.0 - 2.0) * (k + 1) / 301 for k in range(300)] + [4.0] * 20
    want, run, zeros = [], 0.0, 0
    for i, v in enumerate(filled):
        zeros = zeros + 1 if v == 0 else 0
        nxt = filled[i + 1] if i + 1 < len(filled) else None
        if zeros >= 3 and nxt != 0:
            run = 0.0
        run += v
        want.append(run)
    assert got == pytest.approx(want)


def test_interpolation_edges(spark):
    grid = sr.gap_grid(series_frame(spark, [None, 2, "_", "_", 8, None]), KEYS)
    got = [r["value"] for r in sr.fill_linear(grid, KEYS).orderBy("idx").collect()]
    assert got == [None, 2, 4, 6, 8, 8]


@pytest.mark.parametrize("hour, idx", [(1439, 1439), (1440, 1440), (1450.5, 1450), (1450.75, 1451), (2000, 1499)])
def test_nearest_anchor(spark, hour, idx):
    bounds = spark.createDataFrame([("s", T0, 1499)], "code string, first_ds timestamp_ntz, last_idx int")
    anchor = T0 + timedelta(hours=hour)
    got = sr.nearest_anchor(bounds.withColumn("anchor", F.lit(anchor.isoformat(sep=" ")).cast("timestamp_ntz")))
    assert got.collect()[0]["anchor_idx"] == idx


def test_training_window_bounds(spark):
    cum = spark.createDataFrame([("s", i, T0 + timedelta(hours=i), float(i)) for i in range(1500)],
                                "code string, idx int, ds timestamp_ntz, y double")
    anchors = spark.createDataFrame([("s", 1440)], "code string, anchor_idx int")
    rows = sr.training_window(cum, anchors, KEYS).agg(F.min("idx"), F.max("idx"), F.count("*")).collect()[0]
    assert tuple(rows) == (1, 1440, 1440)
    short = spark.createDataFrame([("s", 1439)], "code string, anchor_idx int")
    assert sr.training_window(cum, short, KEYS).count() == 0


def test_zero_runs_need_three(spark):
    grid = sr.gap_grid(series_frame(spark, [1, 0, 0, 1, 0, 0, 0, 1]), KEYS)
    runs = sr.zero_runs(sr.fill_linear(grid, KEYS), KEYS).collect()
    assert [(r["first_idx"], r["last_idx"], r["hours"]) for r in runs] == [(4, 6, 3)]


def test_grid_keeps_repeated_hours_and_skips_odd_ones(spark):
    at = [timedelta(0), timedelta(hours=1), timedelta(hours=1), timedelta(hours=1, minutes=20), timedelta(hours=4, microseconds=-1)]
    rows = spark.createDataFrame([("s", T0 + t, float(n)) for n, t in enumerate(at)], "code string, time_stamp timestamp_ntz, pamp_avg double")
    grid = sr.gap_grid(rows, KEYS)
    assert sorted((r.idx, r.pamp_avg or 0.0, r.present) for r in grid.collect()) == [
        (0, 0.0, True), (1, 1.0, True), (1, 2.0, True), (2, 0.0, False), (3, 0.0, False)]


def test_grid_moves_stored_hours_once(spark):
    """Only the stored hours are shuffled and sorted, never the longer grid against them."""
    plan = sr.gap_grid(series_frame(spark, [1, "_", 3]), KEYS)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange") == 1


def test_training_windows_are_cut_where_the_series_lie(spark):
    """A join with the anchors would sort whole series again, in tasks that grow with the table."""
    hourly = series_frame(spark, [1] * 10)
    anchored = spark.createDataFrame([("s", T0 + timedelta(hours=6, minutes=40))], "code string, anchor timestamp_ntz")
    series = SeriesPlan(hourly, anchored, KEYS, training_hours=4)
    plan = series.training._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
    assert sorted((r.idx, r.y) for r in series.training.collect()) == [(4, 5.0), (5, 6.0), (6, 7.0), (7, 8.0)]
    assert [(r.anchor_idx, r.last_idx) for r in series.anchors.collect()] == [(7, 9)]


def two_requests(spark):
    """Two requests for one machine whose look-backs start at the same stored hour."""
    asked = [(1, 0, "s", T0 + timedelta(hours=6)), (2, 0, "s", T0 + timedelta(hours=8))]
    return spark.createDataFrame(asked, "batch_id long, pos int, code string, anchor timestamp_ntz")


def test_anchor_hours_need_no_series(spark):
    """Finding the hour of an anchor takes the bounds of its series, not the series."""
    plan = SeriesPlan(series_frame(spark, [1] * 10), two_requests(spark), ["batch_id", "pos"])
    assert sorted((r.batch_id, r.anchor_idx, r.last_idx) for r in plan.anchors.collect()) == [(1, 6, 9), (2, 8, 9)]
    assert not {"machine_series", "grid", "lookback"} & set(vars(plan))


def test_requests_for_one_machine_share_its_series(spark):
    plan = SeriesPlan(series_frame(spark, [1] * 10), two_requests(spark), ["batch_id", "pos"], training_hours=4)
    assert plan.machine_series.count() == 10
    assert sorted((r.batch_id, r.idx, r.y) for r in plan.training.collect()) == [
        (1, 3, 4.0), (1, 4, 5.0), (1, 5, 6.0), (1, 6, 7.0), (2, 5, 6.0), (2, 6, 7.0), (2, 7, 8.0), (2, 8, 9.0)]


def test_look_back_leaves_out_the_hour_at_its_start(spark):
    asked = spark.createDataFrame([("s", T0 + timedelta(days=1, hours=2)), ("s", T0 + timedelta(days=9)), ("t", T0)], "code string, anchor timestamp_ntz")
    spans = sr.lookback_spans(series_frame(spark, [1] * 10), asked, days=1).collect()
    assert [(r.code, r.first_ds, r.last_idx) for r in spans] == [("s", T0 + timedelta(hours=3), 6)]


@pytest.mark.parametrize("hours", [0, 1, 23, 23.5])
def test_midnights_are_those_of_the_hourly_grid(spark, hours):
    last = spark.createDataFrame([("s", T0 + timedelta(hours=hours), 7)], "code string, ds_last timestamp_ntz, idx_last int")
    rows = lambda df: sorted((r.h, r.ds, r.idx) for r in df.collect())
    midnights = sr.future_midnights(last)
    assert "sequence(1, 1440" not in midnights._jdf.queryExecution().toString()
    assert rows(midnights) == rows(sr.future_grid(last).where("is_midnight"))
