"""Bucketed scans against plain Python on random series that cross bucket boundaries."""

from datetime import datetime, timedelta

from hypothesis import given, settings, strategies as st
from pyspark.sql import types as T

from upkeep.functions.buckets import bucketed_next, bucketed_runs
from upkeep.operators import series as sr

VALUES = st.lists(st.sampled_from([None, 0.0, 0.0, 0.0, 1.0, 2.5]), min_size=1, max_size=420)


def brute_runs(vals):
    out, run, prev = [], 0, object()
    for v in vals:
        if v != prev or (v is None) != (prev is None):
            run += 1
        out.append(run)
        prev = v
    return out


@settings(max_examples=6, deadline=None)
@given(vals=VALUES, bucket=st.integers(min_value=1, max_value=50))
def test_runs_and_next(spark, vals, bucket):
    rows = [("k", i, i // bucket, v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "k string, o long, b long, v double")
    got = bucketed_runs(df, ["k"], "b", "o", ["v"]).orderBy("o").collect()
    assert [r["run_id"] for r in got] == brute_runs(vals)
    nxt = bucketed_next(df.where("o % 3 <> 1"), ["k"], "b", "o", "n").orderBy("o").collect()
    kept = [i for i in range(len(vals)) if i % 3 != 1]
    assert [r["n"] for r in nxt] == kept[1:] + [None]


def brute_cumulative(vals):
    known = [i for i, v in enumerate(vals) if v is not None]
    filled = []
    for i, v in enumerate(vals):
        if v is not None:
            filled.append(v)
            continue
        before = [k for k in known if k < i]
        after = [k for k in known if k > i]
        if not before:
            filled.append(None)
        elif not after:
            filled.append(vals[before[-1]])
        else:
            p, n = before[-1], after[0]
            filled.append(vals[p] + (vals[n] - vals[p]) * (i - p) / (n - p))
    ys, total = [], None
    for i, v in enumerate(filled):
        z = [x == 0 for x in filled]
        reset = z[i] and i >= 2 and z[i - 1] and z[i - 2] and (i + 1 == len(filled) or not z[i + 1])
        if v is None:
            ys.append(None)
            continue
        total = v if (reset or total is None) else total + v
        ys.append(total)
    return ys


@settings(max_examples=6, deadline=None)
@given(vals=st.lists(st.sampled_from([None, 0.0, 0.0, 0.0, 3.0, 5.0]), min_size=2, max_size=500)
       .filter(lambda xs: xs[0] is not None or any(x is not None for x in xs)))
def test_fill_and_cumulative(spark, vals):
    t0 = datetime(2024, 1, 1)
    schema = T.StructType([T.StructField("code", T.StringType()), T.StructField("time_stamp", T.TimestampNTZType()),
                           T.StructField("pamp_avg", T.DoubleType())])
    rows = [("c", t0 + timedelta(hours=i), v) for i, v in enumerate(vals)]
    grid = sr.gap_grid(spark.createDataFrame(rows, schema), ["code"])
    cum = sr.cumulative_current(sr.fill_linear(grid, ["code"]), ["code"]).orderBy("idx").collect()
    want = brute_cumulative(vals)
    got = [r["y"] for r in cum]
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert (g is None and w is None) or abs(g - w) <= 1e-9 * max(1.0, abs(w))
