"""Physical plans: the hourly summary stays JVM-side, partitioned, and never explodes to seconds."""

import contextlib
import io

from upkeep.models import grouped
from upkeep.operators import hourly as hr, signals as sg
from upkeep.plans import series
from upkeep.sources import requests as rq, tables as tb

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_hourly_summary_plan(spark, small):
    g = sg.SignalGrid(tb.read_tags(spark, small), tb.read_analog(spark, small), tb.read_digital(spark, small))
    for df in (g.named, g.points, g.intervals, g.aligned, hr.equipment_hourly_summary(g)):
        text = plan_text(df)
        assert not any(node in text for node in PYTHON_NODES)
        assert "SinglePartition" not in text
    explodes = [line for line in plan_text(sg.hour_pieces(g.intervals)).splitlines() if "explode(sequence(" in line]
    assert explodes and all("3600" in line for line in explodes)


def test_scan_prunes_columns(spark, small):
    text = plan_text(tb.read_hourly(spark, small).select("code", "time_stamp", "pamp_avg"))
    assert "ReadSchema: struct<code:string,time_stamp:timestamp_ntz,pamp_avg:double>" in text


def test_only_fitting_runs_python(spark, small):
    p = series.request_plan(spark, small)
    assert not any(node in plan_text(p.training) for node in PYTHON_NODES)
    fc = plan_text(grouped.forecast(p.training, p.midnights, series.REQUEST_KEYS))
    assert "FlatMapGroupsInPandas" in fc


def test_request_files_from_disk(spark, tmp_path):
    # Made-up request file for the test.
    (tmp_path / "r1.json").write_text('{\n  "ETL": [{"inst_id": "e1", "parameter": {"code": 3}}]\n}\n')
    df = rq.parse_request_batches(rq.read_request_files(spark, str(tmp_path)))
    rows = df.collect()
    assert [(r["kind"], r["code"], r["bad_json"]) for r in rows] == [("ETL", "3", False)]
