"""The standing inspection plan against newly computed orders."""

from upkeep.operators.orders import inspection_plan_changes
from upkeep.plans import orders
from upkeep.session import fresh_folder


def test_each_kind_of_change(spark):
    dated = lambda rows: spark.createDataFrame(rows, "code string, day string").selectExpr("code", "cast(day as date) as pred_date")
    standing = dated([("same", "2026-03-02"), ("moved", "2026-03-02"), ("gone", "2026-03-02"), ("unknown", "2026-03-02")])
    due = dated([("same", "2026-03-02"), ("moved", "2026-02-27"), ("new", "2026-03-04")])
    forecast = spark.createDataFrame([("gone",), ("gone",), ("same",)], "code string")
    found = {r.code: (r.change, r.days_moved) for r in inspection_plan_changes(standing, due, forecast).collect()}
    assert found == {"same": ("unchanged", 0), "moved": ("moved", -3), "new": ("new", None), "gone": ("not_due", None), "unknown": ("no_forecast", None)}


def test_a_second_run_appends_nothing(spark, small):
    additions = fresh_folder(spark, "additions")
    first = {r.code: r.change for r in orders.update_inspection_plan(spark, small, additions).collect()}
    appended = spark.read.parquet(additions).count()
    second = {r.code: r.change for r in orders.update_inspection_plan(spark, small, additions).collect()}
    assert appended == sum(c in ("new", "moved") for c in first.values()) > 0
    assert {c: "unchanged" if k in ("new", "moved") else k for c, k in first.items()} == second
    assert spark.read.parquet(additions).count() == appended
