"""Service thresholds, band crossings and business days."""

from datetime import date, datetime, timedelta

import pytest

from upkeep import schemas
from upkeep.operators import orders as od

# A test calendar, not a complete one.
HOLIDAYS = ["2023-09-28", "2023-09-29", "2023-09-30", "2024-02-09", "2024-02-10", "2024-02-11", "2024-02-12",
            "2024-03-01", "2024-06-06", "2024-09-16", "2024-09-17", "2024-09-18", "2025-01-01"]


@pytest.mark.parametrize("preds, day", [
    ([239999, 240000, 250000], 2), ([100, 200, 300], None), ([239999, 1240000, 1300000], None),
    ([300000, 310000, 320000], 1), ([1300000, 1240000, 1239999], 3),
])
def test_first_crossing(spark, preds, day):
    cap = spark.createDataFrame([("A", "P1", 100, 100.0), ("A", "P9", 100, 200.0), ("A", None, None, 1.0)],
                                schemas.EQUIPMENT_CAPACITY)
    th = od.capacity_thresholds(cap)
    assert th.collect()[0]["threshold"] == 240000.0
    fc = spark.createDataFrame([("A", datetime(2024, 1, 1) + timedelta(days=i), float(p)) for i, p in enumerate(preds)],
                               "code string, time_stamp timestamp_ntz, pred_amp_sum double")
    rows = od.first_threshold_crossing(fc, th).collect()
    got = rows[0]["crossing_ts"].day if rows else None
    assert got == day


def test_latest_work_order(spark):
    log = spark.createDataFrame([
        ("A", date(2024, 1, 5), "정기", "", datetime(2024, 1, 1)),
        ("A", date(2024, 1, 9), "정기", None, datetime(2024, 1, 2)),
        ("A", date(2024, 1, 9), "정기", "x", datetime(2024, 1, 2)),
        ("A", date(2024, 1, 9), "정기", "x", datetime(2024, 1, 2)),
    ], schemas.WORK_ORDER_LOG)
    r = od.latest_work_orders(log).collect()[0]
    assert (r["pred_date"], r["remark"], r["orders"]) == (date(2024, 1, 9), "x", 4)
