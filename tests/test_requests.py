"""Request-file parsing: codes as text, anchors in three forms, invalid files reported."""

from datetime import datetime

from pyspark.sql import functions as F

from upkeep import schemas
from upkeep.sources import requests as rq

# Made-up request files for the test, one of them deliberately truncated.
BODIES = [
    (1, '{"ETL": [{"inst_id": "e1", "parameter": {"code": 101}}], "CPR": ['
        '{"inst_id": "c1", "parameter": {"code": "101", "time_stamp": "2024-04-10 00:00:00"}},'
        '{"inst_id": "c2", "parameter": {"code": " 101", "time_stamp": null}},'
        '{"inst_id": "c3", "parameter": {"code": 7, "time_stamp": "2024-04-10T06:30:00"}},'
        '{"inst_id": "c4", "parameter": {"code": 7, "time_stamp": "2024-04-10"}},'
        '{"inst_id": "c5", "parameter": {"code": 7, "time_stamp": "2026-02-30 08:00:00"}},'
        '{"inst_id": "c6", "parameter": {"code": 7}}]}'),
    (2, '{"ETL": [{"inst_id": "e9", "parameter": {"code": 5}'),
    (3, '{}'),
]


def parsed(spark):
    df = spark.createDataFrame([(b, datetime(2024, 4, 1), body) for b, body in BODIES], schemas.REQUEST_BATCHES)
    return rq.parse_request_items(df)


def test_rows_and_types(spark):
    rows = {(r["batch_id"], r["kind"], r["pos"]): r for r in parsed(spark).collect()}
    assert rows[(1, "ETL", 0)]["code"] == "101"
    assert rows[(1, "CPR", 1)]["code"] == " 101"
    assert rows[(1, "CPR", 0)]["anchor"] == datetime(2024, 4, 10)
    assert rows[(1, "CPR", 2)]["anchor"] == datetime(2024, 4, 10, 6, 30)
    assert rows[(1, "CPR", 3)]["anchor"] == datetime(2024, 4, 10)
    assert rows[(1, "CPR", 4)]["anchor"] is None
    assert rows[(1, "CPR", 5)]["anchor"] is None
    assert rows[(2, None, None)]["bad_json"] is True
    assert not any(k[0] == 3 for k in rows)


def test_missing_anchor_text(spark):
    got = {r["inst_id"]: r["anchor_text"] for r in rq.missing_anchor_requests(parsed(spark)).collect()}
    assert got == {"c2": None, "c5": "2026-02-30 08:00:00", "c6": None}


def test_duplicate_files(spark):
    df = spark.createDataFrame([(1, datetime(2024, 1, 2), "x"), (2, datetime(2024, 1, 1), "x"),
                                (3, datetime(2024, 1, 1), "y")], schemas.REQUEST_BATCHES)
    r = rq.duplicate_request_files(df).collect()
    assert [(x["first_batch_id"], x["copies"], x["batch_ids"]) for x in r] == [(2, 2, [1, 2])]
    assert rq.duplicate_request_files(df.where(F.col("body") == "y")).count() == 0
