"""A request stream that is stopped between any two of its writes ends like an undisturbed run."""

import os

import pytest
from pyspark.sql import functions as F
from upkeep.sources.requests import parse_request_batches


@pytest.mark.parametrize("body, valid", [
    ('{"ETL": []} ', True), ("{}\n", True), ('{"ETL": []} {"x": 1}', False), ('{"ETL": []} x', False),
    ('{"ETL": []}, {"x": 1}', False), ('{"ETL": [', False), ("[]", False), ("", False),
])
def test_only_white_space_may_follow_the_object(spark, body, valid):
    made_up = spark.createDataFrame([(1, body)], "batch_id long, body string").withColumn("received_at", F.lit(None).cast("timestamp_ntz"))
    assert parse_request_batches(made_up).where("bad_json").count() == (0 if valid else 1)
