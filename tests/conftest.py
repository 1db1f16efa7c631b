import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from upkeep.session import local_session

    scratch = tempfile.mkdtemp(prefix="run-tests-")
    session = local_session("upkeep-tests", cores="4", shuffle_partitions=4, checkpoint_dir=scratch)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def plant(spark, small, tmp_path_factory):
    """The stored tables of the two machines with the most summarised hours."""
    from pyspark.sql import functions as F
    from upkeep.plans import telemetry

    hours = telemetry.equipment_hourly_summary(spark, small)
    codes = [r.code for r in hours.groupBy("code").count().orderBy(F.desc("count"), "code").limit(2).collect()]
    folder = str(tmp_path_factory.mktemp("plant"))
    for name in ("tag_master", "hourly_summary"):
        spark.read.parquet(f"{small}/{name}.parquet").where(F.col("code").isin(codes)).write.parquet(f"{folder}/{name}.parquet")
    for name in ("analog_samples", "digital_samples"):
        spark.read.parquet(f"{small}/{name}.parquet").where(F.split("tag_id", "-")[1].isin(codes)).write.parquet(f"{folder}/{name}.parquet")
    return folder
