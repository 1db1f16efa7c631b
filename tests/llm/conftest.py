import pytest

from upkeep.session import workers_can_import


@pytest.fixture(autouse=True)
def workers(spark):
    workers_can_import(spark)
