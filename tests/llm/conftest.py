"""Spark configuration fixtures for the corpus operator tests."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from riskloom.llm.frames import BROADCAST_SETTING


@pytest.fixture
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Treat every table as too large to broadcast."""
    settings = {BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
