from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cartlake.llm import frames
from cartlake.session import default_settings


@pytest.fixture
def at_scale(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch, split_small_groups: None
) -> Iterator[None]:
    """Force the large-corpus code paths: shuffle joins instead of broadcasts, and salted hot keys."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with default_settings(spark, settings):
        yield
