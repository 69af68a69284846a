import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cartlake import Lake
from cartlake.operators import skew
from cartlake.session import default_settings
from tests.support.shop import write_extract, write_edge_case_extract
from tests.support.spark import start_test_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield the SparkSession. Suites importing this share it, so all must use the same directory."""
    session = start_test_session(tmp_path_factory.getbasetemp() / "spark")
    yield session
    session.stop()


@pytest.fixture
def lake(spark: SparkSession) -> Lake:
    return Lake.scratch(spark)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic extract of about 25,000 rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small edge-case extract: ties, duplicates, boundary timestamps and invalid values."""
    return write_edge_case_extract(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extract(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def split_small_groups(monkeypatch: pytest.MonkeyPatch) -> None:
    """Detect hot keys by row fraction alone, so that small inputs exercise the skew handling."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)


@pytest.fixture
def fixed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Disable auto-broadcast joins and AQE coalescing so small inputs shuffle like large ones."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with default_settings(spark, settings):
        yield
