"""Shared fixtures for the Spark session and test tables."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from millrace.session import build_session, scoped_settings
from tests.odd_tables import write_edge_case_tables
from tests.support import make_frame


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "2g",
        # Short runs on tiny tables do not benefit from the optimizing JIT or checksum files.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("millrace-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(test_data) -> str:
    return str(test_data / "sf0.001")


@pytest.fixture(scope="session")
def large_dir(test_data) -> str:
    return str(test_data / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(output_dir, shaped_like=Path(small_dir))
    return str(output_dir)


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Disable auto-broadcast so that even small inputs exercise the large-data code paths."""
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture
def far_time_zone(spark) -> Iterator[None]:
    """Use a session time zone whose UTC offset is not a multiple of 30 minutes."""
    with scoped_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        yield


@pytest.fixture
def frame(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema and row tuples."""
    return lambda schema, *rows: make_frame(spark, schema, rows)


@pytest.fixture
def path(tmp_path) -> Callable[[str], str]:
    """Return a factory that builds paths under the test's temporary directory."""
    return lambda name: str(tmp_path / name)
