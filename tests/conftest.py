"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tests.builders import make_edge_case_tables, write_data_folder
from tillhouse.session import build_session
from tillhouse.sources.warehouse import Warehouse

FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        master="local[*]",
        settings={
            "spark.driver.memory": "6g",
            # The tests run thousands of tiny jobs, which are faster with the C1 JIT compiler.
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # A zone with daylight saving exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_data(samples):
    """Return a data directory with a year of realistic sales."""
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    """Create a small data directory with nulls, ties, duplicates and edge-case strings."""
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    """Create a data directory of empty tables."""
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "the target"))


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def scratch_tables(spark):
    """Return a function that lists the labels of this test's remaining scratch tables."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_markers = set(checkpoint_dir.glob("*/_SUCCESS"))

    def list_labels() -> list[str]:
        new_markers = set(checkpoint_dir.glob("*/_SUCCESS")) - initial_markers
        return sorted(marker.parent.name.rpartition("-")[0] for marker in new_markers)

    return list_labels
