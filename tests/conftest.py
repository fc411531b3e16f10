import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward_rows import EDGE_CASE_ROWS
from tests.support.tables import read_rows, write_table
from ticketloom.schemas import TABLE_TYPES


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Spark session in a time zone with daylight saving time. Results must not depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Path to a sample dataset large enough for model training."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a copy of the smallest sample dataset, extended with edge-case rows for every rule."""
    output_dir = str(tmp_path_factory.mktemp("awkward"))
    source_dir = get_test_data_dir("sf0.001")
    for name in TABLE_TYPES:
        write_table(
            output_dir, name, read_rows(source_dir, name) + EDGE_CASE_ROWS.get(name, [])
        )
    return output_dir


@pytest.fixture
def unassisted_joins(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so Spark plans as if every table were large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
