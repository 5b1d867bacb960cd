import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallygrid.session import create_session, override_settings
from tests import odd_tables
from tests.helpers import NO_BROADCAST_CONFIG


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local SparkSession with a time zone far from UTC, to expose time zone dependencies."""
    settings = {
        "spark.master": "local[*]",
        "spark.default.parallelism": "8",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.buffer.pageSize": "1m",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("tallygrid tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, spark):
    """Run a test twice: with default settings, and with broadcast joins disabled."""
    with override_settings(
        spark, NO_BROADCAST_CONFIG if request.param == "shuffle" else {}
    ):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory that contains the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def table_folders(data_root, tmp_path_factory) -> dict[str, str]:
    """Return the input table directories for the typical, edge-case, single-row and empty datasets."""
    return {
        "typical": str(data_root / "sf0.001"),
        "odd": odd_tables.write(tmp_path_factory.mktemp("odd")),
        "single": odd_tables.write(tmp_path_factory.mktemp("single"), max_rows=1),
        "empty": odd_tables.write(tmp_path_factory.mktemp("empty"), max_rows=0),
    }
