import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from subscriber_mart.sinks.warehouse import Warehouse
from tests.awkward_lake import write_edge_case_lake
from tests.support import LakeBuilder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession with a large UTC offset, to expose any dependence on the session time zone."""
    return (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds the sample lakes sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_lake(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def large_lake(sample_data) -> str:
    return str(sample_data / "sf0.1")


@pytest.fixture(scope="session")
def awkward_lake(tmp_path_factory) -> str:
    return write_edge_case_lake(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_lake(tmp_path_factory) -> str:
    return LakeBuilder(tmp_path_factory.mktemp("empty")).root


@pytest.fixture(scope="session")
def uncoalesced(spark):
    """A SparkSession without AQE partition coalescing, so even small inputs span many tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def lake(tmp_path) -> LakeBuilder:
    return LakeBuilder(tmp_path / "lake")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
