"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tablewright import Workspace
from tablewright.session import build_session
from tests.support.awkward import write_edge_case_tables, write_empty_tables

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "20",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    session = build_session("local[*]", TEST_SETTINGS | warehouse_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def workspace(spark) -> Workspace:
    return Workspace(spark)


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def folders(data_root, tmp_path_factory) -> dict[str, str]:
    """Return the input table directories for the realistic, edge-case and empty datasets."""
    edge_case_dir, empty_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("awkward", "empty")
    )
    write_edge_case_tables(edge_case_dir)
    write_empty_tables(empty_dir)
    return {
        "realistic": f"{data_root}/sf0.01",
        "awkward": edge_case_dir,
        "empty": empty_dir,
    }
