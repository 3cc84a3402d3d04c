"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quaywatch.session import build_session
from quaywatch.sources.warehouse import Warehouse
from tests import made_up
from tests.support import write_input_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the time zone, so use one with a half-hour offset and a March DST change.
            "spark.sql.session.timeZone": "America/St_Johns",
            # Queries on small datasets finish before the optimizing JIT compiler pays off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def deliveries() -> Path:
    """The folder that holds the deliveries sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(deliveries: Path) -> str:
    return str(deliveries / "sf0.001")


@pytest.fixture(scope="session")
def medium(deliveries: Path) -> str:
    return str(deliveries / "sf0.01")


@pytest.fixture(scope="session")
def large(deliveries: Path) -> str:
    return str(deliveries / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write an edge-case dataset with nulls, duplicates, ties and boundary values, and return its path."""
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset of empty tables and return its path."""
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
