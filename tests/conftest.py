"""Shared fixtures: the Spark session, the sample tables, and small edge-case tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with a half-hour offset and DST, which must not affect any result."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the folder with the sample tables at three scale factors. Skips the test if ``TEST_DATA_DIR`` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case tables from ``odd_tables`` to a temporary folder and return its path."""
    folder = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session", params=["odd", "sample"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the edge-case tables and the smallest sample dataset."""
    if request.param == "odd":
        return request.getfixturevalue("odd_dir")
    return str(request.getfixturevalue("sample_root") / "sf0.001")
