"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import generate_edge_case_tables
from tests.support import start_test_session, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = start_test_session()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture
def out(tmp_path: Path) -> str:
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "out")
