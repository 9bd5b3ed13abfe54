"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import os

import pytest

from headroom import build_session
from tests.odd_book import EdgeCaseDataGenerator
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            # This zone had DST transitions at midnight; results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            # On tables this small, fast JIT compilation matters more than highly optimized code.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
                f" -Dderby.stream.error.file={base_dir / 'derby.log'}"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder that holds the sample extracts sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Write the synthetic edge-case source tables and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        **EdgeCaseDataGenerator(seed=1, size=300).tables(),
    )
