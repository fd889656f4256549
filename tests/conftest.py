from __future__ import annotations

import os
from pathlib import Path

import pytest

from branchtally.session import build_session
from branchtally.sources.files import ParquetTableSource
from branchtally.sources.store import TableStore
from tests.awkward import generate_edge_case_tables
from tests.tables import write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "branchtally-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.driver.memory": "4g",
            # The C1 JIT compiler and small memory pages work best for the many tiny jobs these tests run.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.buffer.pageSize": "1m",
            # Use a large, fractional-hour UTC offset to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def awkward(spark, awkward_dir) -> ParquetTableSource:
    return ParquetTableSource(spark, awkward_dir)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "a store"))


@pytest.fixture
def folder_of(spark, tmp_path_factory):
    """Return a factory that builds a Parquet source of landing tables from row lists. Omitted tables are empty."""
    return lambda **tables: ParquetTableSource(
        spark, write_tables(tmp_path_factory.mktemp("tables"), **tables)
    )
