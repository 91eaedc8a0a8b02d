from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import SESSION_SETTINGS, materialize
from tests.demo import generate_sales
from tests.odd_tables import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config(map=SESSION_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        # Use a zone far from UTC to catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_data_dir(small_data_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(small_data_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_data_dir(
    small_data_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_empty_tables(small_data_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def demo_panel(spark: SparkSession) -> DataFrame:
    """Return a synthetic panel of six clean series with 160 days each."""
    return materialize(
        generate_sales(spark, n_days=160, n_stores=2, n_skus=3).coalesce(1), "demo"
    )


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")
