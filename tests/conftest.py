"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from riskloom.workspace import session_settings
from tests.samples import EDGE_CASE_ROWS, STATIC_TABLES, FACT_TABLES


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to the smallest provided dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to a provided dataset with enough labelled rows to evaluate a model."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    """Create a copy of the smallest dataset with handwritten edge-case rows added."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for name in (*FACT_TABLES, *STATIC_TABLES):
        table = pq.read_table(Path(small_dir, f"{name}.parquet"))
        edge_cases = pa.Table.from_pylist(EDGE_CASE_ROWS.get(name, []), table.schema)
        pq.write_table(
            pa.concat_tables([edge_cases, table]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    """Create a dataset with the static tables (clinics and saved models) and empty fact tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in (*FACT_TABLES, *STATIC_TABLES):
        table = pq.read_table(Path(small_dir, f"{name}.parquet"))
        pq.write_table(
            table if name in STATIC_TABLES else table.slice(0, 0),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture
def data_with(small_dir, tmp_path_factory):
    """Return a factory that writes the static tables and the given rows per table to a new data directory."""

    def make_data_dir(**tables: list[dict]) -> str:
        data_dir = tmp_path_factory.mktemp("data")
        for name in (*STATIC_TABLES, *tables):
            table = pq.read_table(Path(small_dir, f"{name}.parquet"))
            table = (
                pa.Table.from_pylist(tables[name], table.schema)
                if name in tables
                else table
            )
            pq.write_table(table, data_dir / f"{name}.parquet")
        return str(data_dir)

    return make_data_dir


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable broadcasting so that every size-aware join takes its large-table code path."""
    monkeypatch.setattr("riskloom.frames.BROADCAST_BYTES", -1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
