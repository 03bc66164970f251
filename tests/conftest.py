"""Shared fixtures for the Spark session and test data directories."""

import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.rough_tables import write_edge_case_tables
from waybill.session import configure
from waybill.sources.marketplace import Marketplace
from waybill.storage.sinks import CuratedStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # The defaults for these three settings account for much of the runtime on small tables.
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return configure(session)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Return the path to a sample dataset with enough orders for model training."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(data_root, tmp_path_factory) -> str:
    """Write the smallest sample dataset with added edge-case rows and return its path."""
    output_dir = tmp_path_factory.mktemp("rough")
    write_edge_case_tables(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def shop(spark, rough_dir) -> Marketplace:
    return Marketplace(spark, rough_dir)


@pytest.fixture
def table_name() -> str:
    return f"orders_{uuid.uuid4().hex}"


@pytest.fixture
def store(spark, tmp_path, table_name) -> CuratedStore:
    return CuratedStore.under(spark, str(tmp_path / "store"), table_name)


@pytest.fixture
def database_url(spark, tmp_path) -> str:
    """Return the JDBC URL of an empty in-memory Derby database in Spark's JVM."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
