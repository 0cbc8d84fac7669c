import os
from pathlib import Path

import pytest

from tests.odd_rows import generate_edge_case_tables, write_tables
from tests.support import NO_BROADCAST, settings
from vaultloom.model import Model
from vaultloom.plans.warehouse import Warehouse
from vaultloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms3g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def new_warehouse(spark, tmp_path_factory):
    """Return a factory that creates an empty warehouse for the given tables."""
    return lambda *tables: Warehouse(
        spark, str(tmp_path_factory.mktemp("warehouse")), Model(*tables)
    )


@pytest.fixture
def without_broadcasts(spark):
    with settings(spark, NO_BROADCAST):
        yield


@pytest.fixture(params=[{}, NO_BROADCAST], ids=["small", "without_broadcasts"])
def at_any_size(spark, request):
    """Run a test with and without broadcast joins to cover the query plans for both small and large tables."""
    with settings(spark, request.param):
        yield


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_folder(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium_folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_folder(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_tables(
        generate_edge_case_tables(), tmp_path_factory.mktemp("odd rows")
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    tables = {
        name: table.slice(0, 0) for name, table in generate_edge_case_tables().items()
    }
    return write_tables(tables, tmp_path_factory.mktemp("empty"))
