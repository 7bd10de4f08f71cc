"""Shared fixtures for the Spark session and input data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfcast.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.log.level": "OFF",
        # The tests run many short jobs, so the optimising JIT compiler (C2) never pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.driver.memory": "4g",
    }
    return build_session("local[*]", spark_conf)


def sample_dir(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample input {scale_factor}.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def other_holdout_dir(tmp_path_factory) -> str:
    """Write the edge-case tables with different holdout sales and ``daily_sales`` in reverse row order."""
    tables = made_up.make_edge_case_tables()
    tables["daily_sales"] = [
        (
            store,
            item,
            day,
            9000 * len(item) if day >= made_up.HOLDOUT[0] else sales,
            loaded_at,
        )
        for store, item, day, sales, loaded_at in reversed(tables["daily_sales"])
    ]
    return made_up.write_tables(tmp_path_factory.mktemp("other_holdout"), tables)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
