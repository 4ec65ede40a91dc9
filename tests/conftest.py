"""Shared pytest fixtures."""

import logging
import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from obsflow.plans.layers import Lake
from tests import awkward

settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """SparkSession in an unusual time zone to expose time zone dependence. Tasks get two attempts."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[4,2]")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            f"-Dderby.stream.error.file={base_dir}/derby.log",
        )
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.sql.shuffle.partitions", "2")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """Empty data lake in a temporary directory."""
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def log(caplog):
    """Capture obsflow logs at INFO level and above."""
    caplog.set_level(logging.INFO, logger="obsflow")
    return caplog


def _get_captured_path(name: str) -> str:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the dataset {name}",
            pytrace=False,
        )
    return str(Path(data_dir) / name)


@pytest.fixture(scope="session")
def small_dataset() -> str:
    return _get_captured_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dataset() -> str:
    return _get_captured_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dataset(tmp_path_factory) -> str:
    return awkward.write_dataset(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dataset(tmp_path_factory) -> str:
    return awkward.write_dataset(tmp_path_factory.mktemp("empty"), {})
