"""Shared fixtures for the test suite."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession
from failwatch.session import build_session
from failwatch.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.comparing")

# Every Hypothesis example runs Spark jobs, so use a few large examples.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# Test jobs are too short to benefit from the optimizing JIT compiler.
_TEST_JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn400m -XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": _TEST_JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure) -> None:
    """Disable AQE partition coalescing so that small datasets still span multiple tasks."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
