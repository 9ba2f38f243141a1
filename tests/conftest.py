import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from erario.sources.lake import Lake
from tests.odd_tables import EdgeCaseTableGenerator


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession without the library's own settings, in a time zone with past DST transitions."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        # Test tables are tiny, so large memory pages and the optimizing JIT compiler would cost more than they save.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.buffer.pageSize", "2m")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """Return the folder containing the sample tables at scale factors sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return EdgeCaseTableGenerator(seed=1).write(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark config options for the duration of one test."""
    changed_keys = []

    def set_options(options: dict[str, str]) -> None:
        for key, value in options.items():
            spark.conf.set(key, value)
            changed_keys.append(key)

    yield set_options
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(configure):
    """Simulate large-table query plans by disabling automatic broadcast joins and partition coalescing."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
