import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.folders import DataFolderBuilder
from tests.model.state import ReferenceState
from tests.odd_folder import EdgeCaseFolderBuilder
from tidemark.session import STARTUP_SETTINGS, configure_session

CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **STARTUP_SETTINGS,
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    return configure_session(
        SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    )


@pytest.fixture
def folder(spark, tmp_path):
    """Return a builder for an empty test data directory."""
    return DataFolderBuilder(tmp_path / "data")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_values = {}

    def override_settings(overrides):
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(settings):
    """Disable partition coalescing and auto-broadcast so small inputs are planned like large ones."""
    settings(CLUSTER_LIKE_SETTINGS)


@pytest.fixture(scope="session")
def samples():
    """Return the root directory of the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_state(samples):
    return ReferenceState(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd_state(spark, tmp_path_factory):
    return ReferenceState(
        EdgeCaseFolderBuilder(tmp_path_factory.mktemp("odd"), seed=11).write()
    )
