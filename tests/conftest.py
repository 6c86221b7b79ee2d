"""Shared pytest fixtures: the Spark session and the test data directories."""

import os
import shutil
from pathlib import Path

import pytest

from tallyloom.session import create_session
from tallyloom.sources.stores import FolderStore
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Shared Spark session. The time zone is far from UTC to catch results that depend on it."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = create_session(
        "tallyloom-tests",
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={temp_dir}/derby.log",
            "spark.checkpoint.dir": f"{temp_dir}/shared",
            "spark.sql.warehouse.dir": f"{temp_dir}/warehouse",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Disable partition coalescing and auto-broadcast joins so small inputs run like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def store(spark, tmp_path):
    return FolderStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory, tiny_dir):
    """Directory of hand-written edge-case tables: nulls, ties, boundary values, malformed text."""
    return odd_tables.write(
        _with_models(tmp_path_factory.mktemp("odd"), tiny_dir), odd_tables.ROWS
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory, tiny_dir):
    """Directory in which every table is empty except for the saved models."""
    output_dir = _with_models(tmp_path_factory.mktemp("empty"), tiny_dir)
    return odd_tables.write(output_dir, dict.fromkeys(odd_tables.ROWS, []))


def _with_models(output_dir, source_dir):
    for table in ("saved_models", "model_layers"):
        shutil.copyfile(
            f"{source_dir}/{table}.parquet", output_dir / f"{table}.parquet"
        )
    return output_dir
