"""Fixtures shared by all tests."""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from daymark.session import get_session
from daymark.sources.files import Folder
from daymark.sources.workspace import get_shared_dir
from tests.awkward import EdgeCaseTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    get_shared_dir(session)
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(data_dir)


@pytest.fixture
def set_option(spark: SparkSession) -> Iterator:
    """Yield a function that overrides Spark config values for the duration of a test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Return a directory containing edge-case data for every input table."""
    data_dir = tmp_path_factory.mktemp("awkward")
    EdgeCaseTables().write_all(data_dir)
    return data_dir


@pytest.fixture
def stop_before_publishing(monkeypatch: pytest.MonkeyPatch):
    """Return a function that makes a job fail once, between writing a table's files and committing the version."""
    original_publish = Folder.publish_text

    def inject_failure(table: str, version: int) -> None:
        def publish_or_fail(folder: Folder, name: str, text: str) -> None:
            if (
                folder.root.endswith(f"/{table}")
                and json.loads(text)["number"] == version
            ):
                monkeypatch.setattr(Folder, "publish_text", original_publish)
                raise InterruptedError("stopped by the test")
            original_publish(folder, name, text)

        monkeypatch.setattr(Folder, "publish_text", publish_or_fail)

    return inject_failure
