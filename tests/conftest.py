"""Shared fixtures: the Spark session, test data directories and fault injection."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import DataFrameWriter

from marketloop.session import build_session
from marketloop.sources.store import Store, Table
from tests.datasets import create_empty_copy, create_fuzzed_copy
from tests.support import SimulatedCrash


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a non-UTC time zone to expose results that depend on the session time zone.

    Failed tasks are retried once to mimic a cluster.
    """
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def store(spark, tmp_path):
    """Return an empty store."""
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def data_dir():
    """Return a function that maps a scale factor such as ``sf0.01`` to its data directory."""
    if not (root_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return lambda scale: os.path.join(root_dir, scale)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def shuffles(spark, monkeypatch, configure):
    """Record the keys and input columns of every shuffle planned by a test's writes, with auto-broadcast disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    recorded_shuffles = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plan = spark._jvm.PythonSQLUtils.explainString(
            writer._df._jdf.queryExecution(), "formatted"
        )
        for columns, keys in re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)", plan
        ):
            recorded_shuffles.append(
                tuple(set(re.findall(r"(\w+)#", names)) for names in (keys, columns))
            )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return recorded_shuffles


@pytest.fixture
def stop_before(monkeypatch):
    """Return a function that fails the next write to each named table between writing its files and committing."""
    pending_failures = {}
    original_publish = Table._publish

    def publish_or_fail(table, version):
        name = table.folder.rpartition("/")[2]
        if version.parts and name in pending_failures:
            raise pending_failures.pop(name)(name)
        original_publish(table, version)

    monkeypatch.setattr(Table, "_publish", publish_or_fail)
    return lambda *names, error=SimulatedCrash: pending_failures.update(
        dict.fromkeys(names, error)
    )


@pytest.fixture(scope="session")
def datasets(data_dir, tmp_path_factory):
    """Return data directories by name: the original tables, a fuzzed copy with skewed keys, and an empty copy."""
    return {
        "given": data_dir("sf0.01"),
        "rough": create_fuzzed_copy(
            data_dir("sf0.01"), tmp_path_factory.mktemp("rough")
        ),
        "empty": create_empty_copy(
            data_dir("sf0.001"), tmp_path_factory.mktemp("empty")
        ),
    }
