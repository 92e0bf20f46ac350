"""Shared fixtures for the Spark session and test data folders."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from aulario.session import get_session
from aulario.sources.partitioning import MAX_OPEN_FILES_CONF_KEY
from aulario.sources.scratch import CHECKPOINT_DIR_CONF_KEY
from tests.awkward import EdgeCaseTables
from tests.made_up import append_table_files
from tests.plan_checks import record_write_plans


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_CONF_KEY, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark settings for the duration of one test."""
    original_conf = {}

    def override_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data folder: a few hundred schools, enough to train the models."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a small data folder with nulls, duplicates, ties, cycles and malformed values.

    Each table is split across two files so that rows with the same key come from different tasks.
    """
    data_dir = tmp_path_factory.mktemp("awkward")
    tables = EdgeCaseTables(seed=1).all()
    for offset in (0, 1):
        append_table_files(
            data_dir, **{name: rows[offset::2] for name, rows in tables.items()}
        )
    return str(data_dir)


@pytest.fixture
def new_run(monkeypatch: pytest.MonkeyPatch) -> Callable[[], None]:
    """Return a function that simulates a new application by resetting written-file tracking."""
    return lambda: monkeypatch.setattr("aulario.sources.filesystem._made", set())


@pytest.fixture
def write_plans(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[list[str]]:
    """Record a test's write plans, starting with Spark's default limit on open output files."""
    original_limit = spark.conf.get(MAX_OPEN_FILES_CONF_KEY)
    spark.conf.unset(MAX_OPEN_FILES_CONF_KEY)
    yield record_write_plans(monkeypatch)
    spark.conf.set(MAX_OPEN_FILES_CONF_KEY, original_limit)
