"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count

import pytest
from pyspark.sql import SparkSession

from holdfast.operators.skew import HOT_KEY_ROWS_SETTING
from holdfast.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import add_file, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A large UTC offset and daylight saving time expose any dependence on the time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # Low enough that the small test tables contain both regular and hot keys.
        HOT_KEY_ROWS_SETTING: "40",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the root directory of the sample tables for all scale factors."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_bank(sample_tables) -> str:
    """Return the path to a realistic dataset with about 1,600 customers."""
    return os.path.join(sample_tables, "sf0.001")


@pytest.fixture(scope="session")
def medium_bank(sample_tables) -> str:
    """Return the path to a realistic dataset with about 16,000 customers."""
    return os.path.join(sample_tables, "sf0.01")


@pytest.fixture(scope="session")
def awkward_bank(tmp_path_factory) -> str:
    """Write a dataset in which nearly every row is an edge case, with three files per table."""
    directory = tmp_path_factory.mktemp("awkward")
    for name, rows in generate_edge_case_tables(seed=1).items():
        for part in range(3):
            add_file(directory, name, rows[part::3])
    return str(directory)


@pytest.fixture(scope="session")
def empty_bank(tmp_path_factory) -> str:
    """Write a dataset with lookup tables but no customers, accounts or updates."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def bank(tmp_path) -> Callable[..., str]:
    """Return a factory that writes rows as tables to a new directory and returns its path."""
    counter = count()
    return lambda **tables: write_tables(tmp_path / f"bank{next(counter)}", **tables)


@pytest.fixture
def crashing(monkeypatch) -> Callable[[], AbstractContextManager]:
    """Return a context manager that makes a job crash after writing but before publishing."""

    def fail(*_) -> None:
        raise OSError("simulated crash")

    @contextmanager
    def simulate_crash() -> Iterator[None]:
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated crash"
        ):
            patch.setattr("holdfast.sources.store.create_empty_file", fail)
            yield

    return simulate_crash


@pytest.fixture
def output(tmp_path) -> str:
    """Return a temporary output path."""
    return str(tmp_path / "output")
