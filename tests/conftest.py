from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import samples
from tests.records import DataSet, Record
from watchfloor.plans.analytics import AnalyticsTables
from watchfloor.rules import DEFAULT_RULES, Rules
from watchfloor.session import create_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = create_session(
        "watchfloor-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # On tiny tables, codegen takes longer than query execution.
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "8",
            # DST and a half-hour offset expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def without_broadcast(configure) -> None:
    """Disable automatic broadcast joins so small tables use the same code paths as large ones."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def write(tmp_path_factory):
    """Return a function that writes a dataset to a new temp directory and returns its path."""

    def write_dataset(dataset: DataSet) -> str:
        return dataset.write(tmp_path_factory.mktemp("data"))

    return write_dataset


@pytest.fixture(scope="session")
def analyse(spark, write):
    """Return a function that writes the given records and builds analytics tables from them."""

    def build_analytics(
        *records: Record, rules: Rules = DEFAULT_RULES
    ) -> AnalyticsTables:
        return AnalyticsTables.over(spark, write(DataSet(list(records))), rules)

    return build_analytics


@pytest.fixture(scope="session")
def worked_dir(write) -> str:
    return write(samples.make_example_dataset())


@pytest.fixture(scope="session")
def awkward_dir(write) -> str:
    return write(samples.awkward(seed=1))


@pytest.fixture(scope="session")
def empty_dir(write) -> str:
    return write(DataSet())
