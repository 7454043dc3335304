"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from contextlib import chdir

import pytest
from pyspark.sql import SparkSession

from shelfstar.session import build_session
from tests.support import awkward
from tests.support.tables import INPUT_TABLES, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.master": "local[4]",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    # Start from a temp directory so Python workers cannot import the package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = build_session(settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Override session settings for the duration of one test."""
    original_settings: dict[str, str | None] = {}

    def apply_settings(settings: Mapping[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable[[Mapping[str, str]], None]) -> None:
    """Simulate large-table plans by disabling auto-broadcast joins and partition coalescing."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.TABLES)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(INPUT_TABLES, ())
    )


@pytest.fixture(params=["sample", "awkward", "empty"])
def location(request: pytest.FixtureRequest) -> str:
    """Return the path of each test dataset in turn.

    The edge-case dataset (``awkward``) runs with large-table plans and an unusual time zone.
    """
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
        request.getfixturevalue("configure")(
            {"spark.sql.session.timeZone": "America/St_Johns"}
        )
    return request.getfixturevalue(f"{request.param}_tables")
