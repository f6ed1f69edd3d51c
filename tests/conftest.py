"""Shared fixtures for the Spark session and the shop datasets.

Set the TEST_DATA_DIR environment variable to the directory containing the generated sf0.001, sf0.01 and sf0.1 datasets.
"""

import os
from pathlib import Path

import pytest

from tests import shops
from tests.support import write_source_tables
from tillroll import parallel
from tillroll.operators import joins
from tillroll.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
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
def spread_out(configure, monkeypatch):
    """Make small inputs behave like large ones: many partitions, hot keys, and no broadcast joins."""
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10)
    monkeypatch.setattr(joins, "SAMPLE_SHARE", 0.5)
    monkeypatch.setattr(parallel, "LEAST_BYTES_TO_SPREAD", 0)
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            joins.BROADCAST_LIMIT_SETTING: -1,
        }
    )


@pytest.fixture(scope="session")
def small_shop():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_shop():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def corner_shop(tmp_path_factory):
    return write_source_tables(tmp_path_factory.mktemp("corner"), **shops.corner_shop())


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory):
    return write_source_tables(
        tmp_path_factory.mktemp("awkward"), **shops.awkward_shop()
    )


@pytest.fixture(scope="session")
def tiny_shop(tmp_path_factory):
    return write_source_tables(tmp_path_factory.mktemp("tiny"), **shops.tiny_shop())


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_source_tables(tmp_path_factory.mktemp("empty"))
