"""Shared fixtures for the Spark session, sample datasets and temporary target tables."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from martsync.schema import CONTROL
from martsync.session import build_session
from martsync.sources.catalog import OverwriteTable
from martsync.sources.monthly_table import MonthlyTable
from martsync.workspace import SHARED_FOLDER_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "martsync-tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def table_name() -> str:
    return f"test_{uuid.uuid4().hex}"


@pytest.fixture
def target(spark, tmp_path, table_name) -> MonthlyTable:
    """Return a target table that has not been created yet."""
    return MonthlyTable(spark, table_name, str(tmp_path / "target"))


@pytest.fixture
def control(spark, tmp_path, table_name) -> OverwriteTable:
    return OverwriteTable(
        spark, f"{table_name}_control", str(tmp_path / "control"), CONTROL
    )


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
