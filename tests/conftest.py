"""Shared Spark session and export fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tallyhouse.session import get_session
from tallyhouse.sources.warehouse import Warehouse
from tests.messy import MessyExport
from tests.support import write_export


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def as_if_large(spark):
    """A session with automatic broadcast joins disabled, so small tables are planned like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample exports sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("messy"), MessyExport(seed=1).tables())


@pytest.fixture(scope="session")
def backdated(tmp_path_factory) -> str:
    """A messy export with backdated records that cause the incremental run to be rejected."""
    return write_export(
        tmp_path_factory.mktemp("backdated"),
        MessyExport(seed=2, back_dating=True).tables(),
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
