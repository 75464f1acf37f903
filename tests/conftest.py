"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from tests.support.awkward import generate_edge_case_tables
from tests.support.builders import write_tables
from turnwire.session import get_local_session
from turnwire.sinks.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    # Use an unusual time zone with DST and an ASCII default charset to expose any dependence on either.
    conf_overrides = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.defaultJavaOptions": "-Dfile.encoding=US-ASCII",
    }
    session = get_local_session(4, "6g", conf_overrides)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session", params=["sample", "awkward"])
def folder(request) -> str:
    """Return a directory of input tables, parametrized over the sample data and small edge-case tables."""
    if request.param == "sample":
        return str(request.getfixturevalue("samples") / "sf0.01")
    return request.getfixturevalue("awkward")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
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
