"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from strata import Warehouse, build_session
from tests.support import DataSet


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session with a non-UTC time zone, to catch results that depend on the session time zone."""
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Test inputs are tiny, so fast JIT compilation matters more than peak performance.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("strata-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_set(request, data_root):
    """Provide the standard dataset and, if available, a variant with extra nulls, duplicate rows and duplicate keys."""
    if request.param == "odd" and not (data_root / "odd").is_dir():
        pytest.skip("TEST_DATA_DIR has no odd copy of the tables")
    return DataSet(data_root / request.param)


@pytest.fixture(scope="session")
def large_data_set(data_root):
    """Provide a dataset large enough to show approximation error and to train models."""
    return DataSet(data_root / "sf0.1")


@pytest.fixture
def spark_conf(spark):
    """Override session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(options):
        for key, value in options.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
