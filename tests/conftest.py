"""Shared fixtures: one local session, the exported test tables, and a scratch folder per test."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tillstream.session import RECOMMENDED_CONF


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding the exported tables at each scale."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    """The smallest exported tables."""
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """A copy of the tables with nulls, repeated rows and repeated keys."""
    path = f"{data_root}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path


@pytest.fixture(scope="session")
def spark():
    shared = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    builder = SparkSession.builder.master("local[*]").appName("tillstream-tests")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    session = (
        builder.config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", shared)
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch() -> str:
    """A fresh folder for one test's outputs and checkpoints."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
