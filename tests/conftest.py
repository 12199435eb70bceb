import functools
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from civiclake.plans import queries
from civiclake.plans.lakehouse import Lakehouse

_layers = functools.cache(Lakehouse)


def data_root() -> str:
    """Folder holding the sample data folders (sf0.001, sf0.01, sf0.1, odd)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="civiclake-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("civiclake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoint")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture
def shared_layers(monkeypatch):
    """Build the layers of a data folder once for all queries that a test module asks of it."""
    monkeypatch.setattr(queries, "_lh", _layers)
