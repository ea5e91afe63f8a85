import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tidemark.session import ensure_shared_root


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    ensure_shared_root(session, tempfile.mkdtemp(prefix="tidemark-test-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session", params=[f for f in ("sf0.01", "odd")
                                         if os.path.isdir(os.path.join(os.environ.get("TEST_DATA_DIR", ""), f))])
def data_dir(request) -> str:
    """sf0.01 and, where present, the small copy with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), request.param)
