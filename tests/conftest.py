from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

from tests.support import data_root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="shopstream-tests-")
    session = (SparkSession.builder.master("local[4]").appName("shopstream-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", work).getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = data_root() / "odd"
    if not path.exists():
        pytest.skip("no odd tables next to the scale folders")
    return str(path)


@pytest.fixture()
def work_dir(spark) -> str:
    """A fresh folder for one test's tables."""
    return tempfile.mkdtemp(prefix="case-")
