import os
from pathlib import Path

import pytest

from tallymill.plans.sizing import session_settings
from tallymill.session import build_session
from tallymill.sources.tables import SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.helpers import LARGE_SCALE_SETTINGS, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = build_session("tallymill-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of sample tables large enough for model evaluation."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Write small tables with malformed lines, nulls, ties, duplicates and hot keys."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Create a data directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, []))


@pytest.fixture
def as_if_large(spark):
    """Force skew handling on small data, disable auto-broadcast, and vary other session config."""
    with session_settings(spark, LARGE_SCALE_SETTINGS):
        yield
