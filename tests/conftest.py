import os
from pathlib import Path

import pytest

from reelfold.session import build_session
from tests import samples
from tests.support import write_raw


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a non-UTC Spark session to catch results that depend on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of raw sample tables with nulls, duplicates, ties and malformed values."""
    return write_raw(
        tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def clean_dir(tmp_path_factory) -> str:
    """Return a directory of raw sample tables that pass every data quality check."""
    return write_raw(tmp_path_factory.mktemp("clean"), **samples.make_clean_tables())
