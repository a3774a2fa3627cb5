"""Shared fixtures for Spark sessions and test data."""

import os

import pytest

from reelwise.operators.dataset import Dataset
from reelwise.session import build_session
from reelwise.sources.tables import read_movies, read_ratings
from tests import odd_rows
from tests.support import create_data_folder, without_broadcasts


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    """Create a session with a large UTC offset to expose results that depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """Create a session with automatic broadcast joins disabled, to simulate large inputs."""
    return without_broadcasts(spark)


@pytest.fixture(scope="session")
def small_dir():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return create_data_folder(tmp_path_factory.mktemp("odd"), **odd_rows.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return create_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def odd_dataset(spark, odd_dir):
    """Build the edge-case dataset with all features, using a factorization rank too low for an exact fit."""
    return Dataset.from_ratings(
        read_ratings(spark, odd_dir),
        read_movies(spark, odd_dir),
        neighbours=3,
        components=6,
    )
