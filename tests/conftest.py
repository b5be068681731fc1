"""Shared fixtures: the Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from panhouse.session import create_session
from panhouse.sources.dataset import TABLE_SCHEMAS
from panhouse.sources.layers import Locations
from tests import odd_plant
from tests.rows import write_data_folder

_SETTINGS = {
    # Retry a failed task once to mimic cluster behaviour.
    "spark.master": "local[*,2]",
    # Use a time zone with daylight saving, since results must not depend on the time zone.
    "spark.sql.session.timeZone": "America/New_York",
    "spark.driver.memory": "6g",
    # Jobs on tables this small finish before the optimising JIT compiler would pay off.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
}


@pytest.fixture(scope="session")
def spark():
    session = create_session("panhouse tests", local_cores=8, settings=_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def season_dir() -> str:
    """Data directory with several weeks of telemetry and typical data quality issues."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Data directory with a small plant dataset made up mostly of edge cases."""
    return write_data_folder(
        tmp_path_factory.mktemp("odd"), odd_plant.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Data directory in which every table is empty."""
    return write_data_folder(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLE_SCHEMAS, ())
    )


@pytest.fixture(params=["season_dir", "odd_dir"])
def data_dir(request) -> str:
    """Data directory parametrized over the season and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def at(tmp_path) -> Locations:
    """Empty temporary storage locations for every layer."""
    return Locations.under(str(tmp_path))
