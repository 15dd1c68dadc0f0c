from contextlib import chdir

import pytest

from fleetfolio.session import create_local_session
from fleetfolio.sources.warehouse import Warehouse
from tests.support import get_sample_dir


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    # Start in an empty directory so that Python workers cannot import the package, as on a cluster.
    # Use a time zone far from UTC to expose results that depend on the session time zone.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = create_local_session(
            memory="6g", settings={"spark.sql.session.timeZone": "Pacific/Auckland"}
        )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_data():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small_data():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return get_sample_dir("sf0.1")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.at(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings and restore them after the test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)
