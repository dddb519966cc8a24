import os

import pytest

from crawlframe.session import get_local_session
from tests.support.crawls import write_edge_case_crawl


def data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = get_local_session(cores=4, memory="4g")
    session.sparkContext.setLogLevel("OFF")
    # Results must not depend on the session time zone, so test in one with daylight saving time.
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a realistic crawl of a few thousand captures."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Return the path to a dataset ten times the sample size, large enough for meaningful quality metrics."""
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write a small crawl in which nearly every row is an edge case and return its path."""
    crawl_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_crawl(crawl_dir)
    return str(crawl_dir)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
