import os
from pathlib import Path

import pytest

from tallyway.session import build_session
from tests.support import awkward
from tests.support.tables import write_tables

DEFAULT_DATA_SETS = ["sf0.001", "awkward"]
MULTI_LEVEL_DATA_SETS = ["sf0.01", "awkward"]


def pytest_addoption(parser):
    parser.addoption(
        "--data-set",
        action="append",
        help="run the query tests on this subfolder of TEST_DATA_DIR, or on 'awkward' or 'empty' made-up tables",
    )


def pytest_generate_tests(metafunc):
    if "folder" in metafunc.fixturenames:
        defaults = (
            MULTI_LEVEL_DATA_SETS
            if metafunc.definition.get_closest_marker("routing")
            else DEFAULT_DATA_SETS
        )
        data_sets = metafunc.config.getoption("--data-set") or defaults
        metafunc.parametrize("folder", data_sets, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark():
    # Use an unusual UTC offset to verify that results do not depend on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", {**settings, "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def folder(request):
    """Return the directory containing all tables of the requested data set."""
    if request.param in ("awkward", "empty"):
        return request.getfixturevalue(f"{request.param}_folder")
    return str(request.getfixturevalue("data_dir") / request.param)
