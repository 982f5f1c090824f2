import os

import pytest

from homeworth.session import build_session
from homeworth.sources.folders import Folder
from tests.awkward_tables import write_edge_case_tables


def get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def out(spark, tmp_path):
    return Folder(spark, str(tmp_path / "out"))


@pytest.fixture
def set_conf(spark):
    """Override Spark config values for one test and restore them afterwards."""
    previous_values = []

    def override_conf(key: str, value: str) -> None:
        previous_values.append((key, spark.conf.get(key, None)))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in reversed(previous_values):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
