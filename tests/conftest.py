from __future__ import annotations

import os

import pytest

from showlake.scratch import scratch_scope
from showlake.session import build_session
from showlake.tables.lakehouse import Lakehouse
from tests.support import workers
from tests.support.catalogues import make_edge_case_catalogue, write_catalogue
from tests.support.settings import LARGE_DATA_SETTINGS, overridden

pytest_runtestloop = workers.pytest_runtestloop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, for which the JVM's optimizing JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Avoid a chmod call for every checksum file and task directory.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version": "2",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def clean_scratch():
    with scratch_scope():
        yield


@pytest.fixture
def house(spark):
    return Lakehouse.scratch(spark)


@pytest.fixture
def as_if_large(spark):
    with overridden(spark, LARGE_DATA_SETTINGS):
        yield


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_data():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def small_data():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def medium_data():
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_catalogue(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_catalogue()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_catalogue(tmp_path_factory.mktemp("empty"))
