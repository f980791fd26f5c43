"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from saltsieve.session import BATCH_BYTES_CONF_KEY, build_session
from saltsieve.streaming.job import Run, StreamJob
from tests import traffic
from tests.datasets import Dataset


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": 8,
            "spark.python.unix.domain.socket.enabled": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data(spark):
    return Dataset(spark, Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def hostile_data(spark, tmp_path_factory):
    """Synthetic edge-case traffic, streamed in multiple batches in an unusual time zone."""
    folder = tmp_path_factory.mktemp("hostile")
    traffic.write_tables(folder, traffic.generate_adversarial_tables())
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    session.conf.set(
        BATCH_BYTES_CONF_KEY, traffic.get_dir_size(folder / "page_views.parquet") // 2
    )
    return Dataset(session, folder)


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    traffic.write_tables(folder, {})
    return Dataset(spark, folder)


@pytest.fixture(scope="module")
def without_tidying():
    """Disable cleanup of processed input, as if the job had crashed before its last commit."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StreamJob, "remove_between_batches", lambda job, folder: None)
        yield


@pytest.fixture
def run(tmp_path):
    return Run(
        str(tmp_path / "output"),
        str(tmp_path / "progress"),
        once=True,
        state_partitions=2,
    )
