import os
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from statmarts.operators import relay
from statmarts.runtime.session import build_session
from tests import sample_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Use a large UTC offset to verify that no result depends on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


def get_generated_source_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def tiny_source() -> str:
    return get_generated_source_path("sf0.001")


@pytest.fixture(scope="session")
def small_source() -> str:
    return get_generated_source_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory) -> str:
    return sample_data.write_parquet_source(
        tmp_path_factory.mktemp("awkward"), sample_data.awkward()
    )


@pytest.fixture(scope="session")
def worked_source(tmp_path_factory) -> str:
    return sample_data.write_parquet_source(
        tmp_path_factory.mktemp("worked"), sample_data.worked()
    )


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    return sample_data.write_parquet_source(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a source DataFrame from dicts with only the relevant columns."""
    return lambda name, rows: spark.createDataFrame(
        sample_data.build_arrow_table(name, rows)
    )


@pytest.fixture(scope="session")
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(overrides: dict[str, str]) -> Iterator[None]:
        original_conf = {key: spark.conf.get(key) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.set(key, value)

    return override_conf


@pytest.fixture(params=["few groups", "many groups"])
def either_relay_layout(request, monkeypatch):
    """Run a test twice: with the default group broadcast threshold, and with it set to zero."""
    if request.param == "many groups":
        monkeypatch.setattr(relay, "MAX_BROADCAST_GROUPS", 0)
