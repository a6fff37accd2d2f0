import os
import time
from pathlib import Path

import pytest

from contactloom.session import build_session
from contactloom.sources.snapshots import open_tables
from tests.folders import write_folder


@pytest.fixture(scope="session")
def spark():
    # Collected timestamps use the process time zone, while expected values are in UTC.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.crossJoin.enabled": "false",
            "spark.driver.memory": "6g",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def settings(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(settings):
    """Disable partition coalescing and auto-broadcast so small inputs shuffle like large tables."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def blank(spark, tmp_path):
    return open_tables(spark, str(tmp_path / "tables"), create=True)


@pytest.fixture
def stored(spark, tmp_path_factory):
    """Return a factory that writes the given tables to a new folder and opens it as a snapshot."""
    return lambda **tables: open_tables(
        spark, write_folder(tmp_path_factory.mktemp("t"), **tables)
    )
