import os
from pathlib import Path

import pytest

from skyledger.layers import city_days
from skyledger.session import build_session, local_settings, session_settings
from skyledger.sources.folders import Folder
from skyledger.sources.warehouse import LAYERS, Databases, Warehouse
from tests import awkward_feed
from tests.rows import write_feed


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession that retries failed tasks, as a cluster would.

    Uses a time zone with daylight saving time to expose any dependence on the session time zone.
    """
    session = build_session(
        {
            **local_settings(cores=8, memory="4g"),
            "spark.master": "local[8,2]",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, data_root, tmp_path_factory):
    """Return a directory of sample, edge-case or empty input tables."""
    if request.param == "sample":
        return data_root / "sf0.001"
    tables = awkward_feed.build_tables() if request.param == "awkward" else {}
    return write_feed(tmp_path_factory.mktemp(request.param), **tables)


@pytest.fixture
def warehouse(spark):
    return Warehouse.fresh(spark)


@pytest.fixture
def usual_names(spark):
    """Drop the default layer databases on teardown so that their names can be reused."""
    yield
    for layer in LAYERS:
        spark.sql(f"DROP DATABASE IF EXISTS {Databases().of(layer)} CASCADE")


@pytest.fixture
def folder(spark, tmp_path):
    return Folder.at(spark, tmp_path / "a folder")


@pytest.fixture
def without_broadcast(spark, monkeypatch):
    """Disable broadcast joins to mimic a cluster, where most tables are too large to broadcast."""
    monkeypatch.setattr(city_days, "MAX_BROADCAST_BYTES", -1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
