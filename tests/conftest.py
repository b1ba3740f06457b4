import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from pixelvet.imaging import arrays, transforms
from pixelvet.learning import shards
from pixelvet.operators import joins, leakage, ordering
from pixelvet.runtime import build_session
from pixelvet.sources import checkpoints
from tests.support.awkward import build_project

settings.register_profile(
    "suite",
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("suite")


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder below TEST_DATA_DIR to run the queries on",
    )


@pytest.fixture(scope="session")
def spark():
    """Provide a local four-core SparkSession that retries failed tasks, as a cluster would."""
    overrides = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4,2]", overrides)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir(pytestconfig):
    """Return the directory containing the standard tables at a realistic size."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample tables.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / pytestconfig.getoption("tables"))


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    tables_dir = str(tmp_path_factory.mktemp("awkward"))
    build_project(tables_dir)
    return tables_dir


@pytest.fixture
def tiny_limits(monkeypatch):
    """Lower the size limits so that a few rows exercise the code paths for very large groups."""
    monkeypatch.setattr(joins, "ROWS_PER_PART", 3)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2)
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 16)
    monkeypatch.setattr(leakage, "TILE_SIDE", 3)
    monkeypatch.setattr(checkpoints, "MAX_LOAD_BYTES", 3_000)
    monkeypatch.setattr(shards, "FAN_IN", 2)
    monkeypatch.setattr(transforms, "_OUTPUTS_PER_BAND", 5)
    monkeypatch.setattr(arrays, "_MAX_BATCH_BYTES", 500)


@pytest.fixture(params=["small groups", "large groups"])
def either_route(request):
    """Run a test once with the default size limits and once with ``tiny_limits``."""
    if request.param == "large groups":
        request.getfixturevalue("tiny_limits")


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE and automatic broadcast joins so tests can inspect uncoalesced shuffle partition sizes."""
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name in overrides:
        spark.conf.unset(name)


@pytest.fixture
def awkward_dir(awkward_tables, tiny_limits):
    """Return a directory of small, dirty and skewed tables, with ``tiny_limits`` applied."""
    return awkward_tables


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
