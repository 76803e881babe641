from __future__ import annotations

import os

import pytest

from feedweir import Warehouse
from feedweir.operators import joins
from feedweir.session import build_session
from tests.worlds import RandomDataset, write_dataset


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001",
        help="the folder under TEST_DATA_DIR that whole queries run on",
    )
    parser.addoption(
        "--world", default=1, type=int, help="the seed of the random tables"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Tests run many tiny jobs, so favor fast JIT compilation over peak performance.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone with a DST transition in March to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )


@pytest.fixture
def as_if_huge(monkeypatch):
    """Force the large-input code paths on small inputs: disable broadcasts, and split or salt skewed groups."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "GROUP_ROWS", 7)


@pytest.fixture
def unadapted(spark):
    """Disable automatic broadcast joins and AQE, including partition coalescing, so plans run as written."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory, request) -> str:
    """Write random tables with edge-case rows and return their directory."""
    return write_dataset(
        tmp_path_factory.mktemp("odd"),
        **RandomDataset(request.config.getoption("--world")).tables(),
    )


@pytest.fixture
def warehouse_of(spark, tmp_path):
    """Return a factory that builds a warehouse seeded with the given rows."""

    def build_warehouse(**tables) -> Warehouse:
        return Warehouse(
            spark,
            str(tmp_path / "warehouse"),
            write_dataset(tmp_path / "seed", **tables),
        )

    return build_warehouse
