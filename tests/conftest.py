import os

import pytest

from tests import made_up
from tillwise.queries import ANCHOR, TARGET
from tillwise.session import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.buffer.pageSize": "1000k",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with DST to catch code that treats receipt times as timezone-aware.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark session configuration for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest realistic dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write small edge-case tables with nulls, ties, duplicates and hot keys."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write the edge-case dataset with only its configuration tables populated."""
    tables = made_up.generate_edge_case_tables()
    config_tables = {
        name: tables[name] for name in ("addon_candidates", "attach_pairs")
    }
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), config_tables)


@pytest.fixture(scope="session")
def untrained_dir(tmp_path_factory) -> str:
    """Write one training basket and one test basket, leaving the target with no training rows."""
    baskets = {1: (None, [TARGET]), 7: (made_up.DST_GAP_TIMESTAMP, [ANCHOR, TARGET])}
    lines = made_up.build_receipt_lines(baskets, {ANCHOR: 20, TARGET: 3})
    tables = {**made_up.generate_edge_case_tables(), "receipt_lines": lines}
    return made_up.write_tables(tmp_path_factory.mktemp("untrained"), tables)


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
