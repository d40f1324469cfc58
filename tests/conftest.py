from __future__ import annotations

import os

import pytest

from latewing.operators import lookup, ranking
from latewing.session import build_session
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            # Use a zone with DST to verify that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def messy_dir(small_dir, tmp_path_factory) -> str:
    """The small dataset with extra nulls, duplicates, and a third of the rows on one hot key."""
    return samples.write_dirty_copy(small_dir, tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return samples.write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def nothing_is_small(monkeypatch, setting):
    """Force the large-table code paths by disabling broadcasts and shrinking ranking slices."""
    monkeypatch.setattr(lookup, "BROADCAST_MAX_BYTES", -1)
    monkeypatch.setattr(ranking, "ROWS_PER_SLICE", 200)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
