"""Shared fixtures for the Spark session and source directories."""

import os
from pathlib import Path

import pytest

from tests.messy import generate_messy_sources
from tests.support import write_sources
from vouchermart.operators import key_groups
from vouchermart.plans.loads import build_from_sources
from vouchermart.session import build_session
from vouchermart.sources import Sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "vouchermart-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # The tests run many small plans a few times each, so compilation dominates runtime.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.cache.maxEntries": "5000",
            # Use a zone far from both UTC and local time to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("messy"), **generate_messy_sources(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "messy", "empty"])
def source_dir(request):
    """Parametrize a test over the sample, messy and empty source directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def small_hot_keys(monkeypatch):
    """Lower the hot-key threshold to six rows so small datasets exercise both code paths."""
    monkeypatch.setattr(key_groups, "HOT_ROWS", 6)


@pytest.fixture
def large_data_plans(configure, small_hot_keys):
    """Force large-scale plans on small data: hot keys, no auto-broadcast, no AQE coalescing."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def sources_of(tmp_path_factory):
    """Return a factory that writes rows to a new source directory, leaving other tables empty."""
    return lambda **tables: write_sources(tmp_path_factory.mktemp("sources"), **tables)


@pytest.fixture
def table_of(spark, sources_of):
    """Return a factory that builds a reporting table from the given source rows."""
    return lambda name, **tables: build_from_sources(
        Sources(spark, sources_of(**tables)), name
    )


@pytest.fixture
def target_dir(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings, and restore them after the test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
