"""Shared Spark session and dataset fixtures."""

import contextlib
import io
import os
from pathlib import Path

import pytest

from seepwatch import storage
from seepwatch.session import build_session
from seepwatch.sources.tables import SCHEMAS
from tests import awkward_tables
from tests.plain import Data
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "3",
        "spark.ui.showConsoleProgress": "false",
        # Use an unusual UTC offset (+05:45) to verify that results are time zone independent.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[8]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root):
    """Realistic, moderately sized sample tables."""
    return Data(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Small tables that cover many edge cases."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.build(seed=0)
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """A dataset in which every table except `detection_rules` is empty."""
    tables = {name: [] for name in SCHEMAS} | {"detection_rules": awkward_tables.RULES}
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        spark.conf.unset(name)
        if value is not None:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(settings):
    """Disable AQE partition coalescing so that small datasets keep multiple partitions."""
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def tables_left(spark):
    """Return a function that counts temporary tables created during the test and not cleaned up."""

    def list_temp_tables():
        return set(
            storage.glob(spark, f"{storage.shared_folder(spark)}/seepwatch-scratch/*")
        )

    initial_tables = list_temp_tables()
    return lambda: len(list_temp_tables() - initial_tables)


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the formatted query plan of every DataFrame written during the test."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def capture_plan(df):
        with contextlib.redirect_stdout(io.StringIO()) as stdout:
            df.explain("formatted")
        plans.append(stdout.getvalue())
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(capture_plan))
    return plans
