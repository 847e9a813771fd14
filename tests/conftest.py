from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from rollbook import load_tables, session_builder
from rollbook.session import MAX_GROUP_ROWS_CONF
from rollbook.sources.tables import Tables
from tests.schools import SMALL_SCHOOL
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        session_builder("rollbook tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_at_scale(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-table plans: no broadcasts, every key treated as hot."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set(MAX_GROUP_ROWS_CONF, "1")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def out_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return str(tmp_path_factory.mktemp("out"))


@pytest.fixture(scope="session")
def school_dir(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., str]:
    """Factory that writes ``SMALL_SCHOOL`` with optional table overrides and returns its path."""
    return lambda **tables: write_tables(
        tmp_path_factory.mktemp("school"), SMALL_SCHOOL | tables
    )


@pytest.fixture(scope="session")
def school(
    spark: SparkSession, school_dir: Callable[..., str]
) -> Callable[..., Tables]:
    """Factory that loads ``SMALL_SCHOOL`` with optional table overrides."""
    return lambda **tables: load_tables(spark, school_dir(**tables))
