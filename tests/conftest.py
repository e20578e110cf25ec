"""Fixtures shared by all tests."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from shipmeter.session import build_session
from shipmeter.sources.tables import create_database
from tests.awkward import write_edge_case_snapshot
from tests.builders import Stopped

pytest.register_assert_rewrite("tests.comparing")

settings.register_profile(
    "spark", max_examples=5, deadline=None, derandomize=True, database=None
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session in a non-UTC time zone with DST; results must not depend on either."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            # Tests run lots of short-lived code, so disabling the optimising JIT is faster.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample snapshots."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small edge-case snapshot with ties, nulls, duplicates and malformed records."""
    snapshot_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_snapshot(snapshot_dir)
    return str(snapshot_dir)


@pytest.fixture
def database(spark: SparkSession, tmp_path: Path) -> str:
    """Create an empty database and return its name."""
    name = f"test_{uuid.uuid4().hex}"
    create_database(spark, name, str(tmp_path / "database"))
    return name


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark session config for one test."""
    original_conf: dict[str, str] = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(configure: Callable[[str, str], None]) -> None:
    """Disable automatic broadcast joins so that joins are planned as for very large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def stop_at_statement(monkeypatch: pytest.MonkeyPatch) -> Callable[[int], None]:
    """Return a function that injects a one-time failure just before the n-th DDL statement."""
    original_sql = SparkSession.sql
    remaining = 0

    def schedule_failure(statement_number: int) -> None:
        nonlocal remaining
        remaining = statement_number

    def patched_sql(session: SparkSession, statement: str, *args, **kwargs):
        nonlocal remaining
        if statement.startswith(("ALTER", "CREATE", "DROP")):
            remaining -= 1
            if remaining == 0:
                raise Stopped(statement)
        return original_sql(session, statement, *args, **kwargs)

    monkeypatch.setattr(SparkSession, "sql", patched_sql)
    return schedule_failure
