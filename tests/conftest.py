"""Shared fixtures for Spark sessions and input tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from playtrail.operators.joins import MIN_ROWS_SETTING
from playtrail.session import build_session
from tests.telemetry import messy_tables, write_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # A large, fractional UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Marquesas",
        # The inputs are too small to justify the overhead of the optimising JIT compiler or detailed query plans.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"
        ),
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark: SparkSession) -> SparkSession:
    """Return a session that uses shuffle joins and splits skewed keys even for small tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MIN_ROWS_SETTING, "1")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **messy_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def ahead(
    request: pytest.FixtureRequest,
) -> Iterator[Callable[[str, Callable], dict[str, Future]]]:
    """Run ``job(name)`` concurrently for a test's selected cases, since a single small job leaves cores idle."""
    pool = ThreadPoolExecutor(6)

    def submit_cases(test_name: str, job: Callable) -> dict[str, Future]:
        names = [
            item.callspec.params["name"]
            for item in request.session.items
            if item.originalname == test_name
        ]
        return {name: pool.submit(job, name) for name in names}

    yield submit_cases
    pool.shutdown(cancel_futures=True)
