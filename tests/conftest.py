from __future__ import annotations

import os
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starsift.operators import skew
from starsift.session import build_session, overriding
from tests.awkward import make_edge_case_feed, make_edge_case_reviews
from tests.support import write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A non-UTC zone with DST gaps at midnight exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.ui.showConsoleProgress": "false",
        # High enough that no stage is evicted before a test reads its row counts.
        "spark.ui.retainedStages": "100000",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    return build_session("tests", "local[8]", settings)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample dataset of 20,000 realistic reviews and their change feed."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"),
        make_edge_case_reviews(),
        make_edge_case_feed(),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def eager_salting(monkeypatch: pytest.MonkeyPatch) -> None:
    """Salt hot keys even in tiny tables."""
    monkeypatch.setattr(skew, "MIN_TASK_ROWS", 1)


@pytest.fixture
def setting(spark: SparkSession):
    """Yield a function that overrides a Spark session setting for the duration of a test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(overriding(spark, {name: value}))
