"""Shared fixtures for the Spark session and the marketplace datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from stallwatch.cluster.workspace import materialize
from stallwatch.models.segments import segment_sellers
from stallwatch.plans.queries import seller_month_scores
from stallwatch.session import build_session, local_settings
from stallwatch.sources.marketplace import Marketplace
from tests import marketplaces
from tests.stages import event_log_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a daylight saving time zone. Results must not depend on the time zone."""
    settings = local_settings(cores=8, memory_gb=6) | {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        **event_log_settings(tmp_path_factory.mktemp("events")),
    }
    session = build_session("stallwatch-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides session settings for the duration of one test."""
    original_settings: dict[str, str | None] = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the directory containing the sample dataset at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(sample_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the smallest sample dataset with edge-case rows added."""
    return marketplaces.write_with_edge_cases(
        sample_root / "sf0.001", tmp_path_factory.mktemp("small")
    )


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset small enough to compute the expected results by hand."""
    return marketplaces.write(
        marketplaces.make_worked_example_tables(), tmp_path_factory.mktemp("worked")
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset in which all seven tables are empty."""
    return marketplaces.write({}, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def market(spark: SparkSession, data_dir: str) -> Marketplace:
    """Load the marketplace tables from ``data_dir``."""
    return Marketplace.from_parquet(spark, data_dir)


@pytest.fixture(scope="session")
def model_dir(sample_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a sample dataset with enough sellers to fit models, with edge-case rows added."""
    return marketplaces.write_with_edge_cases(
        sample_root / "sf0.01", tmp_path_factory.mktemp("larger")
    )


@pytest.fixture(scope="session")
def scored(spark: SparkSession, model_dir: str) -> DataFrame:
    """Return the scored seller-month panel for ``model_dir``."""
    return materialize(seller_month_scores(spark, model_dir))


@pytest.fixture(scope="session")
def segments(scored: DataFrame) -> DataFrame:
    """Return the seller segments for ``model_dir``."""
    return segment_sellers(scored)
