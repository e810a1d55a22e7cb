import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from crawlshelf import create_session
from tests.support.awkward import make_edge_case_tables
from tests.support.tables import LARGE_INPUT_CONFIG, settings, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.driver.memory": "6g",
            # Some tests read stage metrics after a job finishes, so no jobs or stages may be evicted.
            "spark.ui.retainedJobs": "1000000",
            "spark.ui.retainedStages": "1000000",
            # The sample crawl spans this time zone's DST transition, which must not affect any result.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples: Path) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture
def few_partitions(spark: SparkSession) -> Iterator[None]:
    """Use fewer shuffle partitions: each commits a state store per batch, which dominates small streams' runtime."""
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_INPUT_CONFIG):
        yield
