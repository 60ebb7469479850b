from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import write_edge_case_data, write_empty_data
from wirelake.lake import Lake
from wirelake.session import local_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        # Catch time zone dependence: this zone is far from UTC, with DST and a 45-minute offset.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        # Catch dependence on the JVM's default charset.
        "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII",
        # Allow one retry per task, since a cluster would retry failed tasks.
        "spark.master": "local[8, 2]",
        "spark.driver.memory": "4g",
    }
    return local_session(8, settings)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_data(tmp_path_factory.mktemp("empty"))
