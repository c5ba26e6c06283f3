import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from countersign.jobs import JOBS
from countersign.session import build_session
from tests.awkward import write_edge_case_dataset
from tests.comparing import to_multiset
from tests.estates import DatasetBuilder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    # Test queries are too short to benefit from the optimising JIT compiler.
    jvm_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    session = build_session(
        "countersign-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} {jvm_options}",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override session settings for the duration of one test."""
    original_conf = {}

    def override_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_estate() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_estate() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_estate(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def estate(tmp_path) -> DatasetBuilder:
    """Return an empty dataset for the test to populate."""
    return DatasetBuilder(tmp_path / "estate")


@pytest.fixture
def work_dir(tmp_path) -> str:
    return str(tmp_path / "work")


@pytest.fixture
def result(spark: SparkSession, estate: DatasetBuilder) -> Callable[..., set[tuple]]:
    """Return a function that runs a job on the test dataset and collects its rows without ``task_name``."""
    return lambda job, **options: set(
        to_multiset(JOBS[job](spark, estate.folder, **options).drop("task_name"))
    )
