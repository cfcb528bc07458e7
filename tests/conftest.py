import os
import sys
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from smogline.session import build_session
from tests.support.odd_dataset import generate_edge_case_tables
from tests.support.tables import Tables, write_tables

pytest.register_assert_rewrite("tests.support.compare")

# Tuned for thousands of tiny jobs: C1 JIT only, and vfork to launch Hadoop's many chmod processes cheaply.
JAVA_OPTIONS = [
    "-XX:+UseParallelGC",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:TieredStopAtLevel=1",
]
if sys.platform == "linux":
    JAVA_OPTIONS.append("-Djdk.lang.Process.launchMechanism=vfork")


def data_folder() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the datasets sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--dataset",
        action="append",
        help="a folder in TEST_DATA_DIR on which to check the plans, or 'built' for the odd rows that the tests build",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "tables" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("dataset", None) or [
            "built",
            "sf0.01",
        ]
        metafunc.parametrize("tables", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(JAVA_OPTIONS),
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.ui.showConsoleProgress": "false",
        # Without Hadoop's native library, the default manager spawns a process for every rename.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        # Use a time zone with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory) -> Tables:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def sample() -> Tables:
    return Tables(data_folder() / "sf0.01")


@pytest.fixture(scope="session")
def tables(request: pytest.FixtureRequest) -> Tables:
    if request.param == "built":
        return request.getfixturevalue("odd")
    return Tables(data_folder() / request.param)
