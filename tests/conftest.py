import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import SAMPLE, SLICED, SMALL_SLICE_CONF, InputTables, session_options

# The tests run thousands of tiny jobs, whose runtime is dominated by code generation and task startup.
FAST_SESSION_CONF = {
    "spark.default.parallelism": 4,
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.python.sql.dataFrameDebugging.enabled": False,
    "spark.sql.codegen.cache.maxEntries": 5_000,
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.codegen.wholeStage": False,
}


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.001",
        help="the folder below TEST_DATA_DIR that holds the sample tables",
    )
    parser.addoption(
        "--thorough",
        action="store_true",
        help="also run each test on further tables and limits",
    )


def pytest_collection_modifyitems(config, items):
    if not config.getoption("thorough"):
        config.hook.pytest_deselected(
            items=[item for item in items if item.get_closest_marker("thorough")]
        )
        items[:] = [item for item in items if not item.get_closest_marker("thorough")]


@pytest.fixture(scope="session")
def spark(tmp_path_factory, pytestconfig) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a large UTC offset to catch code that depends on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config(
            map=(
                {}
                if pytestconfig.getoption("thorough", default=True)
                else FAST_SESSION_CONF
            )
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample(spark, pytestconfig) -> InputTables:
    return InputTables(
        spark, Path(os.environ["TEST_DATA_DIR"]) / pytestconfig.getoption("scale")
    )


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> InputTables:
    return InputTables.write(
        spark, tmp_path_factory.mktemp("odd"), awkward.make_all_tables()
    )


@pytest.fixture
def tight_limits(spark) -> Iterator[None]:
    """Lower the size thresholds so that small tables exercise the large-scale code paths."""
    with session_options(spark, SMALL_SLICE_CONF):
        yield


@pytest.fixture(params=["odd", SAMPLE, SLICED])
def tables(request) -> InputTables:
    if request.param.endswith("sliced"):
        request.getfixturevalue("tight_limits")
    return request.getfixturevalue(request.param.split(",")[0])
