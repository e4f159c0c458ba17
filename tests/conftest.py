"""Shared Spark session and input data fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_inputs import generate_edge_case_inputs
from tests.support import LARGE_SCALE_SETTINGS, write_inputs

# A time zone with DST exposes timestamp conversions that use the JVM default zone. Limiting the
# JIT to the C1 compiler suits the many short jobs in a test run.
JVM_OPTIONS = "-Duser.timezone=America/New_York -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session with default settings and its own shared scratch directory."""
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(scratch_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(scratch_dir / "catalog"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            f"{JVM_OPTIONS} -Dderby.stream.error.file={scratch_dir}/derby.log",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_scale_spark(spark: SparkSession) -> SparkSession:
    """Return a session that treats all inputs as large, with another time zone and ANSI off."""
    session = spark.newSession()
    for name, value in LARGE_SCALE_SETTINGS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(params=["spark", "large_scale_spark"])
def either_spark(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test over the default and large-scale sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing generated inputs at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root: Path) -> str:
    """Return the path to a generated dataset with 5,000 reviews."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small inputs with many nulls, duplicates, hot keys and malformed values."""
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_inputs()
    )


@pytest.fixture
def target(tmp_path: Path) -> str:
    """Return a temporary path for a new warehouse."""
    return str(tmp_path / "warehouse")
