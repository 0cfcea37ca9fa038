import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import made_up
from tests.comparing import physical_plan


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # These four settings only reduce per-query overhead for the thousands of tiny test queries.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.retainedExecutions", "10")
        # Use a time zone with daylight saving time to expose time-zone-dependent behaviour.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Callable[[str], str]:
    """Return a function that maps a scale factor such as ``sf0.01`` to its shared dataset path."""
    return lambda scale_factor: os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables with nulls, ties, duplicates and boundary values."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(params=["shared", "awkward"])
def small_dir(
    request: pytest.FixtureRequest, data_dir: Callable, awkward_dir: str
) -> str:
    """Parametrize a test over the smallest shared dataset and the edge-case dataset."""
    return data_dir("sf0.001") if request.param == "shared" else awkward_dir


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing an empty version of every table."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def table(spark: SparkSession) -> Callable[[str, list[dict]], DataFrame]:
    """Return a factory that builds a DataFrame with the schema of the named table."""
    return lambda name, rows: made_up.make_df(spark, name, rows)


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark config values, and restore them after the test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def written_plans(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every write during a test, including intermediate tables."""
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget

    def record_and_write(df):
        plans.append(physical_plan(df))
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(record_and_write))
    return plans
