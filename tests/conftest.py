import os
from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession

from curblake.plans.lake import Lake
from curblake.session import local_session
from curblake.sources.table import Table
from tests.awkward import generate_edge_case_tables, write_tables
from tests.support import Stop


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with DST. Results must not depend on the time zone."""
    config = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
    }
    session = local_session(4, config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def data_dirs(sample_dir, awkward_dir, empty_dir) -> list[str]:
    return [sample_dir, awkward_dir, empty_dir]


@pytest.fixture
def without_broadcasts(spark) -> SparkSession:
    """Create a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def stop_before_publishing(monkeypatch) -> Callable[[str], None]:
    """Return a function that injects a one-time failure before the next write to the named table.

    A swap fails at the worst point: after deleting the old rows and before writing the new ones.
    """
    tables_to_fail = []
    original_append = Table.append
    original_copy_over = Table._copy_over

    def should_fail(table: Table) -> bool:
        return bool(tables_to_fail) and table.root.path.endswith(tables_to_fail[0])

    def append_or_fail(table: Table, df) -> None:
        if should_fail(table):
            raise Stop(tables_to_fail.pop(0))
        original_append(table, df)

    def copy_or_fail(source: Table, target: Table, days) -> None:
        if should_fail(target):
            original_copy_over(source.at(f"{source.root.path}-nothing"), target, days)
            raise Stop(tables_to_fail.pop(0))
        original_copy_over(source, target, days)

    monkeypatch.setattr(Table, "append", append_or_fail)
    monkeypatch.setattr(Table, "_copy_over", copy_or_fail)
    return tables_to_fail.append
