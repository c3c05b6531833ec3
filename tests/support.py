"""Test helpers for building small DataFrames and comparing results."""

import json
import math
import random
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curblake import schemas
from curblake.event_types import PING
from curblake.sources.inputs import INPUT_SCHEMAS
from curblake.sources.table import Table


class Stop(Exception):
    """Raised to simulate a killed job."""


def at(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def make_df(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    """Build a DataFrame from tuples or dicts, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def make_delivery(
    event_id: str,
    event_time: str | None = "2024-01-16 10:00",
    arrived: str | None = None,
    kind: str = PING,
    trip: str = "t1",
    **payload: object,
) -> dict:
    """Build a bronze row. The ingest time (`arrived`) defaults to the event time."""
    ingest_timestamp = at(arrived or event_time)
    return {
        "event_id": event_id,
        "trip_id": trip,
        "event_type": kind,
        "event_timestamp": at(event_time),
        "payload": json.dumps(payload),
        "ingest_timestamp": ingest_timestamp,
        "ingest_date": ingest_timestamp.date(),
        "source_file": "events_0.jsonl",
    }


def make_bronze_df(spark: SparkSession, *deliveries: dict) -> DataFrame:
    return make_df(spark, schemas.BRONZE, deliveries)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with nulls last."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def query_duckdb(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL against the input tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def query_duckdb_rows(data_dir: str, statement: str) -> list[tuple]:
    return _sort_rows(_to_tuples(query_duckdb(data_dir, statement)))


def assert_direct_reads_match(*tables: Table) -> None:
    """Assert that direct Parquet reads match `Table.read()`: rows in Spark, row count in DuckDB."""
    for table in tables:
        expected = table.read().toArrow()
        columns = table.schema.names
        assert_same_table(
            table.spark.read.parquet(table.root.path).select(columns).toArrow(),
            expected,
        )
        with duckdb.connect() as connection:
            count_result = connection.sql(
                f"SELECT count(*) FROM '{table.root.path}/**/*.parquet'"
            )
            assert count_result.fetchall() == [(expected.num_rows,)]


def assert_same_table(
    actual: pa.Table,
    expected: pa.Table,
    ordered: bool = False,
    as_json: Sequence[str] = (),
) -> None:
    """Assert that column names, types and rows match, comparing doubles with a small tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [(f.name, "ascending") for f in actual.schema if f.type != pa.float64()]
    if sort_keys and not ordered:
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for actual_row, expected_row in zip(actual.to_pylist(), expected.to_pylist()):
        for name, value in expected_row.items():
            assert _values_match(
                actual_row[name], value, name in as_json
            ), f"{name}: {actual_row} is not {expected_row}"


def damaged(texts: Sequence[str], count: int) -> list[str]:
    """Fuzz JSON strings by inserting, replacing or deleting up to two characters per variant."""
    rng, variants = random.Random(3), []
    for _ in range(count):
        text = rng.choice(texts)
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text) + 1)
            delete_count = rng.randrange(2)
            text = (
                text[:position]
                + rng.choice(["", *'{}[]",:. \n\\0-ab'])
                + text[position + delete_count :]
            )
        variants.append(text)
    return variants


def parse_strict_json_object(text: str) -> dict | None:
    """Parse a standards-compliant JSON object, returning None for any other input."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def check_concurrently(items: Iterable, check: Callable) -> None:
    """Run a check on several datasets concurrently, since query planning dominates small jobs."""

    def check_with_context(item: object) -> None:
        try:
            check(item)
        except Exception as error:
            error.add_note(f"while checking {item}")
            raise

    with ThreadPoolExecutor() as pool:
        list(pool.map(check_with_context, items))


def get_file_mtimes(directory: str | Path) -> dict[str, int]:
    """Map every file under a directory to its modification time in nanoseconds."""
    files = filter(Path.is_file, Path(directory).rglob("*"))
    return {str(path): path.stat().st_mtime_ns for path in files}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _to_tuples(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _values_match(actual: object, expected: object, is_json: bool) -> bool:
    if actual is None or expected is None:
        return actual is expected
    if isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return json.loads(actual) == json.loads(expected) if is_json else actual == expected
