"""Compare each query that has reference SQL with DuckDB on sample, edge-case and empty tables."""

import importlib
import importlib.util

import pytest

from curblake.queries.catalog import all_queries
from tests.support import (
    assert_same_table,
    check_concurrently,
    query_duckdb,
    get_physical_plan,
)

ORDERED_QUERIES = {
    "gold_daily_metrics",
    "top_pickup_zones",
    "top_dropoff_zones",
    "peak_hours",
    "revenue_by_borough",
    "daily_revenue_trend",
    "lateness_histogram",
}
JSON_PAYLOAD_QUERIES = {
    "bronze_ingest",
    "trip_milestone_events",
    "missing_milestone_backfill",
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def get_sql_statements() -> dict[str, str]:
    statements = {}
    for name, query in all_queries().items():
        sql_module_name = f"{query.__module__}_sql"
        if importlib.util.find_spec(sql_module_name):
            statements[name] = getattr(
                importlib.import_module(sql_module_name), name.upper(), None
            )
    return {name: statement for name, statement in statements.items() if statement}


@pytest.mark.parametrize("name", get_sql_statements())
def test_query_matches_reference_sql(spark, data_dirs, name):
    def check(data_dir: str) -> None:
        result = all_queries()[name](spark, data_dir)
        assert not [
            op for op in UNSCALABLE_OPERATORS if op in get_physical_plan(result)
        ]
        expected = query_duckdb(data_dir, get_sql_statements()[name])
        json_columns = ["payload"] if name in JSON_PAYLOAD_QUERIES else []
        assert_same_table(
            result.toArrow(), expected, name in ORDERED_QUERIES, json_columns
        )

    check_concurrently(data_dirs, check)
