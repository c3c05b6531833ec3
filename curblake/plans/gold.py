"""Build, update and read the gold tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curblake import schemas
from curblake.event_types import FACT_TYPES
from curblake.functions.times import to_calendar_date
from curblake.operators.dashboard import build_dashboard_panels
from curblake.operators.gold import daily_metrics, fact_trips
from curblake.plans.lake import Lake
from curblake.plans.views import DayView, TripView, MaterializedView, sync_views


def daily_view(lake: Lake, strict: bool = False) -> MaterializedView:
    """Return the materialized view of daily trip counts and revenue."""
    return DayView(lake.daily_metrics, partial(daily_metrics, strict=strict))


def fact_view(lake: Lake, strict: bool = False) -> MaterializedView:
    """Return the trip fact view, partitioned by start date with request date as the fallback."""

    def build_facts_with_date(silver: DataFrame) -> DataFrame:
        trip_date = to_calendar_date(F.coalesce("start_time", "request_time"))
        return fact_trips(silver, strict).withColumn("trip_date", trip_date)

    return TripView(lake.fact_trips, build_facts_with_date, FACT_TYPES)


def gold_views(lake: Lake, strict: bool = False) -> list[MaterializedView]:
    """Return the materialized views for both gold tables."""
    return [daily_view(lake, strict), fact_view(lake, strict)]


def build_gold(lake: Lake, strict: bool = False) -> None:
    """Rebuild both gold tables from silver. If either build fails, neither table changes."""
    sync_views(gold_views(lake, strict), lake.silver)


def read_facts(lake: Lake) -> DataFrame:
    """Read the current trip fact table without its partition column."""
    return lake.fact_trips.read().select(schemas.FACT_TRIPS.names)


def read_gold(lake: Lake) -> tuple[DataFrame, DataFrame]:
    """Read daily metrics and trip facts, raising unless both reflect the same state of silver."""
    views = gold_views(lake)
    states_before = [view.state() for view in views]
    tables = lake.daily_metrics.read(), read_facts(lake)
    if not all(states_before):
        raise FileNotFoundError(f"{lake.root} has no gold tables.")
    if not states_before[0]["complete"] or any(
        states_before[0] != s
        for s in (*states_before, *map(MaterializedView.state, views))
    ):
        raise RuntimeError(
            f"Gold in {lake.root} is being updated, or an update must be run again."
        )
    return tables


def read_dashboard(lake: Lake, zones: DataFrame) -> DataFrame:
    """Compute all dashboard metrics from a consistent snapshot of the gold tables."""
    return build_dashboard_panels(*read_gold(lake), zones)
