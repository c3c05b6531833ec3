"""Provisional daily trip and revenue metrics, computed from timely deliveries only.

Gold restates a day whenever a late event arrives. These metrics exclude deliveries past the
lateness limit, so a day is final about two days after it ends and can then be sent downstream.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from curblake import schemas
from curblake.event_types import PAID
from curblake.operators.dedup import nullify_columns_for_other_types
from curblake.operators.gold import daily_metrics
from curblake.plans.lake import SILVER_SORT_COLUMNS, Lake
from curblake.plans.silver import apply_deliveries
from curblake.plans.views import DayView
from curblake.sources.table import Table
from curblake.streaming.runner import batch_writer, start
from curblake.streaming.timely import LATENESS_LIMIT_HOURS, is_timely


def track_provisional_metrics(
    lake: Lake,
    deliveries: DataFrame,
    limit_hours: int = LATENESS_LIMIT_HOURS,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate the earliest timely delivery of each event ID, regardless of input order."""
    events_table = lake.table(
        "live/timely_events", schemas.SILVER, "event_date", SILVER_SORT_COLUMNS
    )
    timely_df = nullify_columns_for_other_types(
        deliveries.filter(is_timely(limit_hours)), [PAID], ["payload"]
    )

    def merge_batch(batch_df: DataFrame) -> None:
        apply_deliveries(
            events_table,
            batch_df,
            [DayView(_provisional_metrics_table(lake), daily_metrics)],
        )

    return start(
        batch_writer(timely_df, merge_batch, lake),
        lake.checkpoint("provisional_metrics"),
        every,
    )


def read_provisional_metrics(lake: Lake) -> DataFrame:
    """Read the latest published provisional daily metrics."""
    return _provisional_metrics_table(lake).read()


def _provisional_metrics_table(lake: Lake) -> Table:
    return lake.table(
        "live/provisional_metrics", schemas.DAILY_METRICS, order=["event_date"]
    )
