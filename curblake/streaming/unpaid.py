"""Live alerts for completed trips that were not paid on time."""

from pyspark.sql import DataFrame

from curblake import schemas
from curblake.event_types import COMPLETED, PAID
from curblake.functions.times import to_calendar_date
from curblake.operators.alerts import unpaid_completions
from curblake.plans.lake import Lake
from curblake.plans.views import TripView, MaterializedView

_ALERTS_SCHEMA = schemas.schema(
    event_id=schemas.STRING,
    trip_id=schemas.STRING,
    completed_at=schemas.TIMESTAMP,
    event_date=schemas.DATE,
)


def unpaid_view(lake: Lake) -> MaterializedView:
    """Return a view of open alerts, recomputed for each trip whose completions or payments change.

    An alert is raised as soon as the completion is seen and retracted whenever a matching payment
    arrives, which a watermarked stream-stream join could not do.
    """

    def compute_alerts(silver: DataFrame) -> DataFrame:
        return unpaid_completions(silver).withColumn(
            "event_date", to_calendar_date("completed_at")
        )

    table = lake.table("live/unpaid_trips", _ALERTS_SCHEMA, "event_date")
    return TripView(table, compute_alerts, (COMPLETED, PAID))


def read_unpaid_alerts(lake: Lake) -> DataFrame:
    """Read the currently open alerts."""
    return unpaid_view(lake).table.read().drop("event_date")
