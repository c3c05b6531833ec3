"""Roll back a bad load from a lake."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import functions as F

from curblake.functions.columns import empty_dataframe
from curblake.functions.times import calendar_day
from curblake.operators.dedup import to_silver
from curblake.plans.gold import gold_views
from curblake.plans.lake import Lake
from curblake.plans.views import MaterializedView, record_change, refresh_views
from curblake.sources.scratch import temporary_scratch


def rollback_ingest_day(
    lake: Lake, day: date, views: Sequence[MaterializedView] = ()
) -> None:
    """Delete all deliveries ingested on ``day``, leaving the tables as if they had never arrived.

    If an event's first delivery is deleted, its earliest remaining retry replaces it, even if the
    date or amount differs. Events with no retry are removed. Finding replacements takes one scan
    each of silver and bronze, but only the affected days and trips are rewritten, including in
    gold and ``views``. Every step is idempotent, so an interrupted run can be restarted.
    """
    bronze = lake.bronze.recover().existing()
    silver = lake.silver.recover()
    if day in bronze.days():
        bronze.overwrite(empty_dataframe(lake.spark, bronze.schema), [day])

    is_rolled_back = F.col("ingest_date").eqNullSafe(calendar_day(day))
    with silver.writing, temporary_scratch(lake.spark) as scratch:
        to_delete = scratch.materialize(
            silver.read().filter(is_rolled_back).drop("payload")
        )
        if not to_delete.isEmpty():
            retries = bronze.read().join(to_delete, "event_id", "left_semi")
            replacements = scratch.materialize(to_silver(retries))
            record_change(silver, replacements, to_delete)
            days = {*silver.days_of(to_delete), *silver.days_of(replacements)}
            silver.overwrite(
                silver.read(days).filter(~is_rolled_back).unionByName(replacements),
                days,
            )
        refresh_views([*gold_views(lake), *views], silver)
