"""End-to-end pipelines that run every stage of a lake.

Every stage is idempotent: it either overwrites its table or adds only the missing rows. An
interrupted run can therefore be restarted without creating duplicates.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curblake.operators.expansion import build_event_log
from curblake.operators.reconciliation import trip_totals
from curblake.operators.trips import DROPOFF, PICKUP
from curblake.plans.bronze import LandingResult, land_with_delivery_faults, land_lines
from curblake.plans.checks import reconcile_lake
from curblake.plans.compaction import compact
from curblake.plans.gold import build_gold, gold_views
from curblake.plans.lake import Lake
from curblake.plans.silver import apply_deliveries, build_silver
from curblake.plans.views import MaterializedView
from curblake.session import run_concurrently
from curblake.sources.manifest import write_manifest
from curblake.sources.queue import export_queue, read_exported_queue

log = logging.getLogger(__name__)


def build_from_trips(lake: Lake, trips: DataFrame) -> DataFrame:
    """Build the entire lake from trip records and return the reconciliation report.

    Trips are expanded into an event queue, which lands in bronze with late, duplicate and
    out-of-order deliveries. The reconciliation verifies that silver handled these faults. The queue
    is gzipped because, as plain text, it is several times the size of all tables combined.
    """
    enqueue_trips(lake, trips, gzipped=True)
    land_with_delivery_faults(lake, read_exported_queue(lake.spark, lake.queue))
    return rebuild_silver_and_gold(lake)


def enqueue_trips(lake: Lake, trips: DataFrame, gzipped: bool = False) -> None:
    """Overwrite the manifest and queue using trips that have both pickup and dropoff times."""
    trips = trips.dropna(subset=[PICKUP, DROPOFF])
    run_concurrently(
        lake.spark,
        lambda: write_manifest(trip_totals(trips), lake.manifest),
        lambda: export_queue(
            build_event_log(trips), lake.queue, trip_ids=trips, gzipped=gzipped
        ),
    )


def catch_up(lake: Lake, lines: DataFrame, trips: DataFrame) -> DataFrame:
    """Append the queue backlog to bronze, rebuild silver and gold, and return a one-row summary."""
    landing, _ = run_concurrently(
        lake.spark,
        lambda: land_lines(lake, lines),
        lambda: write_manifest(trip_totals(trips), lake.manifest),
    )
    report = rebuild_silver_and_gold(lake)
    tables = {
        "bronze_rows": lake.bronze,
        "silver_rows": lake.silver,
        "fact_rows": lake.fact_trips,
    }
    return report.select(
        F.lit(landing.valid_lines).cast("long").alias("landed_lines"),
        F.lit(landing.rejected_lines).cast("long").alias("rejected_lines"),
        *(
            table.read().agg(F.count("*")).scalar().alias(name)
            for name, table in tables.items()
        ),
        F.col("lake_trips").alias("total_trips"),
        F.col("lake_revenue").alias("total_revenue"),
        "trip_drift",
        "revenue_drift",
        "status",
    )


def advance(
    lake: Lake, lines: DataFrame, views: Sequence[MaterializedView] = ()
) -> LandingResult:
    """Apply a batch of queue lines to all layers, updating only the affected days and trips.

    The result matches a full rebuild. ``views`` are refreshed in addition to the gold tables.
    """
    merge = partial(apply_deliveries, lake.silver, views=[*gold_views(lake), *views])
    return land_lines(lake, lines, then=merge)


def rebuild_silver_and_gold(lake: Lake) -> DataFrame:
    """Rebuild silver and gold from bronze, then store, log and return the reconciliation report."""
    build_silver(lake.silver, lake.bronze.recover().read())
    compact(lake.silver)
    build_gold(lake)

    report = reconcile_lake(lake)
    report_table = lake.table("reconciliation", report.schema)
    report_table.overwrite(report)
    result = report_table.read().first()
    level = logging.INFO if result.status == "PASS" else logging.WARNING
    log.log(level, "Reconciliation of %s: %s", lake.root, result.asDict())
    return report_table.read()
