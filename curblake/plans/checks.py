"""Validate a stored lake's file layout, control totals and invariance to delivery faults."""

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curblake import schemas
from curblake.functions.columns import join_null_safe, check_status
from curblake.functions.numbers import round_to_cents, outsized
from curblake.operators import reconciliation
from curblake.operators.audits import is_in_wrong_partition
from curblake.operators.disturbance import inject_delivery_faults, random_sort_key
from curblake.operators.gold import daily_metrics, fact_trips, prepare_gold_inputs
from curblake.operators.storage import TEST_DATE, pruning_status, file_size_aggregates
from curblake.plans.lake import Lake
from curblake.sources.manifest import read_manifest
from curblake.sources.scratch import materialize, temporary_scratch
from curblake.sources.table import Table

# Maps each layer to the function that computes its control totals.
LAYER_TOTALS = {
    "silver": reconciliation.event_totals,
    "daily_metrics": reconciliation.daily_totals,
    "fact_trips": reconciliation.trip_totals,
}


def audit_silver(
    spark: SparkSession,
    root: str,
    test_date: date = TEST_DATE,
    time_column: str = "event_timestamp",
) -> DataFrame:
    """Run a read-only audit of the silver table at ``root`` and return a one-row report.

    The report counts rows in the wrong partition, files under 1 MiB, and files scanned when
    reading ``test_date``.
    """
    audit_schema = schemas.schema(
        **{time_column: schemas.TIMESTAMP}, event_date=schemas.DATE
    )
    table = Table(spark, root, audit_schema, "event_date")
    if not table.root.exists():
        raise FileNotFoundError(f"There is no folder {root} to audit.")
    size_aggs = file_size_aggregates(F.col("size_bytes"))
    file_stats = table.files().agg(
        *(
            size_aggs[name].alias(name)
            for name in ("total_files", "avg_size_mb", "files_under_1mb")
        ),
        size_aggs["status"].alias("size_status"),
        F.count_if(F.col("event_date") == test_date).alias("scanned_files"),
    )
    mismatch_count = (
        table.read().agg(F.count_if(is_in_wrong_partition(time_column))).scalar()
    )
    return file_stats.withColumn("mismatched_rows", mismatch_count).select(
        "mismatched_rows",
        check_status(F.col("mismatched_rows") == 0).alias("consistency_status"),
        *file_stats.columns,
        pruning_status().alias("pruning_status"),
    )


def reconcile_lake(
    lake: Lake, layers: Iterable[str] = ("silver",), manifest_path: str | None = None
) -> DataFrame:
    """Return each layer's drift from the manifest at ``manifest_path`` (default: the lake's own).

    Raises an error if the manifest is missing.
    """
    manifest = read_manifest(lake.spark, manifest_path or lake.manifest)

    def reconcile_layer(layer: str) -> DataFrame:
        totals = LAYER_TOTALS[layer](lake.layers()[layer].read())
        comparison = reconciliation.reconcile(manifest, totals, "lake")
        return comparison.select(F.lit(layer).alias("layer"), "*")

    return reduce(DataFrame.unionByName, map(reconcile_layer, layers))


def check_invariance(bronze: DataFrame) -> DataFrame:
    """Build gold with and without injected delivery faults and compare the results.

    Returns one row per event date with the faulty log's row counts before and after deduplication,
    its gold metrics, and whether that date's metrics and the full fact tables match across builds.
    """
    with temporary_scratch(bronze.sparkSession) as scratch:
        original = scratch.materialize(
            prepare_gold_inputs(bronze, "event_id", "ingest_timestamp")
        )
        faulty_log = scratch.materialize(
            inject_delivery_faults(original).sortWithinPartitions(
                random_sort_key("event_id")
            )
        )
        rebuilt = scratch.materialize(prepare_gold_inputs(faulty_log))
        return materialize(_compare_builds(original, faulty_log, rebuilt))


def _compare_builds(
    original: DataFrame, faulty_log: DataFrame, rebuilt: DataFrame
) -> DataFrame:
    def count_rows_by_date(events: DataFrame, alias: str) -> DataFrame:
        return events.groupBy("event_date").agg(F.count("*").alias(alias))

    revenue_columns = round_to_cents("total_revenue").alias("cents"), outsized(
        "total_revenue"
    ).alias("outsized")
    metrics = F.struct("total_trips", *revenue_columns)
    report = daily_metrics(original).select("event_date", metrics.alias("expected"))
    for daily_stats in (
        count_rows_by_date(faulty_log, "delivered_rows"),
        count_rows_by_date(rebuilt, "silver_rows"),
        daily_metrics(rebuilt),
    ):
        report = join_null_safe(report, daily_stats, ["event_date"], "left")
    fact_differences = reconciliation.diff_rows(
        fact_trips(original), fact_trips(rebuilt)
    )
    return report.withColumns(
        {
            "daily_equal": metrics.eqNullSafe(F.col("expected")),
            "facts_equal": fact_differences.agg(F.count("*") == 0).scalar(),
        }
    ).drop("expected")
