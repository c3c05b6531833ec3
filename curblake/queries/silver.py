"""Queries that build, update and read the silver table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curblake import schemas
from curblake.functions.numbers import sum_or_zero
from curblake.functions.times import is_in_dates
from curblake.operators.membership import prefiltered_join
from curblake.operators.payloads import parse_payloads
from curblake.operators.storage import TEST_DATE
from curblake.plans.compaction import compact
from curblake.plans.lake import Lake
from curblake.plans.silver import (
    load_ingest_days,
    merge_deliveries,
    repair_silver,
    get_days_to_rewrite,
)
from curblake.queries.common import bronze, events, lake_with_silver, waiting
from curblake.sources.inputs import read_input
from curblake.sources.scratch import get_app_scratch_dir, materialize, scratch_path

# The initial load and the backfill overlap by fifteen ingest dates.
FIRST_LOAD_FROM = date(2024, 2, 1)
BACKFILL_UNTIL = date(2024, 2, 15)

_EVENT = ["event_id", "trip_id", "event_type", "event_timestamp"]


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bronze events into silver, partitioned by event date, and read them back."""
    return lake_with_silver(spark, data_dir).silver.read().drop("line_id")


def single_day_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one date partition of the silver table without scanning the others."""
    day_events = lake_with_silver(spark, data_dir).silver.read([TEST_DATE])
    return day_events.select(*schemas.EVENTS.names, "ingest_timestamp", "event_date")


def typed_event_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each event's JSON payload into typed columns."""
    return parse_payloads(events(spark, data_dir))


def silver_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending queue events into silver and return every event with its merge outcome."""
    silver = lake_with_silver(spark, data_dir).silver
    scratch = get_app_scratch_dir(spark)
    files_before = _file_names(silver.read())
    changes = merge_deliveries(silver, waiting(spark, data_dir), scratch)
    silver_rows = silver.read(file_name=F.col("_metadata.file_name"))
    in_rewritten_partition = is_in_dates(
        "event_date", get_days_to_rewrite(silver, changes.beaten)
    )

    # Only rewritten partitions mix new and old rows in a file. Elsewhere, a new file means inserts.
    in_new_file = F.col("file_name").isin(
        sorted(_file_names(silver_rows) - files_before)
    )
    append_only_rows = silver_rows.filter(~in_rewritten_partition).withColumn(
        "inserted", F.when(in_new_file, "inserted")
    )

    upserts = changes.winners.filter(in_rewritten_partition)
    inserted = upserts.select("event_id", F.lit("inserted").alias("inserted"))
    replaced = changes.beaten.select("event_id", F.lit("replaced").alias("replaced"))
    outcome_labels = scratch.materialize(inserted.join(replaced, "event_id", "left"))
    rewritten_rows = prefiltered_join(
        silver_rows.filter(in_rewritten_partition),
        outcome_labels,
        "event_id",
        "left",
        scratch,
    )

    merged = rewritten_rows.unionByName(append_only_rows, allowMissingColumns=True)
    outcome = F.coalesce("replaced", "inserted", F.lit("unchanged")).alias("outcome")
    return merged.select(*_EVENT, "ingest_timestamp", "event_date", outcome)


def _file_names(rows: DataFrame) -> set[str]:
    return {path.rpartition("/")[2] for path in rows.inputFiles()}


def silver_backfill_after_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill older ingest dates into compacted silver and count daily rows before and after."""
    silver = Lake.in_scratch(spark).silver
    deliveries = bronze(spark, data_dir)
    load_ingest_days(silver, deliveries, first=FIRST_LOAD_FROM)
    compact(silver)
    counts_before = materialize(
        silver.read().groupBy("event_date").agg(F.count("*").alias("rows_before"))
    )
    load_ingest_days(silver, deliveries, last=BACKFILL_UNTIL)
    late_count = F.count_if(F.col("ingest_date") > F.col("event_date")).alias(
        "late_rows"
    )
    counts_after = (
        silver.read()
        .groupBy("event_date")
        .agg(F.count("*").alias("rows_after"), late_count)
    )

    counts = counts_before.unionByName(counts_after, allowMissingColumns=True)
    return counts.groupBy("event_date").agg(
        *(sum_or_zero(c).alias(c) for c in counts.columns[1:])
    )


def silver_partition_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a silver table by moving rows to the correct partitions and deduplicating events."""
    fragments = read_input(spark, data_dir, "silver_fragments")
    repaired = repair_silver(fragments, scratch_path(spark, "silver")).read()
    return repaired.select(
        *_EVENT, "event_date", "old_event_date", "moved", "copies_removed"
    )
