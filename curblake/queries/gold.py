"""Queries that build and update the gold tables, individually or as part of the full pipeline."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curblake import schemas
from curblake.event_types import FACT_TYPES, PAID
from curblake.functions.numbers import money_sum_or_zero, sum_or_zero
from curblake.functions.times import to_calendar_date
from curblake.operators.gold import trip_star
from curblake.plans import gold
from curblake.plans.bronze import load_bronze
from curblake.plans.builds import build_from_trips, catch_up
from curblake.plans.lake import Lake
from curblake.plans.rollback import rollback_ingest_day
from curblake.plans.silver import apply_deliveries, build_silver
from curblake.plans.views import build_views, sync_views
from curblake.queries.common import (
    bronze,
    events,
    load_trip_facts,
    lake_with_silver,
    load_source_year_trips,
    waiting,
    zones,
)
from curblake.session import run_concurrently
from curblake.sources.inputs import read_input
from curblake.sources.scratch import materialize

WITHDRAWN_DAY = date(2024, 1, 9)


def gold_daily_metrics(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Build the gold table of completed trips and revenue per event date."""
    lake = Lake.in_scratch(spark)
    build_views(
        [gold.daily_view(lake, strict)], events(spark, data_dir, payload_types=[PAID])
    )
    return lake.daily_metrics.read()


def gold_fact_trips(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Flatten the event log into the gold fact table, one row per trip."""
    lake = Lake.in_scratch(spark)
    build_views([gold.fact_view(lake, strict)], events(spark, data_dir, FACT_TYPES))
    return gold.read_facts(lake)


def trip_star_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trip facts enriched with pickup and dropoff zone and borough names."""
    table = Lake.in_scratch(spark).trip_star
    table.overwrite(trip_star(load_trip_facts(spark, data_dir), zones(spark, data_dir)))
    return table.read()


def gold_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily table with queued deliveries and return the metrics before and after."""
    lake = lake_with_silver(spark, data_dir)
    views = [gold.daily_view(lake)]
    sync_views(views, lake.silver)
    snapshot = materialize(lake.daily_metrics.read())
    before = snapshot.toDF("event_date", "trips_before", "revenue_before")
    apply_deliveries(lake.silver, waiting(spark, data_dir), views)

    combined = before.unionByName(lake.daily_metrics.read(), allowMissingColumns=True)
    return combined.groupBy("event_date").agg(
        *(F.max(name).alias(name) for name in combined.columns[1:])
    )


def gold_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert trip facts from queued deliveries and label each trip inserted, updated or unchanged."""
    lake = lake_with_silver(spark, data_dir)
    views = [gold.fact_view(lake)]
    sync_views(views, lake.silver)
    fact_values = F.struct(*schemas.FACT_TRIPS.names[1:])
    before = materialize(
        gold.read_facts(lake).select("trip_id", fact_values.alias("stored"))
    )
    apply_deliveries(lake.silver, waiting(spark, data_dir), views)

    outcome = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("stored") == fact_values, "unchanged")
        .otherwise("updated")
    )
    after = gold.read_facts(lake).join(before, "trip_id", "left")
    return after.withColumn("outcome", outcome).drop("stored")


def lakehouse_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all lake layers from the trip records and return the gold daily table."""
    lake = Lake.in_scratch(spark)
    build_from_trips(lake, load_source_year_trips(spark, data_dir))
    return lake.daily_metrics.read()


def lakehouse_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the queue backlog into bronze, rebuild silver and gold, and return a run report."""
    lake = Lake.in_scratch(spark)
    load_bronze(lake, bronze(spark, data_dir))
    lines = read_input(spark, data_dir, "queue_lines")
    return catch_up(lake, lines, load_source_year_trips(spark, data_dir))


def lakehouse_load_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back a bad ingest date and compare each layer's daily totals before and after."""
    lake = Lake.in_scratch(spark)
    deliveries = bronze(spark, data_dir)
    run_concurrently(
        spark,
        lambda: load_bronze(lake, deliveries),
        lambda: build_silver(lake.silver, deliveries),
    )
    gold.build_gold(lake)
    before = materialize(
        _summarize_layers_by_day(lake, "rows_before").drop("trips", "revenue")
    )
    rollback_ingest_day(Lake(spark, lake.root), WITHDRAWN_DAY)

    is_gold = F.col("layer").startswith("gold")
    return (
        before.unionByName(
            _summarize_layers_by_day(lake, "rows_after"), allowMissingColumns=True
        )
        .groupBy("layer", "layer_date")
        .agg(
            sum_or_zero("rows_before").alias("rows_before"),
            sum_or_zero("rows_after").alias("rows_after"),
            F.when(is_gold, sum_or_zero("trips")).alias("trips_after"),
            F.when(is_gold, sum_or_zero("revenue")).alias("revenue_after"),
        )
    )


def _summarize_layers_by_day(lake: Lake, rows: str) -> DataFrame:
    """Return row counts (aliased as ``rows``) by layer and date, plus trips and revenue for gold."""
    daily_aggs = F.sum("total_trips").alias("trips"), F.sum("total_revenue").alias(
        "revenue"
    )
    fact_aggs = F.count("*").alias("trips"), money_sum_or_zero("total_amount").alias(
        "revenue"
    )
    layers = {
        "bronze": (lake.bronze, "ingest_date", ()),
        "silver": (lake.silver, "event_date", ()),
        "gold_daily": (lake.daily_metrics, "event_date", daily_aggs),
        "gold_fact": (lake.fact_trips, "start_time", fact_aggs),
    }
    summaries = (
        table.read()
        .groupBy(
            F.lit(layer).alias("layer"),
            to_calendar_date(time_column).alias("layer_date"),
        )
        .agg(F.count("*").alias(rows), *extra_aggs)
        for layer, (table, time_column, extra_aggs) in layers.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), summaries)
