"""Data quality queries for source reconciliation and internal consistency checks."""

from pyspark.sql import DataFrame, SparkSession

from curblake.event_types import COMPLETED, PAID
from curblake.operators import audits, reconciliation
from curblake.operators.gold import fact_trips, prepare_gold_inputs
from curblake.operators.payloads import GOLD_FIELDS, validate_payloads
from curblake.plans.checks import check_invariance
from curblake.queries.common import (
    bronze,
    events,
    load_trip_facts,
    load_source_year_trips,
    zones,
)
from curblake.sources.manifest import read_manifest, write_manifest
from curblake.sources.scratch import materialize, scratch_path


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the lake's deduplicated trip count and revenue against the stored manifest."""
    manifest_path = scratch_path(spark, "manifest")
    write_manifest(
        reconciliation.trip_totals(load_source_year_trips(spark, data_dir)),
        manifest_path,
    )
    lake_totals = reconciliation.event_totals(_load_settlement_events(spark, data_dir))
    return reconciliation.reconcile(read_manifest(spark, manifest_path), lake_totals)


def daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the lake's daily trip counts and revenue against the source."""
    trips = load_source_year_trips(spark, data_dir)
    return reconciliation.reconcile_days(
        trips, _load_settlement_events(spark, data_dir)
    )


def trip_level_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips with no source record, a missing or duplicate completion, or a wrong amount."""
    trips = load_source_year_trips(spark, data_dir)
    return reconciliation.reconcile_trips(
        trips, _load_settlement_events(spark, data_dir)
    )


def cross_layer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts, trip counts and revenue across bronze, silver and both gold tables."""
    deliveries = bronze(spark, data_dir)
    silver = materialize(prepare_gold_inputs(deliveries))
    return reconciliation.compute_layer_totals(deliveries, silver, fact_trips(silver))


def gold_invariance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that late, duplicate and out-of-order events leave the gold tables unchanged."""
    return check_invariance(bronze(spark, data_dir))


def payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and invalid values for each payload field required by the gold layer."""
    return validate_payloads(events(spark, data_dir, GOLD_FIELDS.values()))


def trip_lifecycle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each trip has all five milestone events, exactly once and in order."""
    return audits.audit_lifecycles(events(spark, data_dir))


def unmatched_zone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips and revenue excluded from zone reports by a null or unknown location ID."""
    return audits.audit_unmatched_locations(
        load_trip_facts(spark, data_dir), zones(spark, data_dir)
    )


def _load_settlement_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events(spark, data_dir, (COMPLETED, PAID))
