"""Deduplicate deliveries into events, keeping the earliest arrival for each event id."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curblake.functions.times import to_calendar_date
from curblake.operators.membership import KeyPrefilter, PrefilterResult
from curblake.sources.scratch import ScratchDir

# Ties on arrival time are broken by ascending queue offset, nulls first.
ARRIVAL_ORDER = ("ingest_timestamp", "line_id")


def deduplicate_by_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key according to ``order_by``.

    Spark applies the one-row group limit in each input task before the shuffle, so even a heavily
    duplicated key shuffles only one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def to_silver(
    deliveries: DataFrame,
    event_types: Collection[str] | None = None,
    payload_types: Collection[str] | None = None,
) -> DataFrame:
    """Keep the earliest delivery of each event and derive ``event_date`` from its event time.

    Retries are dropped across all files and ingest dates, even if their values differ.

    Two options reduce shuffle size for callers that need only part of the log: ``event_types``
    returns only events of those types, and ``payload_types`` keeps only those types' payloads. Rows
    of other types still take part in deduplication, with their values nulled before the shuffle.
    """
    order_by = [name for name in ARRIVAL_ORDER if name in deliveries.columns]
    if payload_types is not None:
        deliveries = nullify_columns_for_other_types(
            deliveries, payload_types, ["payload"]
        )
    if event_types is not None:
        value_cols = [
            name for name in deliveries.columns if name not in ("event_id", *order_by)
        ]
        deliveries = nullify_columns_for_other_types(
            deliveries, event_types, value_cols
        )
    events = deduplicate_by_key(deliveries, "event_id", order_by)
    if event_types is not None:
        events = events.filter(F.col("event_type").isNotNull())
    return _with_event_date(events)


def to_silver_prefiltered(
    deliveries: DataFrame, scratch: ScratchDir, wanted: DataFrame | None = None
) -> DataFrame:
    """Return the same rows as :func:`to_silver` without shuffling events delivered only once.

    ``deliveries`` is read three times and must return the same rows each time. The result is
    readable only while ``scratch`` exists.

    Retried events are materialized in ``scratch``. Events with an id in ``wanted`` are materialized
    in the same pass, and the result then has an ``is_copied`` column. Filtering on it reads only
    the materialized rows.
    """
    unique_events, candidates = prefilter_retries(deliveries, scratch, wanted)
    materialized = scratch.materialize(to_silver(candidates))
    if wanted is not None:
        unique_events = unique_events.withColumn("is_copied", F.lit(False))
        materialized = materialized.withColumn("is_copied", F.lit(True))
    return _with_event_date(unique_events).unionByName(materialized)


def _with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", to_calendar_date("event_timestamp"))


def nullify_columns_for_other_types(
    df: DataFrame, event_types: Collection[str], columns: Sequence[str]
) -> DataFrame:
    """Set ``columns`` to null for events whose type is not in ``event_types``."""
    is_selected_type = F.col("event_type").isin(*event_types)
    return df.withColumns(
        {name: F.when(is_selected_type, F.col(name)) for name in columns}
    )


def find_duplicate_ids(df: DataFrame) -> DataFrame:
    """Return the event ids that occur more than once, with their ``row_count``."""
    return count_rows_by_id(df).filter(F.col("row_count") > 1)


def count_rows_by_id(df: DataFrame) -> DataFrame:
    """Return the ``row_count`` for each event id."""
    return df.groupBy("event_id").agg(F.count("*").alias("row_count"))


def hash_event_ids(df: DataFrame) -> DataFrame:
    """Return the ``xxhash64`` of each row's ``event_id``, keeping the column name."""
    return df.select(F.xxhash64("event_id").alias("event_id"))


def prefilter_retries(
    deliveries: DataFrame, scratch: ScratchDir, wanted: DataFrame | None = None
) -> PrefilterResult:
    """Separate deliveries that are definitely unique and not in ``wanted`` from the rest.

    Only id hashes are shuffled. ``deliveries`` must return the same rows on every read.
    """
    hashes = find_duplicate_ids(hash_event_ids(deliveries)).select("event_id")
    if wanted is not None:
        hashes = hashes.unionByName(hash_event_ids(wanted))
    return KeyPrefilter(hashes, scratch).split(deliveries, "event_id")


def repair_event_partitions(silver: DataFrame) -> DataFrame:
    """Deduplicate a silver table and assign each event to its correct ``event_date`` partition.

    ``old_event_date``, ``moved`` and ``copies_removed`` record the repairs.
    """
    deduped = deduplicate_by_key(
        silver, "event_id", ["ingest_timestamp", "event_date", "file_name"]
    )
    correct_date = to_calendar_date("event_timestamp")
    return (
        deduped.join(find_duplicate_ids(silver), "event_id", "left")
        .withColumnRenamed("event_date", "old_event_date")
        .withColumns(
            {
                "event_date": correct_date,
                "moved": ~correct_date.eqNullSafe(F.col("old_event_date")),
                "copies_removed": F.coalesce(F.col("row_count") - 1, F.lit(0)),
            }
        )
        .drop("row_count")
    )
