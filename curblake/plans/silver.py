"""Maintain the silver table: deduplicated events partitioned by event date, including late arrivals."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curblake.functions.columns import empty_dataframe
from curblake.functions.numbers import sum_or_zero
from curblake.functions.times import is_in_dates
from curblake.operators.audits import is_in_wrong_partition
from curblake.operators.dedup import (
    ARRIVAL_ORDER,
    deduplicate_by_key,
    hash_event_ids,
    count_rows_by_id,
    repair_event_partitions,
    to_silver_prefiltered,
)
from curblake.operators.membership import KeyPrefilter, prefiltered_join
from curblake.plans.lake import SILVER_SORT_COLUMNS
from curblake.plans.views import (
    MaterializedView,
    change_journal,
    id_index,
    record_change,
    refresh_views,
)
from curblake.session import table_codec
from curblake.sources.scratch import ScratchDir, kept_on_disk, temporary_scratch
from curblake.sources.table import Day, Table, VerificationFailed

_LOCATOR_COLUMNS = ("event_id", "event_date", "trip_id", "event_type")


class SilverChange(NamedTuple):
    """The changes from merging one batch of deliveries into silver.

    ``winners`` holds the upserted rows. ``beaten`` holds the ID, date, trip, type and number of
    ``copies`` of the existing rows that were superseded by an earlier arrival.
    """

    winners: DataFrame
    beaten: DataFrame


def build_silver(silver: Table, bronze: DataFrame) -> None:
    """Rebuild silver from ``bronze``, which must return the same rows on every read."""
    with silver.writing, temporary_scratch(silver.spark) as scratch:
        change_journal(silver).add_gap()
        silver.overwrite(to_silver_prefiltered(bronze, scratch))


def merge_deliveries(
    silver: Table,
    deliveries: DataFrame,
    scratch: ScratchDir,
    views: Sequence[MaterializedView] = (),
    is_stored: bool = False,
) -> SilverChange:
    """Merge new, late and retried deliveries into silver, producing the same rows as a rebuild.

    Only partitions containing the batch's IDs are read. New events are appended as new files, and
    a partition is rewritten only when an earlier arrival supersedes an existing row. ``views`` are
    then refreshed. Rerun an interrupted merge to complete it. The returned change stays readable
    as long as ``scratch`` exists and silver is not rewritten.

    The batch is read several times, so it is first materialized in ``scratch``. Set ``is_stored``
    to skip this for a batch read directly from immutable files, such as bronze partitions.
    """
    with silver.writing:
        if silver.recover().days():
            batch = deliveries.select(
                [name for name in silver.schema.names if name != "event_date"]
            )
            if not is_stored:
                batch = scratch.materialize(batch, table_codec(silver.spark))
            change = _merge(silver, batch, scratch)
        else:
            build_silver(silver, deliveries)
            empty_df = empty_dataframe(silver.spark, silver.schema)
            change = SilverChange(
                silver.read(), _find_superseded_rows(empty_df, empty_df)
            )
        refresh_views(views, silver)
    return change


def apply_deliveries(
    silver: Table,
    deliveries: DataFrame,
    views: Sequence[MaterializedView] = (),
    is_stored: bool = False,
) -> None:
    """Run :func:`merge_deliveries` with a temporary scratch directory and discard its result."""
    with temporary_scratch(silver.spark) as scratch:
        merge_deliveries(silver, deliveries, scratch, views, is_stored)


def load_ingest_days(
    silver: Table,
    bronze: DataFrame,
    first: date | None = None,
    last: date | None = None,
    views: Sequence[MaterializedView] = (),
) -> None:
    """Merge bronze rows with ingest dates from ``first`` to ``last``, inclusive, into silver.

    The load is idempotent. ``bronze`` must return the same rows on every read.
    """
    if first:
        bronze = bronze.filter(F.col("ingest_date") >= first)
    if last:
        bronze = bronze.filter(F.col("ingest_date") <= last)
    apply_deliveries(silver, bronze, views, is_stored=True)


def repair_silver(fragments: DataFrame, root: str) -> Table:
    """Write a deduplicated, correctly partitioned copy of a silver table to ``root``.

    The copy is published only after its staged rows pass validation, and it retains the audit
    columns that describe the repairs.
    """
    repaired = repair_event_partitions(fragments)
    table = Table(
        fragments.sparkSession, root, repaired.schema, "event_date", SILVER_SORT_COLUMNS
    )
    with table.staging() as staging_table:
        staging_table.overwrite(repaired)
        validation_df = staging_table.read().agg(
            F.count_if(is_in_wrong_partition()).alias("misfiled"),
            (F.count("*") - F.count_distinct("event_id")).alias("repeated"),
            (fragments.count() - sum_or_zero(F.col("copies_removed") + 1)).alias(
                "lost"
            ),
        )
        violation_counts = validation_df.first()
        if any(violation_counts):
            raise VerificationFailed(
                f"The repaired copy has faulty rows: {violation_counts.asDict()}"
            )
        change_journal(table).add_gap()
        table.swap_in(staging_table)
    return table


def _merge(silver: Table, deliveries: DataFrame, scratch: ScratchDir) -> SilverChange:
    upserts, superseded = _plan_merge(silver, deliveries, scratch)
    days_to_rewrite = get_days_to_rewrite(silver, superseded)
    if not days_to_rewrite and upserts.isEmpty():
        return SilverChange(upserts, superseded)

    record_change(silver, upserts, superseded)
    needs_rewrite = is_in_dates("event_date", days_to_rewrite)
    silver.chosen_codec = table_codec(silver.spark)
    with silver.steady:
        if days_to_rewrite:
            retained = prefiltered_join(
                silver.read(days_to_rewrite),
                superseded,
                "event_id",
                "left_anti",
                scratch,
            )
            silver.overwrite(
                retained.unionByName(upserts.filter(needs_rewrite)), days_to_rewrite
            )
        silver.append(silver.arrange(upserts.filter(~needs_rewrite)))
    return SilverChange(upserts, superseded)


def get_days_to_rewrite(silver: Table, superseded: DataFrame) -> list[Day]:
    """Return the partition dates a merge must rewrite; other partitions are only appended to.

    A superseded row is removed in the same write that adds its replacement, even if their dates differ.
    """
    affected_dates = F.explode(F.array("event_date", "new_date")).alias("event_date")
    return silver.days_of(superseded.select(affected_dates))


def _plan_merge(
    silver: Table, deliveries: DataFrame, scratch: ScratchDir
) -> SilverChange:
    """Compute a batch's changes without applying them, shuffling only possible duplicates."""
    # The duplicate prefilter also uses these counts, so it shares one pass with the lookup.
    hash_counts = count_rows_by_id(hash_event_ids(deliveries))
    with kept_on_disk(hash_counts):
        prefilter, existing_rows = _lookup_existing_rows(silver, hash_counts, scratch)
        # An overlapping load discards nearly all of these rows, so avoid shuffling their payloads.
        possible_matches = prefilter.split(deliveries, "event_id").suspects
        upsert_ids = scratch.materialize(
            _find_ids_to_upsert(existing_rows, possible_matches)
        )
        candidates = to_silver_prefiltered(deliveries, scratch, wanted=upsert_ids)

    new_rows = prefilter.split(
        candidates.select(silver.schema.names), "event_id"
    ).cleared
    copied_rows = candidates.filter("is_copied").select(silver.schema.names)
    matched_rows = prefiltered_join(
        copied_rows, upsert_ids, "event_id", "left_semi", scratch, null_safe=True
    )
    replacements = scratch.materialize(matched_rows)
    superseded = scratch.materialize(
        _find_superseded_rows(existing_rows, replacements), table_codec(silver.spark)
    )
    return SilverChange(new_rows.unionByName(replacements), superseded)


def _lookup_existing_rows(
    silver: Table, id_hashes: DataFrame, scratch: ScratchDir
) -> tuple[KeyPrefilter, DataFrame]:
    """Return a prefilter of the hashed IDs that may exist in silver, and the rows it matches.

    Rows with a null ID cannot conflict with any other row, so they are excluded.
    """
    with id_index(silver).entries(
        id_hashes, "event_id", is_hashed=True
    ) as entries, kept_on_disk(entries):
        partition_rows = silver.read(silver.days_of(entries))
        prefilter = KeyPrefilter(entries.select("key"), scratch)
    return (
        prefilter,
        prefilter.split(
            partition_rows.filter(F.isnotnull("event_id")), "event_id"
        ).suspects,
    )


def _find_ids_to_upsert(existing_rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the IDs of candidates that are new or arrived before every existing row with that ID."""
    existing = existing_rows.select(
        "event_id", *ARRIVAL_ORDER, F.lit(False).alias("is_offer")
    )
    incoming = candidates.select(
        "event_id", *ARRIVAL_ORDER, F.lit(True).alias("is_offer")
    )
    earliest = deduplicate_by_key(
        existing.unionByName(incoming), "event_id", [*ARRIVAL_ORDER, "is_offer"]
    )
    return earliest.filter("is_offer").select("event_id")


def _find_superseded_rows(existing_rows: DataFrame, upserts: DataFrame) -> DataFrame:
    """Locate the rows that ``upserts`` replace, with their number of ``copies`` and ``new_date``."""
    new_dates = upserts.select("event_id", F.col("event_date").alias("new_date"))
    by_location = existing_rows.join(new_dates, "event_id").groupBy(
        *_LOCATOR_COLUMNS, "new_date"
    )
    return by_location.agg(F.count("*").alias("copies"))
