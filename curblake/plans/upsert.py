"""Upsert and delete table rows by key."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from curblake.functions.columns import join_null_safe
from curblake.sources.table import Day, Table


def upsert(
    table: Table,
    keys: DataFrame,
    updates: DataFrame,
    search_days: Collection[Day] | None = None,
) -> None:
    """Replace the existing rows that match ``keys`` with ``updates``.

    Keys with no replacement row are deleted, and the operation is idempotent. In a date-partitioned
    table, only partitions that contain a key or receive an update are rewritten, which requires
    reading the inputs twice. ``search_days`` limits the key lookup to those partitions; by default
    all partitions are searched.
    """

    def join_with_keys(days: Collection[Day] | None, how: str) -> DataFrame:
        return join_null_safe(table.read(days), keys, keys.columns, how)

    updates = updates.select(table.schema.names)
    with table.writing:
        if not table.recover().days():
            table.overwrite(join_with_keys(None, "left_anti").unionByName(updates))
        elif affected_days := table.days_of(
            join_with_keys(search_days, "left_semi").unionByName(updates)
        ):
            table.overwrite(
                join_with_keys(affected_days, "left_anti").unionByName(updates),
                affected_days,
            )
