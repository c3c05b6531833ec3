"""Table-backed deduplication state for streams, with no size or retention limit."""

from pyspark.sql import DataFrame

from curblake.sources.scratch import ScratchDir
from curblake.sources.table import Table


def filter_unseen_rows(
    seen_table: Table, df: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return the distinct rows of ``df`` missing from the matching partitions of ``seen_table``.

    The rows must not contain nulls. Append them to ``seen_table`` only after all derived output is
    written, so that a batch replayed after a crash reprocesses any row whose output may be missing.
    """
    distinct_df = scratch.materialize(df.select(seen_table.schema.names).distinct())
    if not seen_table.recover().days():
        return distinct_df
    return scratch.materialize(
        distinct_df.join(
            seen_table.read(seen_table.days_of(distinct_df)),
            distinct_df.columns,
            "left_anti",
        )
    )
