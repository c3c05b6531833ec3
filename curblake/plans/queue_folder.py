"""Incrementally ingest JSON Lines files from a directory, landing each line exactly once.

New files are numbered and recorded in a journal before they are read. A line's id is derived from
its file number and line offset, and its arrival time is the file's modification time. Retrying an
interrupted batch therefore produces the same ids and ingest dates, and appends only missing lines.

A file must be complete before it gets its ``.jsonl`` extension, because it is read only once.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curblake import schemas
from curblake.plans.bronze import LandingResult, land_lines
from curblake.plans.lake import Lake
from curblake.sources.files import literal_path
from curblake.sources.inputs import FILES_PER_BATCH
from curblake.sources.journal import Journal
from curblake.sources.queue import QUEUE_FILES, list_queue_files
from curblake.sources.scratch import ScratchDir, temporary_scratch

LandingFunction = Callable[[Lake, DataFrame], LandingResult]

_LINES_PER_FILE = 2**32
_NUMBERED_FILES_SCHEMA = schemas.schema(QUEUE_FILES, file_number=schemas.LONG)


def land_folder(
    lake: Lake, folder: str, land: LandingFunction = land_lines
) -> LandingResult:
    """Ingest unprocessed ``.jsonl`` files from ``folder`` and its subdirectories.

    Valid lines go to bronze and the rest are quarantined. Pass ``builds.advance`` as ``land`` to
    update silver and gold as well.
    """
    return land_files(lake, list_queue_files(lake.spark, folder), land)


def land_files(
    lake: Lake,
    files: DataFrame,
    land: LandingFunction = land_lines,
    files_per_wave: int = FILES_PER_BATCH,
) -> LandingResult:
    """Ingest unprocessed files from a queue file listing. See :func:`land_folder`."""
    workspace = lake.bronze.workspace
    journal = Journal(workspace, "queue_files", _NUMBERED_FILES_SCHEMA)
    _register_new_files(journal, files, files_per_wave)
    last_committed_id = (
        workspace.read_note("landed").get("wave", 0) if lake.bronze.root.exists() else 0
    )
    valid = rejected = 0
    for batch_id in range(last_committed_id + 1, journal.last() + 1):
        # An interrupted run may leave an empty journal entry; its files appear in a later entry.
        if not journal.lists([batch_id]):
            continue
        with temporary_scratch(lake.spark) as scratch:
            landing = land(
                lake, _read_numbered_lines(journal.read([batch_id]), scratch)
            )
        workspace.write_note("landed", wave=batch_id)
        valid = valid + landing.valid_lines
        rejected = rejected + landing.rejected_lines
    return LandingResult(valid, rejected)


def _register_new_files(
    journal: Journal, files: DataFrame, files_per_wave: int
) -> None:
    """Number unregistered files, oldest first, and add them to the journal in batches."""
    with temporary_scratch(files.sparkSession) as scratch:
        known_files = journal.read()
        file_index = F.row_number().over(Window.orderBy("received_at", "uri")) - 1
        new_files = scratch.materialize(
            files.join(known_files, "uri", "left_anti").withColumn("place", file_index)
        )
        if file_count := new_files.count():
            next_number = (
                known_files.agg(F.coalesce(F.max("file_number"), F.lit(0))).first()[0]
                + 1
            )
            numbered = new_files.withColumn(
                "file_number", F.col("place").cast("long") + next_number
            )
            for start in range(0, file_count, files_per_wave):
                in_batch = F.col("place").between(start, start + files_per_wave - 1)
                journal.add(numbered.filter(in_batch))


def _read_numbered_lines(files: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Read a batch of files as queue rows, with line ids that do not depend on input splits.

    Rows are numbered as each file block is read. Per-block counts convert those numbers to line
    offsets within the file, so the lines themselves are neither shuffled nor sorted.
    """
    paths = [literal_path(row.path) for row in files.select("path").collect()]
    raw_lines = files.sparkSession.read.text(paths).select(
        F.col("value").alias("raw_line"),
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("number"),
    )
    lines = scratch.materialize(raw_lines)
    line_count = F.col("count")
    preceding_lines = (
        F.sum(line_count).over(Window.partitionBy("uri").orderBy("block")) - line_count
    )
    block_offsets = (
        lines.groupBy("uri", "block")
        .agg(F.min("number").alias("first"), F.count("*").alias("count"))
        .join(files, "uri")
        .withColumn(
            "shift",
            F.col("file_number") * _LINES_PER_FILE + preceding_lines - F.col("first"),
        )
    )
    lines_with_offsets = lines.join(
        scratch.materialize(block_offsets), ["uri", "block"]
    )
    line_id = (F.col("number") + F.col("shift")).alias("line_id")
    return lines_with_offsets.select(line_id, "source_file", "received_at", "raw_line")
