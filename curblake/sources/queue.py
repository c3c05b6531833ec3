"""Read and write the queue: JSON Lines files with one event per line."""

import math

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from curblake import schemas
from curblake.functions.documents import is_object
from curblake.functions.numbers import sum_or_zero
from curblake.functions.times import ISO_FORMAT, add_microseconds, timestamp_ntz_literal
from curblake.sources.files import Folder, literal_path
from curblake.sources.inputs import MAX_FILE_AGE, FILES_PER_BATCH
from curblake.sources.scratch import temporary_scratch

TRIPS_PER_FILE = 50_000

# Target fill factor, which leaves headroom because hash partitioning fills files unevenly.
_PLANNED_FILL = 0.9

# A trip above both this fraction of all events and this event count gets a dedicated write task.
_HOT_SHARE = 0.001
HOT_TRIP_EVENTS = 10_000

QUEUE_FILES = schemas.schema(
    path=schemas.STRING,
    uri=schemas.STRING,
    source_file=schemas.STRING,
    received_at=schemas.TIMESTAMP,
)

_ANY_DEPTH = {"recursiveFileLookup": True, "pathGlobFilter": "*.jsonl"}
_GZIPPED_TOO = {**_ANY_DEPTH, "pathGlobFilter": "*.{jsonl,jsonl.gz}"}
_LISTED = "path string, modificationTime timestamp, length bigint, content binary"
_ENVELOPES = schemas.schema(
    event_id=schemas.STRING,
    trip_id=schemas.STRING,
    event_type=schemas.STRING,
    timestamp=schemas.STRING,
    payload=schemas.STRING,
)


def list_queue_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list ``.jsonl`` files with their modification times in UTC."""
    return _load_file_metadata(spark.read, spark, root)


def stream_queue_files(
    spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Like :func:`list_queue_files`, but stream the listing as new files arrive."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    return _load_file_metadata(reader, spark, root)


def _load_file_metadata(
    reader: DataFrameReader | DataStreamReader, spark: SparkSession, root: str
) -> DataFrame:
    if not Folder(spark, root).exists():
        raise FileNotFoundError(f"There is no queue folder {root}.")
    files = reader.load(literal_path(root), "binaryFile", _LISTED, **_ANY_DEPTH)
    modified_at = add_microseconds(
        timestamp_ntz_literal("1970-01-01"), F.unix_micros("modificationTime")
    )
    columns = (
        "path",
        "_metadata.file_path",
        F.substring_index("path", "/", -1),
        modified_at,
    )
    return files.select(*columns).toDF(*QUEUE_FILES.names)


def scan_queue_files(
    spark: SparkSession, root: str, gzipped_too: bool = False
) -> DataFrame:
    """Recursively read ``.jsonl`` files into rows of ``raw_line`` and ``source_file``.

    Set ``gzipped_too`` to include ``.jsonl.gz`` files.
    """
    lines = spark.read.text(
        literal_path(root), **(_GZIPPED_TOO if gzipped_too else _ANY_DEPTH)
    )
    return lines.select(F.col("value").alias("raw_line"), _source_file())


def export_queue(
    events: DataFrame,
    root: str,
    trips_per_file: int = TRIPS_PER_FILE,
    trip_ids: DataFrame | None = None,
    gzipped: bool = False,
) -> None:
    """Write events as ``events_00000.jsonl`` and so on, replacing an earlier export.

    All events of a trip share a file, so each file can be replayed by itself, and no file holds
    more than ``trips_per_file`` trips. A stuck terminal gets a file to itself. ``trip_ids`` is any
    table that names at least the trips of ``events``; give it if it is cheaper to read than they
    are. An export that stopped is incomplete until it is run again.

    ``gzipped`` files hold the same lines and end in ``.jsonl.gz``. Each is read by a single task.
    """
    spark = events.sparkSession
    output_dir = Folder(spark, root)
    output_dir.require_only(r"(events_\d+\.jsonl|part-.*\.txt)(\.gz)?")
    with temporary_scratch(spark) as scratch:
        trip_id_source = events if trip_ids is None else trip_ids
        trips = scratch.materialize(trip_id_source.groupBy("trip_id").count())
        trip_count, event_count = trips.agg(F.count("*"), sum_or_zero("count")).first()
        num_buckets = _estimate_file_count(trips, trip_count, trips_per_file)
        is_hot = F.col("count") > max(HOT_TRIP_EVENTS, _HOT_SHARE * event_count)
        hot_keys = sorted(
            row.trip_id for row in trips.filter(is_hot).dropna().collect()
        )

    hot_index = F.array_position(
        F.lit(hot_keys).cast("array<string>"), F.col("trip_id")
    ).cast("int")
    file_id = F.when(hot_index > 0, num_buckets + hot_index - 1).otherwise(
        _file_number(num_buckets)
    )
    # Serialize before the shuffle, so the task writing a hot trip only has to copy lines.
    lines = events.select(file_id.alias("file"), _event_json_line().alias("value"))
    codec, extension = ("gzip", "jsonl.gz") if gzipped else (None, "jsonl")
    partitioned_lines = lines.repartitionById(num_buckets + len(hot_keys), "file").drop(
        "file"
    )
    partitioned_lines.write.mode("overwrite").text(root, compression=codec)
    # Spark has no option to set output file names.
    output_dir.rename_files(lambda name: f"events_{name.split('-')[1]}.{extension}")


def read_exported_queue(spark: SparkSession, root: str) -> DataFrame:
    """Read exported events with their ``source_file``, failing on any malformed line."""
    return (
        spark.read.json(literal_path(root), _ENVELOPES, mode="FAILFAST", **_GZIPPED_TOO)
        .withColumn("event_timestamp", F.col("timestamp").cast("timestamp_ntz"))
        .select(*schemas.EVENTS.names, _source_file())
    )


def _source_file() -> Column:
    """Return the source file name without any ``.gz`` suffix."""
    name = F.col("_metadata.file_name")
    without_gz = F.when(
        name.endswith(".gz"), name.substr(F.lit(1), F.length(name) - len(".gz"))
    )
    return F.coalesce(without_gz, name).alias("source_file")


def _file_number(num_files: int) -> Column:
    return F.pmod(F.xxhash64("trip_id"), F.lit(num_files)).cast("int")


def _estimate_file_count(trips: DataFrame, trip_count: int, trips_per_file: int) -> int:
    """Return a file count that uses all cores and keeps every file within ``trips_per_file``."""
    target_trips = trips_per_file * _PLANNED_FILL
    num_files = max(
        trips.sparkSession.sparkContext.defaultParallelism,
        math.ceil(trip_count / target_trips),
    )
    while trip_count > trips_per_file:
        max_bucket_size = (
            trips.groupBy(_file_number(num_files))
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        if max_bucket_size <= trips_per_file:
            break
        num_files = math.ceil(num_files * max_bucket_size / target_trips)
    return num_files


def _event_json_line() -> Column:
    """Serialize an event as one JSON line, embedding the raw payload as a nested object."""
    envelope = F.to_json(
        F.struct(
            "event_id",
            "trip_id",
            "event_type",
            F.col("event_timestamp").alias("timestamp"),
        ),
        {"timestampNTZFormat": ISO_FORMAT, "ignoreNullFields": "false"},
    )
    # In valid JSON, line breaks can only be whitespace between tokens, so replacing them is safe.
    one_line = F.replace(
        F.replace("payload", F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" ")
    )
    payload = F.when(is_object(F.col("payload")), one_line).otherwise("null")
    envelope_prefix = envelope.substr(F.lit(1), F.length(envelope) - 1)
    return F.concat(envelope_prefix, F.lit(',"payload":'), payload, F.lit("}"))
