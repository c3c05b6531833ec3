"""Extract metadata from file paths relative to the lake root."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from curblake.functions.times import ISO_DATE_PATTERN

# Matches silver file names that encode lineage: ingest_<ingest date>_<bronze file>.
_LINEAGE_PATTERN = rf"/ingest_({ISO_DATE_PATTERN})_([^/]*)\z"


def extract_layer(path: Column) -> Column:
    """Return the layer name, which is the first path segment."""
    return F.substring_index(path, "/", 1)


def parent_dir(path: Column) -> Column:
    """Return the path without its last segment."""
    return F.regexp_replace(path, r"/[^/]*\z", "")


def is_data_file(path: Column) -> Column:
    """Check whether a path is a Parquet file rather than a checksum or an incomplete write."""
    return path.endswith(".parquet")


def checksum_target_path(path: Column) -> Column:
    """Return the path of the file a ``.<name>.crc`` checksum covers; null for any other path."""
    crc_pattern = r"(\A|/)\.([^/]+)\.crc\z"
    return F.when(path.rlike(crc_pattern), F.regexp_replace(path, crc_pattern, "$1$2"))


def extract_partition_date(path: Column, key: str) -> Column:
    """Parse the date in the second path segment; null unless it is exactly ``key=<valid date>``."""
    pattern = rf"\A[^/]*/{key}=({ISO_DATE_PATTERN})/"
    return F.regexp_extract(path, pattern, 1).try_cast("date")


def extract_ingest_date(path: Column) -> Column:
    """Extract the ingest date from a silver file name; null if the name has no lineage."""
    return F.regexp_extract(path, _LINEAGE_PATTERN, 1).try_cast("date")


def extract_source_path(path: Column) -> Column:
    """Derive the bronze source path from a silver file name; null if the name has no lineage."""
    file_name = F.regexp_extract(path, _LINEAGE_PATTERN, 2)
    ingest_date = extract_ingest_date(path).cast("string")
    return F.concat(F.lit("bronze/ingest_date="), ingest_date, F.lit("/"), file_name)
