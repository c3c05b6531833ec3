"""Reader for the monthly files of completed trips."""

import posixpath
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curblake import schemas
from curblake.functions.columns import empty_dataframe
from curblake.sources.files import Folder, literal_path


def read_trip_sources(
    spark: SparkSession, paths: Sequence[str], root: str | None = None
) -> DataFrame:
    """Read monthly Parquet files or directories into one DataFrame with the lake's trip schema.

    Numeric types and column name casing drift between months, so each source is read with its own
    schema and cast by column name. Columns missing from a source are filled with null, except:

    - ``source_file`` is the source path relative to ``root``, or to the sources' common parent.
    - ``trip_id`` is a hash of the file path and row index. Identical records and files with the
      same name therefore get distinct IDs, and adding sources does not change existing ones. With
      ``root``, only the relative path is hashed, so IDs also stay stable if that directory moves.
    """
    if not paths:
        return empty_dataframe(spark, schemas.TRIPS)
    path_by_uri = {Folder(spark, path).uri: path for path in paths}
    parents = [posixpath.dirname(_uri_to_path(uri)) for uri in path_by_uri]
    base_dir = (
        _uri_to_path(Folder(spark, root).uri) if root else posixpath.commonpath(parents)
    )
    if posixpath.commonpath([base_dir, *parents]) != base_dir:
        raise ValueError(f"Not all sources lie below {root}.")

    file_path = F.col("_metadata.file_path")
    if root:
        uri_path = F.regexp_replace(file_path, "^[^/]*(//[^/]*)?", "")
        file_path = F.regexp_replace(
            uri_path, f"^(/[^/]+){{{base_dir.rstrip('/').count('/')}}}", ""
        )
    trip_id = F.md5(F.concat_ws("#", file_path, "_metadata.row_index"))
    source_dfs = (
        _read_source(
            spark, path, trip_id, posixpath.relpath(_uri_to_path(uri), base_dir)
        )
        for uri, path in path_by_uri.items()
    )
    return reduce(DataFrame.unionByName, source_dfs)


def _uri_to_path(uri: str) -> str:
    return unquote(urlsplit(uri).path)


def _read_source(
    spark: SparkSession, path: str, trip_id: Column, source_file: str
) -> DataFrame:
    source_df = spark.read.parquet(
        literal_path(path) if Folder(spark, path).exists() else path
    )
    columns = {"trip_id": trip_id, "source_file": F.lit(source_file)}
    columns |= {name.lower(): F.col(f"`{name}`") for name in source_df.columns}
    return source_df.select(
        *(
            columns.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name)
            for field in schemas.TRIPS
        )
    )
