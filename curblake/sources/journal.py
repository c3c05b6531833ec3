"""A write-ahead log that records pending work before it starts, so it survives a crash."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from curblake.functions.columns import empty_dataframe
from curblake.session import table_codec
from curblake.sources.files import Folder, literal_path


class Journal:
    """A log of small Parquet tables with sequential IDs from 1. Consumers track their offsets."""

    def __init__(self, parent: Folder, name: str, schema: StructType):
        self._folder = Folder(parent.spark, f"{parent.path}/{name}")
        self._schema = schema

    def last(self) -> int:
        """Return the ID of the latest entry, or 0 if the journal is empty."""
        entry_id = self._folder.read_note("_reached").get("number")
        if entry_id is None:
            entry_id = max(map(int, self._folder.names()), default=0)
        while self._folder.exists(str(entry_id + 1)):
            entry_id += 1
        return entry_id

    def add(self, df: DataFrame) -> None:
        """Append ``df`` as the next entry."""
        entry_id = self.last() + 1
        path = f"{self._folder.path}/{entry_id}"
        codec = table_codec(self._folder.spark)
        df.select(self._schema.names).write.parquet(path, compression=codec)
        self._folder.write_note("_reached", number=entry_id)

    def add_gap(self) -> None:
        """Append a gap marker for work that is too large to list."""
        self._folder.write_text(f"{self.last() + 1}/_unlisted", "")

    def lists(self, entry_ids: Iterable[int]) -> bool:
        """Return whether all the given entries still exist and none is a gap marker."""
        return all(self._folder.names(str(entry_id)) for entry_id in entry_ids)

    def read(self, entry_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given entries, or all entries by default."""
        spark = self._folder.spark
        root = literal_path(self._folder.path)
        if not self._folder.exists():
            return empty_dataframe(spark, self._schema)
        paths = (
            [root]
            if entry_ids is None
            else [f"{root}/{entry_id}" for entry_id in entry_ids]
        )
        return spark.read.schema(self._schema).parquet(*paths, recursiveFileLookup=True)
