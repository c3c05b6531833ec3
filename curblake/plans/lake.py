"""Table and directory layout of a lake under a single root path."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curblake import schemas
from curblake.sources.scratch import scratch_path
from curblake.sources.table import Table

SILVER_SORT_COLUMNS = ("event_timestamp", "event_id")

# Facts are partitioned by trip date. Late events mostly affect recent trips, so an update rewrites
# only a few partitions. Hash partitioning by trip id would touch every partition on each update.
STORED_FACTS_SCHEMA = schemas.schema(schemas.FACT_TRIPS, trip_date=schemas.DATE)


def silver_table(spark: SparkSession, root: str) -> Table:
    """Return a silver table partitioned by ``event_date``, with each file sorted by event time."""
    return Table(spark, root, schemas.SILVER, "event_date", SILVER_SORT_COLUMNS)


class Lake:
    """The tables and directories of a lake. Nothing is created until a job writes to it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables: dict[str, Table] = {}
        self.manifest = f"{self.root}/manifest"
        self.queue = f"{self.root}/queue"
        self.bronze = self.table("bronze", schemas.BRONZE, "ingest_date", ["line_id"])
        self.quarantine = self.table(
            "quarantine", schemas.QUARANTINE, "ingest_date", ["line_id"]
        )
        self.silver = self.table(
            "silver", schemas.SILVER, "event_date", SILVER_SORT_COLUMNS
        )
        self.daily_metrics = self.table(
            "gold/daily_metrics", schemas.DAILY_METRICS, order=["event_date"]
        )
        self.fact_trips = self.table(
            "gold/fact_trips", STORED_FACTS_SCHEMA, "trip_date"
        )
        self.trip_star = self.table("gold/trip_star", schemas.TRIP_STAR)

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty temporary lake that lasts until the Spark application ends."""
        return cls(spark, scratch_path(spark, "lake"))

    def table(
        self,
        name: str,
        schema: StructType,
        partition_column: str | None = None,
        order: Sequence[str] = (),
    ) -> Table:
        """Return the table at ``name`` under the lake root, reusing the instance if one exists."""
        if name not in self._tables:
            self._tables[name] = Table(
                self.spark, f"{self.root}/{name}", schema, partition_column, order
            )
        return self._tables[name]

    def tables(self) -> list[Table]:
        """Return the layer tables and any other tables opened through this instance."""
        return list(self._tables.values())

    def layers(self) -> dict[str, Table]:
        """Return the tables of the bronze, silver and gold layers, keyed by name."""
        return {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, Table)
        }

    def listing(self) -> DataFrame:
        """List the layers' data files with root-relative paths, for ``operators.storage``."""

        def list_table_files(table: Table) -> DataFrame:
            relative_path = F.substring_index("file_path", "/", -2 if table.day else -1)
            table_prefix = F.lit(table.root.path.removeprefix(f"{self.root}/"))
            return table.files().select(
                F.concat_ws("/", table_prefix, relative_path).alias("file_path"),
                "size_bytes",
                F.col("modified_at").cast(schemas.TIMESTAMP),
            )

        return reduce(
            DataFrame.unionByName, map(list_table_files, self.layers().values())
        )

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self.root}/checkpoints/{stream_name}"

    def register_tables(self) -> None:
        """Register the current state of each layer table as a temp view for ``spark.sql``."""
        for name, table in self.layers().items():
            table.read().createOrReplaceTempView(name)
