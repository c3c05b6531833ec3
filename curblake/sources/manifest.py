"""Read and write the manifest, a single JSON record of the source's control totals."""

from pyspark.sql import DataFrame, SparkSession

from curblake import schemas
from curblake.sources.table import Table


def _manifest_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, schemas.MANIFEST, file_format="json")


def write_manifest(totals: DataFrame, path: str) -> None:
    """Write one row of control totals to directory ``path``, overwriting any existing manifest."""
    _manifest_table(totals.sparkSession, path).overwrite(totals)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read control totals from a manifest directory or an externally produced ``.json`` file."""
    table = _manifest_table(spark, path)
    if not table.root.names():
        raise FileNotFoundError(
            f"There is no manifest at {path}; record the source totals first."
        )
    if table.root.is_folder():
        return table.read()
    return spark.read.json(path, schemas.MANIFEST, multiLine=True, mode="FAILFAST")
