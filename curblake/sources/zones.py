"""Reader for the zone dimension in its published CSV format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Maps CSV header names to lake column names.
CSV_COLUMNS = {
    "LocationID": "locationid",
    "Borough": "borough",
    "Zone": "zone_name",
    "service_zone": "service_zone",
}
_CSV_SCHEMA = "LocationID bigint, Borough string, Zone string, service_zone string"


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone CSV, failing on an unexpected header or a malformed row.

    Only empty fields are read as null; ``NA`` and ``null`` are ordinary strings. Commas, escaped
    quotes, line breaks and leading or trailing spaces inside a quoted field are preserved.
    """
    # Without an explicit line separator, Spark normalizes the line breaks inside fields.
    header = spark.read.text(path, lineSep="\n").first()
    raw_df = spark.read.csv(
        path,
        _CSV_SCHEMA,
        header=True,
        enforceSchema=False,
        encoding="UTF-8",
        escape='"',
        multiLine=True,
        lineSep="\r\n" if header and header.value.endswith("\r") else "\n",
        mode="FAILFAST",
    )
    key_col, *string_cols = CSV_COLUMNS
    return raw_df.select(
        F.col(key_col).alias(CSV_COLUMNS[key_col]),
        *(
            F.nullif(F.col(name), F.lit("")).alias(CSV_COLUMNS[name])
            for name in string_cols
        ),
    )
