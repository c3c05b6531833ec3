"""GPS ping analytics: track lengths, ping coverage and hotspots."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curblake.event_types import COMPLETED, PING
from curblake.functions.columns import prevent_filter_pushdown
from curblake.functions.geo import great_circle_miles, is_valid_position
from curblake.functions.times import MINUTE, floor_time, whole_seconds_between
from curblake.operators.expansion import tick_count
from curblake.operators.graphs import connected_components
from curblake.operators.ordered import OrderedChunks
from curblake.operators.payloads import with_payload
from curblake.operators.trips import PICKUP
from curblake.sources.scratch import materialize, temporary_scratch

CELLS_PER_DEGREE = 512
BUSY_CELL_MIN_TRIPS = 2
BUSY_CELL_MIN_SHARE = Fraction("0.005")

# A cell ID is row * _ROW_STRIDE + column. The stride far exceeds the width of the global grid, so
# IDs sort by row and then column, and neighbour offsets never wrap around a row.
_ROW_STRIDE = 1 << 20
_NEIGHBOUR_OFFSETS = (1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1)


def positions(silver: DataFrame) -> DataFrame:
    """Return pings with valid coordinates, stored as a ``position`` struct (``lat``, ``lon``)."""
    pings = with_payload(
        silver.filter(F.col("event_type") == PING), {"lat": None, "lon": None}
    )
    positions_df = prevent_filter_pushdown(
        pings.select("trip_id", _position()), "position"
    )
    return positions_df.filter(F.isnotnull("position"))


def compute_track_lengths(silver: DataFrame) -> DataFrame:
    """Compute each trip's track length from its time-ordered pings, alongside its metered miles."""
    event_type = F.col("event_type")
    is_timestamped_ping = (event_type == PING) & F.isnotnull("event_timestamp")
    events = silver.filter(is_timestamped_ping | (event_type == COMPLETED))
    order_cols = ["event_timestamp", "event_id"]
    parsed_df = with_payload(
        events, {"lat": PING, "lon": PING, "trip_distance": COMPLETED}
    )
    readings = parsed_df.select("trip_id", *order_cols, _position(), "trip_distance")
    coords = [
        F.col(f"{point}.{axis}")
        for point in ("previous", "position")
        for axis in ("lat", "lon")
    ]
    return (
        OrderedChunks(readings, ["trip_id"], order_cols)
        .with_previous("position", "previous")
        .withColumn("miles", F.coalesce(great_circle_miles(*coords), F.lit(0.0)))
        .groupBy("trip_id")
        .agg(
            F.count("position").alias("fix_count"),
            F.sum("miles").alias("track_miles"),
            F.max("miles").alias("longest_leg_miles"),
            F.max("trip_distance").alias("metered_miles"),
        )
        .filter(F.col("fix_count") > 0)
    )


def compute_ping_coverage(trips: DataFrame, silver: DataFrame) -> DataFrame:
    """Compute the number of minutes with a ping and the longest gap for each source trip.

    A clock minute overlaps at most two trip minutes, and its first and last pings cover the same
    trip minutes as all of its pings. Only those two are passed to the join, which drops pings
    outside the trip, so even a flooding terminal sends at most two rows per minute to the window.
    """
    time = F.col("event_timestamp")
    minute = F.col("minute")
    expected = F.col("expected_minutes")
    pings = (
        silver.filter((F.col("event_type") == PING) & time.isNotNull())
        .groupBy("trip_id", floor_time(time, MINUTE))
        .agg(F.array(F.min(time), F.max(time)).alias("ends"))
        .select("trip_id", F.explode(F.array_distinct("ends")))
        .toDF("pinging_trip", "event_timestamp")
    )
    trip_intervals = trips.select(
        "trip_id", PICKUP, tick_count().alias("expected_minutes")
    )
    offset = F.floor(whole_seconds_between(PICKUP, time) / MINUTE)
    join_condition = [
        F.col("trip_id") == F.col("pinging_trip"),
        time >= F.col(PICKUP),
        offset < expected,
    ]
    window = Window.partitionBy("trip_id").orderBy(minute)
    previous_minute = F.coalesce(F.lag(minute).over(window), F.lit(-1))
    final_gap = expected - 1 - F.coalesce(F.max(minute), F.lit(-1))
    return (
        trip_intervals.filter(expected > 0)
        .join(pings, join_condition, "left")
        .withColumn("minute", offset)
        .withColumn("stride", minute - previous_minute)
        .groupBy("trip_id", expected)
        .agg(
            F.count_if(F.col("stride") > 0).alias("covered_minutes"),
            F.greatest(F.max("stride") - 1, final_gap).alias("longest_gap_minutes"),
        )
    )


def find_hotspots(
    silver: DataFrame, min_share: Fraction = BUSY_CELL_MIN_SHARE
) -> DataFrame:
    """Cluster adjacent busy grid cells into hotspots.

    A cell is busy if it has pings from at least two distinct trips and at least ``min_share`` of
    all trips. Each hotspot is identified by its minimum cell, ordered by row and then column.
    """
    row, column = (
        F.floor(F.col(f"position.{axis}") * CELLS_PER_DEGREE) for axis in ("lat", "lon")
    )
    cell_id = (row * _ROW_STRIDE + column).alias("node")
    with temporary_scratch(silver.sparkSession) as scratch:
        visits = scratch.materialize(
            positions(silver).select(cell_id, "trip_id").distinct()
        )
        total_trips = visits.select("trip_id").distinct().count()
        min_trips = max(BUSY_CELL_MIN_TRIPS, math.ceil(min_share * total_trips))
        counts = visits.groupBy("node").agg(F.count("*").alias("trip_count"))
        busy_cells = materialize(counts.filter(F.col("trip_count") >= min_trips))

    neighbours = F.explode(
        F.array(*(F.col("node") + offset for offset in _NEIGHBOUR_OFFSETS))
    )
    edges = busy_cells.select(
        F.col("node").alias("source"), neighbours.alias("target")
    ).join(busy_cells.select(F.col("node").alias("target")), "target", "left_semi")
    return connected_components(busy_cells, edges).select(
        *_cell_coordinates("node", "cell"),
        "trip_count",
        *_cell_coordinates("component", "hotspot"),
        F.col("component_size").alias("hotspot_cells"),
    )


def _position() -> Column:
    return F.when(
        is_valid_position(F.col("lat"), F.col("lon")), F.struct("lat", "lon")
    ).alias("position")


def _cell_coordinates(cell_id_col: str, prefix: str) -> list[Column]:
    row = F.round(F.col(cell_id_col) / _ROW_STRIDE).cast("long")
    column = F.col(cell_id_col) - row * _ROW_STRIDE
    return [
        row.cast("int").alias(f"{prefix}_row"),
        column.cast("int").alias(f"{prefix}_column"),
    ]
