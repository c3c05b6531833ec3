"""Control totals and reconciliation of trip counts and revenue between the source and the lake.

Amounts are rounded to cents and summed as decimals, so drift is never floating-point noise. Amounts
that would overflow a decimal are tracked separately as ``outsized_revenue``. Every check returns
its result as a column, even on failure. The two sides of a comparison are unioned and aggregated
rather than joined, which takes one shuffle and is safe for hot keys.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curblake import schemas
from curblake.event_types import COMPLETED, PAID
from curblake.functions.columns import check_status
from curblake.functions.numbers import round_to_cents, outsized, sum_or_zero
from curblake.functions.times import to_calendar_date
from curblake.operators.expansion import MILESTONES, generate_milestone_events
from curblake.operators.payloads import with_amounts

# Revenue reconciles if the absolute difference is below this threshold.
REVENUE_TOLERANCE = 0.01


def combine_revenue_parts(
    decimal_col: str = "total_revenue", overflow_col: str = "outsized_revenue"
) -> Column:
    """Combine the decimal and overflow revenue columns of control totals into one double."""
    return F.col(decimal_col).cast("double") + F.coalesce(overflow_col, F.lit(0.0))


def trip_totals(trips: DataFrame) -> DataFrame:
    """Compute control totals for a table with one row per trip (source records or gold facts)."""
    return trips.agg(F.count("*").alias("total_trips"), *_revenue())


def event_totals(events: DataFrame) -> DataFrame:
    """Compute control totals for an event log: the completion count and the sum of payments."""
    return _get_settlement_events(events).agg(*_event_totals())


def daily_totals(daily: DataFrame) -> DataFrame:
    """Compute control totals for the gold daily table, rounding off floating-point noise first."""
    return daily.withColumn("day_revenue", F.round("total_revenue", 6)).agg(
        sum_or_zero("total_trips").alias("total_trips"), *_revenue("day_revenue")
    )


def reconcile(
    source: DataFrame, lake: DataFrame, layer: str = "silver", keys: Sequence[str] = ()
) -> DataFrame:
    """Compare source and lake control totals by ``keys``, reporting drift as source minus lake.

    The lake's columns are prefixed with ``layer``.
    """

    def add_prefix(totals: DataFrame, side: str) -> DataFrame:
        renames = {"total_trips": f"{side}_trips", "total_revenue": f"{side}_revenue"}
        return totals.withColumnsRenamed(
            {**renames, "outsized_revenue": f"{side}_outsized"}
        )

    union_df = add_prefix(source, "source").unionByName(
        add_prefix(lake, layer), allowMissingColumns=True
    )
    metric_cols = [name for name in union_df.columns if name not in keys]
    trip_drift = F.col("source_trips") - F.col(f"{layer}_trips")
    revenue_drift = _revenue_difference("source", layer)
    return (
        union_df.groupBy(*keys)
        .agg(*(sum_or_zero(name).alias(name) for name in metric_cols))
        .select(
            *keys,
            "source_trips",
            f"{layer}_trips",
            trip_drift.alias("trip_drift"),
            _revenue_for_side("source").alias("source_revenue"),
            _revenue_for_side(layer).alias(f"{layer}_revenue"),
            revenue_drift.alias("revenue_drift"),
            check_status(
                (trip_drift == 0) & (F.abs(revenue_drift) < REVENUE_TOLERANCE)
            ).alias("status"),
        )
    )


def reconcile_days(trips: DataFrame, silver: DataFrame) -> DataFrame:
    """Compute daily drift, dating source trips and fares by their expected event timestamps."""

    def aggregate_by_day(settlements: DataFrame) -> DataFrame:
        event_date = to_calendar_date("event_timestamp").alias("event_date")
        return settlements.groupBy(event_date).agg(*_event_totals())

    final_milestones = tuple(
        step for step in MILESTONES if step.event_type in (COMPLETED, PAID)
    )
    expected_df = generate_milestone_events(trips, final_milestones)
    return reconcile(
        aggregate_by_day(expected_df),
        aggregate_by_day(_get_settlement_events(silver)),
        "lake",
        ["event_date"],
    )


def reconcile_trips(trips: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the trips that fail reconciliation, each with the first applicable ``problem``."""
    source_df = trips.select(
        "trip_id",
        F.lit(True).alias("booked"),
        F.col("total_amount").alias("booked_amount"),
    )
    lake_df = _get_settlement_events(silver).select(
        "trip_id", "event_type", "total_amount"
    )
    difference = F.abs(_revenue_difference("source", "lake"))
    mismatch_reason = (
        F.when(F.col("bookings") == 0, "not_in_source")
        .when(F.col("completions") == 0, "missing_completion")
        .when(F.col("completions") > 1, "repeated_completion")
        .when(difference >= REVENUE_TOLERANCE, "amount_differs")
    )
    return (
        source_df.unionByName(lake_df, allowMissingColumns=True)
        .groupBy("trip_id")
        .agg(
            F.count("booked").alias("bookings"),
            F.count_if(F.col("event_type") == COMPLETED).alias("completions"),
            F.count_if(F.col("event_type") == PAID).alias("payments"),
            *_revenue("booked_amount", "source_revenue", "source_outsized"),
            *_revenue("total_amount", "lake_revenue", "lake_outsized"),
        )
        .select(
            "trip_id",
            mismatch_reason.alias("problem"),
            "completions",
            "payments",
            _revenue_for_side("source").alias("source_amount"),
            _revenue_for_side("lake").alias("lake_amount"),
        )
        .filter(F.col("problem").isNotNull())
    )


def compute_layer_totals(
    bronze: DataFrame, silver: DataFrame, facts: DataFrame
) -> DataFrame:
    """Compute row, trip and revenue totals per layer to show what each stage removed.

    Gold daily totals are derived from silver, where individual payments can still be rounded.
    """
    row_count = F.count("*").alias("row_count")
    daily_df = (
        with_amounts(silver).groupBy("event_date").agg(row_count, *_event_totals())
    )
    sum_exprs = {name: sum_or_zero(name).alias(name) for name in daily_df.columns[1:]}
    totals_by_layer = {
        "bronze": with_amounts(bronze).agg(row_count, *_event_totals()),
        "silver": daily_df.agg(*sum_exprs.values()),
        "gold_daily": daily_df.agg(
            row_count, *(sum_exprs[name] for name in schemas.MANIFEST.names)
        ),
        "gold_fact": trip_totals(facts).withColumn("row_count", F.col("total_trips")),
    }
    layer_dfs = (
        totals.select(
            F.lit(layer).alias("layer"),
            "row_count",
            "total_trips",
            combine_revenue_parts().alias("total_revenue"),
        )
        for layer, totals in totals_by_layer.items()
    )
    return reduce(DataFrame.unionByName, layer_dfs)


def diff_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return rows whose counts differ between two tables; ``surplus`` is left minus right."""
    signed_df = left.withColumn("surplus", F.lit(1)).unionByName(
        right.withColumn("surplus", F.lit(-1))
    )
    net_counts = signed_df.groupBy(*left.columns).agg(F.sum("surplus").alias("surplus"))
    return net_counts.filter(F.col("surplus") != 0)


def _get_settlement_events(events: DataFrame) -> DataFrame:
    return with_amounts(events.filter(F.col("event_type").isin(COMPLETED, PAID)))


def _revenue(
    amount: str = "total_amount",
    decimal_col: str = "total_revenue",
    overflow_col: str = "outsized_revenue",
) -> list[Column]:
    return [
        sum_or_zero(round_to_cents(amount)).alias(decimal_col),
        sum_or_zero(outsized(amount)).alias(overflow_col),
    ]


def _revenue_for_side(side: str) -> Column:
    return combine_revenue_parts(f"{side}_revenue", f"{side}_outsized")


def _revenue_difference(left: str, right: str) -> Column:
    """Return ``left`` revenue minus ``right`` revenue.

    The decimal and overflow parts are subtracted separately to preserve cent precision.
    """
    decimal_diff, overflow_diff = (
        F.col(f"{left}_{n}") - F.col(f"{right}_{n}") for n in ("revenue", "outsized")
    )
    return decimal_diff.cast("double") + overflow_diff


def _event_totals() -> list[Column]:
    return [
        F.count_if(F.col("event_type") == COMPLETED).alias("total_trips"),
        *_revenue(),
    ]
