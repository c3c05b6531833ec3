"""Sums and ratios that are deterministic regardless of partitioning."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from curblake.functions.columns import to_column

# Doubles retain cent precision up to this magnitude.
_MAX_CENT_AMOUNT = 1e13
# At or above this magnitude, a few amounts could overflow a decimal sum.
_OVERSIZED_THRESHOLD = 1e26


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, to_column(value))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def round_to_cents(amount: Column | str) -> Column:
    """Cast an amount to a decimal rounded to cents (half away from zero) for exact control totals.

    Non-finite amounts become null, as do :func:`outsized` amounts, which must be summed separately.
    """
    return to_column(amount).try_cast("decimal(28,2)")


def outsized(amount: Column | str) -> Column:
    """Return finite amounts too large for :func:`round_to_cents` (corrupt data), otherwise null."""
    return F.when(F.abs(amount) >= _OVERSIZED_THRESHOLD, finite_or_null(amount))


def money_sum(amount: Column | str) -> Column:
    """Sum finite amounts without rounding; null if there are none.

    Whole cents are summed as integer-valued doubles, which is exact and order-independent. Any
    remainder beyond whole cents, normally zero, is summed separately.
    """
    cents = F.when(
        F.abs(amount) < _MAX_CENT_AMOUNT, F.rint(to_column(amount) * 100)
    ).otherwise(0)
    return F.sum(cents) / 100 + F.sum(to_column(amount) - cents / 100)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Like :func:`money_sum`, but return 0 if there are no amounts."""
    return F.coalesce(money_sum(amount), F.lit(0.0))


def ceil_div(dividend: Column | str, divisor: int) -> Column:
    """Divide a non-negative integer by ``divisor``, rounding up."""
    return F.call_function("div", to_column(dividend) + (divisor - 1), F.lit(divisor))


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide non-negative integers, rounding half up without floating-point error."""
    scale = 10**decimals
    dividend = numerator.cast("decimal(20,0)")
    divisor = denominator.cast("decimal(20,0)")
    scaled_ratio = F.call_function("div", dividend * (2 * scale) + divisor, divisor * 2)
    return F.when(denominator > 0, scaled_ratio / scale)
