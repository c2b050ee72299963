"""Exact arithmetic on doubles that represent fixed-point decimals.

Rankings and alerts use rounded values, so their last digit must not depend on the order in which tasks sum rows.
Amounts are therefore summed as integer minor units, and ratios are rounded using integer division.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_PLACES = 2
RATE_PLACES = 4

_LOW_RANGE = 2**20
_NOISE_PLACES = 12


def decimal_literal(number: float) -> Column:
    """Build a decimal literal from the string form of ``number``: exactly 2.12 rather than the nearest double."""
    return F.lit(Decimal(str(number)))


def to_minor_units(amount: Column, scale: int) -> Column:
    """Convert an amount to integer minor units, such as cents."""
    return F.rint(amount * 10**scale).cast("long")


def total(amount: Column, scale: int) -> Column:
    """Aggregate amounts into an exact decimal sum, or null if there are no non-null values.

    A sum of cents overflows a long on large datasets, and high-precision decimals are slow to add. Summing the high
    and low bits separately keeps the per-row arithmetic on longs and supports 25 digits.
    """
    minor_units = F.rint(amount * 10**scale)
    high_bits = F.floor(minor_units / _LOW_RANGE)
    low_bits = (minor_units - high_bits * float(_LOW_RANGE)).cast("long")
    total_minor_units = F.sum(high_bits) * decimal_literal(_LOW_RANGE) + F.sum(low_bits)
    return (total_minor_units * F.lit(Decimal(1).scaleb(-scale))).cast(
        f"decimal(26,{scale})"
    )


def mean(exact_sum: Column, count: Column, scale: int) -> Column:
    """Divide an exact sum by its count, returning a double. Equal means give identical doubles regardless of count."""
    return F.try_divide(
        (exact_sum * 10**scale).cast("double"), count * float(10**scale)
    )


def market_value(quantity: Column, price: Column) -> Column:
    """Multiply quantity by price in whole cents, so that the result still represents a decimal with scale 2."""
    # Adding 0.0 normalizes the -0.0 produced by multiplying zero by a negative number.
    return quantity * F.rint(price * 10**MONEY_PLACES) / 10**MONEY_PLACES + 0.0


def round_ratio(numerator: Column, denominator: Column | int, scale: int) -> Column:
    """Divide integers or decimals, rounding half away from zero. Returns null for a zero denominator."""
    return round_small_ratio(
        numerator * decimal_literal(1), F.lit(denominator) * decimal_literal(1), scale
    )


def round_small_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Compute ``round_ratio`` in the operands' own type. Much faster on longs, but scaling them must not overflow."""
    rounding_offset = F.signum(numerator).cast("int") * F.abs(denominator)
    scaled_quotient = F.call_function(
        "div", numerator * (2 * 10**scale) + rounding_offset, denominator * 2
    )
    return F.when(denominator != 0, scaled_quotient / float(10**scale))


def to_decimal(value: Column) -> Column:
    """Cast a computed double to decimal, so that summing it introduces no further floating-point error."""
    return value.cast("decimal(34,16)")


def round_decimal(value: Column, scale: int) -> Column:
    """Round a sum, mean or difference of ``to_decimal`` values, removing floating-point noise first to preserve ties."""
    return F.round(F.round(value, _NOISE_PLACES), scale).cast("double")
