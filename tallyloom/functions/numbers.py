"""Exact monetary arithmetic, ratios, scores and binning."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, StructField

from tallyloom.functions.columns import named

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
PERCENTAGE = DecimalType(18, 2)
MIN_DIVISOR = 1e-9

Number = int | float | Decimal


def decimal_literal(value: Number | str, data_type: DecimalType) -> Column:
    """Build a decimal literal of ``data_type``, raising an error if the value does not fit exactly."""
    number = Decimal(str(value))
    if abs(number) >= 10 ** (data_type.precision - data_type.scale) or number != round(
        number, data_type.scale
    ):
        raise ValueError(f"{value} does not fit {data_type.simpleString()}")
    return F.lit(number).cast(data_type)


def money_total(amount: Column | str) -> Column:
    """Aggregate function: return the exact sum of the non-null amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def unrounded_mean(amount: Column | str) -> Column:
    """Aggregate function: return a decimal column's mean as a double, avoiding the limited scale of Spark's ``avg``."""
    return F.try_divide(F.sum(amount).cast("double"), F.count(amount))


def rounded_quotient(dividend: Column, divisor: Column, half_even: bool) -> Column:
    """Divide two decimals or integers and round to 2 decimal places, returning null if the divisor is 0.

    Ties round to even if ``half_even`` is set, otherwise away from zero. Spark's decimal division already rounds,
    and double rounding can turn a near tie into a tie, so the last digit is derived from the exact remainder.
    """
    scaled_dividend = F.abs(dividend).cast(DecimalType(32, 2)) * 100
    abs_divisor = F.abs(divisor).cast(DecimalType(32, 2))
    remainder = F.try_mod(scaled_dividend, abs_divisor)
    quotient = F.try_divide(scaled_dividend - remainder, abs_divisor).cast(
        DecimalType(30, 0)
    )
    round_up_on_tie = quotient % 2 == 1 if half_even else F.lit(True)
    round_up = (remainder * 2 > abs_divisor) | (
        (remainder * 2 == abs_divisor) & round_up_on_tie
    )
    signed_unit = F.when((dividend < 0) == (divisor < 0), Decimal("0.01")).otherwise(
        Decimal("-0.01")
    )
    return ((quotient + round_up.cast("int")) * signed_unit).cast(MONEY_TOTAL)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half to even to 2 decimals; null if ``total`` is 0."""
    return rounded_quotient(part * 100, total, half_even=True).try_cast(PERCENTAGE)


def safe_ratio(dividend: Column, divisor: Column) -> Column:
    """Divide as doubles, returning null if the divisor's magnitude is below ``MIN_DIVISOR``."""
    divisor = divisor.cast("double")
    return F.when(F.abs(divisor) >= MIN_DIVISOR, dividend.cast("double") / divisor)


def nan_as_null(value: Column) -> Column:
    """Replace NaN with null, so that aggregates skip it like any other missing value."""
    return F.when(~F.isnan(value), value)


def is_floating(field: StructField) -> bool:
    """Check whether a field has a floating-point type and can therefore hold NaN."""
    return isinstance(field.dataType, DoubleType | FloatType)


def field_nan_as_null(field: StructField) -> Column:
    """Return the column for ``field``, replacing NaN with null if it is floating-point."""
    return nan_as_null(named(field.name)) if is_floating(field) else named(field.name)


def weighted_sum(weights: Mapping[str, Number]) -> Column:
    """Return the weighted sum of the named columns, or null if any of them is null."""
    return sum(
        (named(name) * F.lit(weight) for name, weight in weights.items()), F.lit(0)
    )


def bin_by_lower_edges(
    value: Column, lower_edges: Mapping[str, Number], below: Number | None = None
) -> Column:
    """Return the bin label for ``value``, using inclusive lower edges.

    Values under the lowest edge return null, as do values at or above the optional upper bound ``below``.
    """
    bins_descending = sorted(
        lower_edges.items(), key=lambda item: item[1], reverse=True
    )
    label = F.coalesce(*(F.when(value >= edge, name) for name, edge in bins_descending))
    return label if below is None else F.when(value < below, label)


def bin_by_upper_edges(
    value: Column, upper_edges: Sequence[Number | None], labels: Sequence[str]
) -> Column:
    """Return the label of the first bin whose upper edge is at least ``value``, falling back to the last label."""
    bounded_bins = [
        F.when(value <= edge, label)
        for edge, label in zip(upper_edges, labels[:-1], strict=True)
    ]
    return F.coalesce(*bounded_bins, F.when(value.isNotNull(), labels[-1]))
