"""Numeric expressions that are deterministic regardless of partitioning.

Rounded values feed thresholds such as the health tiers, so sums and means use decimal arithmetic.
Ties always round away from zero (HALF_UP), and division by zero returns null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide

from tallyhouse.functions import ColumnOrName, as_column

MONEY_TOTAL_TYPE = "decimal(38,2)"
SECONDS_PER_HOUR = 3600


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator` as an unrounded double."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 1
) -> Column:
    """Return a rounded percentage. Divides as doubles before multiplying, so 23 of 80 is 28.7."""
    return F.round(ratio(numerator, denominator) * 100, scale)


def exact_mean(total: ColumnOrName, count: ColumnOrName, scale: int) -> Column:
    """Divide an integer or decimal total by a count, rounding without floating-point error."""
    # These precisions give the quotient a scale of 14; a wider total would cut it to as low as 6.
    quotient = try_divide(
        as_column(total).cast("decimal(26,2)"), as_column(count).cast("decimal(19,0)")
    )
    return F.round(quotient, scale).cast("double")


def as_decimal(rounded_value: ColumnOrName) -> Column:
    """Cast a double already rounded to at most two places to its exact decimal value."""
    return as_column(rounded_value).cast("decimal(18,2)")


def mean_of_rounded(rounded_value: ColumnOrName) -> Column:
    """Aggregate function: return the unrounded mean of already rounded doubles, ignoring nulls."""
    return ratio(F.sum(as_decimal(rounded_value)), F.count(rounded_value))


def sum_money(amount: ColumnOrName) -> Column:
    """Aggregate function: return the exact sum of monetary amounts, or 0 if there are none."""
    return coalesce(
        F.sum(as_column(amount).cast(MONEY_TOTAL_TYPE)), lit(0).cast(MONEY_TOTAL_TYPE)
    )


def seconds_to_hours(seconds: ColumnOrName) -> Column:
    """Convert seconds to hours, rounded to two decimals (3618 gives 1.01). Null is treated as 0."""
    # Integer division is exact, and far cheaper per row than decimal division.
    half_hundredths = _integer_divide(
        coalesce(seconds, lit(0)), SECONDS_PER_HOUR // 200
    )
    return (half_hundredths - _integer_divide(half_hundredths, 2)) / 100


def _integer_divide(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))
