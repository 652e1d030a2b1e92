"""Column expressions for monetary amounts, volumes and scores.

Amounts and volumes remain decimals until final output, so totals do not depend on the order in
which partitions are aggregated.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    format_number,
    get,
    lit,
    regexp_replace,
    sort_array,
    try_divide,
    try_mod,
    when,
)
from pyspark.sql.internal import InternalFunction

from forecourt.functions.columns import ColumnOrName, as_column

EXACT_MONEY = "decimal(38,4)"
EXACT_LITRES = "decimal(38,12)"

# Display styles: prefix, factor, decimal places, suffix.
_FORMAT_STYLES = {
    "whole": ("", 1, 0, ""),
    "dollars": ("$", 1, 0, ""),
    "percent_1": ("", 100, 1, "%"),
    "percent_2": ("", 100, 2, "%"),
    "score_2": ("", 1, 2, ""),
    "score_4": ("", 1, 4, ""),
}


def whole_units(hundredths: ColumnOrName) -> Column:
    """Convert cents or hundredths of a litre to whole units. Decimal inputs remain exact."""
    return as_column(hundredths) * lit(Decimal("0.01"))


def from_hundredths(hundredths: ColumnOrName) -> Column:
    """Convert cents or hundredths of a litre to whole units, cast to double."""
    return whole_units(hundredths).cast("double")


def sum_or_zero(values: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the values that satisfy ``where``, returning 0 if there are none."""
    filtered = values if where is None else when(where, as_column(values))
    return coalesce(F.sum(filtered), lit(0))


def mean(values: ColumnOrName) -> Column:
    """Compute the unrounded mean. Spark's ``avg`` keeps only four extra places for decimals."""
    return ratio(F.sum(values), count(values))


def nth_smallest(values: ColumnOrName, n: int) -> Column:
    """Return the ``n``-th smallest of a group's non-null values, counting duplicates.

    Buffers at most ``n`` values per group. This uses the bounded heap behind Spark's pandas API,
    which is not exposed in ``pyspark.sql.functions``.
    """
    smallest = InternalFunction.collect_top_k(as_column(values), n, reverse=True)
    return get(sort_array(smallest), n - 1)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning 0 if the denominator is 0 or either input is null."""
    return coalesce(ratio(numerator, denominator), lit(0.0))


def price_per_litre(amount: ColumnOrName, litres: ColumnOrName) -> Column:
    """Return the unit price rounded half away from zero to two places, or null for zero litres.

    Decimal division implicitly rounds to six places, so double rounding would turn 1.0049996 into
    1.01. Subtracting the remainder first truncates the quotient to three places instead.
    """
    amount = as_column(amount).cast("decimal(24,4)")
    litres = as_column(litres).cast("decimal(32,14)")
    remainder = try_mod(amount, litres * lit(Decimal("0.001")))
    return F.round(try_divide(amount - remainder, litres), 2).cast("double")


def is_multiple_of_ten_units(cents: ColumnOrName) -> Column:
    """Check whether an amount is a multiple of ten, i.e. ends in ``0.00`` at two decimal places."""
    return as_column(cents).cast("decimal(18,2)") % 10 == 0


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return when(F.abs(value.cast("double")) < float("inf"), value)


def format_measure(value: ColumnOrName, style: str) -> Column:
    """Format a number for display with thousands separators and half-even rounding.

    ``style`` is ``whole``, ``dollars``, ``percent_1``, ``percent_2``, ``score_2`` or ``score_4``;
    the digit is the number of decimal places. Percent styles expect a fraction from 0 to 1.
    """
    if style not in _FORMAT_STYLES:
        raise ValueError(
            f"unknown style {style!r}; choose from {', '.join(_FORMAT_STYLES)}"
        )
    prefix, factor, decimal_places, suffix = _FORMAT_STYLES[style]
    formatted = format_number(as_column(value) * factor, decimal_places)
    without_negative_zero = regexp_replace(formatted, r"^-(?=[0.]+$)", "")
    return concat(lit(prefix), without_negative_zero, lit(suffix))
