"""Numeric column helpers that handle null, NaN and infinite values.

Spark sorts NaN above infinity, so a plain ``value > 0`` is true for both. The predicates here
reject them. Like any comparison, they return null for null input.
"""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def nan_to_null(value: ColumnOrName) -> Column:
    return F.nanvl(value, F.lit(None).cast("double"))


def is_finite(value: ColumnOrName) -> Column:
    return F.abs(value) < math.inf


def is_finite_positive(*values: ColumnOrName) -> Column:
    """Return whether every value is positive and finite."""
    return all_of(
        (column > 0) & (column < math.inf) for column in map(as_column, values)
    )


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_true(conditions: Iterable[Column]) -> Column:
    """Return whether any condition is true. Never null, so it and its negation cover all rows."""
    return reduce(operator.or_, conditions).eqNullSafe(True)


def sum_columns(values: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return reduce(operator.add, values)


def divide_if_positive(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio, or null where a non-positive denominator would make it misleading."""
    return F.when(as_column(denominator) > 0, F.try_divide(numerator, denominator))


def clamp(value: ColumnOrName, limit: float) -> Column:
    """Clamp the value to ``[-limit, limit]``, returning null for null and NaN."""
    number = nan_to_null(value)
    return F.when(F.abs(number) > limit, F.signum(number) * limit).otherwise(number)


def array_median(values: ColumnOrName) -> Column:
    """Return the median of a short, null-free array, averaging the middle two for even sizes."""
    sorted_values = F.sort_array(values)
    midpoint = (F.size(values) - 1) / 2
    lower_idx = F.floor(midpoint).cast("int")
    upper_idx = F.ceil(midpoint).cast("int")
    return F.get(sorted_values, lower_idx) / 2 + F.get(sorted_values, upper_idx) / 2


def mid_price() -> Column:
    """Return a bar's high-low midpoint, which historical P/E ratios use instead of the close."""
    return (F.col("high") + F.col("low")) / 2
