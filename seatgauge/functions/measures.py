"""Column expressions for prices and load factors."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity. Nulls propagate."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), value)


def has_no_null(values: Column) -> Column:
    """Check that an array of doubles is non-empty and contains no nulls. Avoids lambdas so that codegen applies.

    When the search value is absent, ``array_contains`` returns null if and only if the array contains a null.
    Only arrays that contain the search value (negative infinity) need to be sorted.
    """
    contains_neg_inf = F.array_contains(values, -math.inf)
    first_sorted_not_null = F.get(F.sort_array(values), 0).isNotNull()
    return (
        F.when(~contains_neg_inf, F.size(values) > 0)
        .when(contains_neg_inf, first_sorted_not_null)
        .otherwise(False)
    )


def has_finite_range(values: Column) -> Column:
    """Check that all non-null array elements are finite, without using a lambda. Return null if there are none."""
    return is_finite(F.array_min(values)) & is_finite(F.array_max(values))


def highest_price_per_day(day_column: str, num_days: int) -> Column:
    """Aggregate into an array of the maximum ``price`` for each ``day_column`` value from 0 to ``num_days`` - 1.

    Days with no rows yield null, and days with only null prices yield negative infinity. The aggregation buffer
    has a fixed size, so no sort is needed.
    """
    max_price_exprs = [
        f"max(if({day_column} = {day}, coalesce(price, double('-inf')), null))"
        for day in range(num_days)
    ]
    return F.expr(f"array({', '.join(max_price_exprs)})")


def load_factor(booked: Column, capacity: Column) -> Column:
    """Return booked seats divided by capacity (``lf``), or 0 unless capacity is positive. The result may exceed 1."""
    return F.when(capacity > 0, booked / capacity).otherwise(0.0)


def round_prediction(estimate: Column) -> Column:
    """Round an estimate to a whole percent for publishing, using half-even rounding and no clipping."""
    return F.rint(estimate * 100) / 100


def mean_absolute_error(prediction: str, label: str = "lf") -> Column:
    """Return an aggregate expression for the mean absolute difference between two columns."""
    return F.avg(F.abs(F.col(prediction) - F.col(label)))


def array_sum(values: Column | str) -> Column:
    """Sum an array of doubles, returning 0 for an empty array."""
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)
