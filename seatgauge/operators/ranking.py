"""Exact ranks, running totals and percentiles within groups of any size.

A window partitioned by group processes each group in a single task, and one country may hold most of the data.
Each group is therefore range-partitioned into ordered slices. Slices are summed in parallel, and only one total
per slice goes through the group-level window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatgauge.functions.flights import serialize_key
from seatgauge.operators.keyed import null_safe_join
from seatgauge.runtime import materialize_lookup_table, materialize

# Log-scale histogram bands per power of two. The full range of positive doubles spans about 34,000 bands.
BANDS_PER_DOUBLING = 16


def add_range_slices(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Range-partition into evenly sized slices and add a ``slice`` id, non-decreasing in each group's sort order.

    Spark samples the range boundaries, so the result is materialized to keep them the same for every consumer.
    """
    return materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "slice", F.spark_partition_id()
        )
    )


def add_running_totals(
    sliced: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight_col: str,
) -> DataFrame:
    """Add the exclusive running total, inclusive running total and overall total of ``weight_col`` per group.

    ``<weight_col>_before`` sums strictly earlier rows, ``<weight_col>_through`` also includes the current row and
    its ties, and ``<weight_col>_total`` sums the whole group. ``sliced`` must come from ``add_range_slices`` with
    the same ordering and the same or a coarser grouping.
    """
    slice_totals = sliced.groupBy(*group_cols, "slice").agg(
        F.sum(weight_col).alias("part_sum")
    )
    group_window = Window.partitionBy(*group_cols)
    offsets = slice_totals.select(
        serialize_key([*group_cols, "slice"]).alias("_part"),
        (
            F.sum("part_sum").over(group_window.orderBy("slice")) - F.col("part_sum")
        ).alias("_offset"),
        F.sum("part_sum").over(group_window).alias(f"{weight_col}_total"),
    )
    slice_window = Window.partitionBy("_part").orderBy(*order_cols)
    ties_window = slice_window.rangeBetween(Window.currentRow, Window.currentRow)
    running_total = F.col("_offset") + F.sum(weight_col).over(slice_window)
    return (
        sliced.withColumn("_part", serialize_key([*group_cols, "slice"]))
        .join(offsets, "_part")
        .withColumns(
            {
                f"{weight_col}_before": running_total
                - F.sum(weight_col).over(ties_window),
                f"{weight_col}_through": running_total,
            }
        )
        .drop("_part", "_offset")
    )


def add_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows from 1, ascending by ``order_cols`` with nulls first. The ordering must have no ties."""
    with_totals = add_running_totals(
        add_range_slices(df, group_cols, order_cols).withColumn("one", F.lit(1)),
        group_cols,
        order_cols,
        "one",
    )
    return with_totals.select(*df.columns, (F.col("one_before") + 1).alias(output_col))


def rank_distinct_values(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight: Column | None = None,
) -> DataFrame:
    """Return each group's distinct ``order_cols`` values, with ``copies``, ``copies_before`` and ``copies_total``.

    Group the result and aggregate it with ``value_at`` or ``exact_percentile``.
    """
    value_counts = df.groupBy(*group_cols, *order_cols).agg(
        F.sum(F.lit(1) if weight is None else weight).alias("copies")
    )
    return add_running_totals(
        add_range_slices(value_counts, group_cols, order_cols),
        group_cols,
        order_cols,
        "copies",
    )


def rank_upper_tail(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight: Column,
    min_quantile: float,
) -> DataFrame:
    """Rank a positive ``value_col`` like ``rank_distinct_values``, for quantiles at or above ``min_quantile`` only.

    A log-scale histogram gives a lower bound for these quantiles. Smaller values are clipped to it, so they keep
    their weight but are shuffled and sorted as a single value. ``df`` must be materialized.
    """
    band = F.rint(F.log2(value_col) * BANDS_PER_DOUBLING)
    histogram = df.groupBy(*group_cols, band).agg(
        F.min(value_col).alias("lowest"), F.sum(weight).alias("copies")
    )
    group_window = Window.partitionBy(*group_cols)
    weight_sum = F.sum("copies")
    weight_before = weight_sum.over(group_window.orderBy("lowest")) - F.col("copies")
    cumulative_histogram = histogram.withColumns(
        {"copies_before": weight_before, "copies_total": weight_sum.over(group_window)}
    )
    lower_bounds = cumulative_histogram.groupBy(*group_cols).agg(
        value_at("lowest", percentile_position(min_quantile)).alias("_floor")
    )
    clipped = F.when(F.col(value_col) < F.col("_floor"), F.col("_floor")).otherwise(
        F.col(value_col)
    )
    return rank_distinct_values(
        null_safe_join(
            df, materialize_lookup_table(lower_bounds), group_cols
        ).withColumn(value_col, clipped),
        group_cols,
        [value_col],
        weight,
    )


def value_at(value_col: str, position: Column) -> Column:
    """Aggregate ``rank_distinct_values`` output to the value at zero-based index ``floor(position)``."""
    return F.max_by(
        value_col, F.when(F.col("copies_before") <= position, F.col("copies_before"))
    )


def percentile_position(quantile: float) -> Column:
    """Return the zero-based, possibly fractional position of ``quantile`` in ``rank_distinct_values`` output."""
    return quantile * (F.col("copies_total") - 1)


def exact_percentile(value_col: str, quantile: float) -> Column:
    """Aggregate ``rank_distinct_values`` output to a percentile, interpolating between the two nearest values."""
    position = percentile_position(quantile)
    lower = value_at(value_col, position)
    upper = value_at(value_col, F.ceil(position))
    return lower + F.max(position - F.floor(position)) * (upper - lower)
