"""Interval operations: group consecutive dates into runs (gaps and islands), and join on overlapping ranges."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatgauge.operators.keyed import group_window
from seatgauge.operators.skew import salted_left_join


@dataclass(frozen=True)
class Overlap:
    """One dimension of a range join: inclusive integer bounds for each side, and the bin ``width``.

    Choose a width near the typical interval length: narrower bins replicate more rows, and wider ones compare more pairs.
    """

    left: tuple[Column, Column]
    right: tuple[Column, Column]
    width: int

    def bin_of(self, value: Column) -> Column:
        """Return the lower bound of the bin containing ``value``."""
        return value.cast("long") - F.pmod(value, F.lit(self.width))

    def bins_of(self, start: Column, end: Column) -> Column:
        """Return the bins that an interval spans, or null if either bound is null or ``end`` precedes ``start``."""
        return F.when(
            start <= end,
            F.sequence(self.bin_of(start), self.bin_of(end), F.lit(self.width)),
        )


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], date_col: str, *aggregates: Column
) -> DataFrame:
    """Return one row per key and maximal run of consecutive dates, with ``first_day``, ``last_day`` and ``aggregates``.

    Assumes at most one row per key and date. The date minus the row number is then constant within a run.
    """
    run_id = F.unix_date(date_col) - F.row_number().over(
        group_window(keys).orderBy(date_col)
    )
    bounds = F.min(date_col).alias("first_day"), F.max(date_col).alias("last_day")
    return (
        df.withColumn("_run", run_id)
        .groupBy(*keys, "_run")
        .agg(*bounds, *aggregates)
        .drop("_run")
    )


def overlap_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], *overlaps: Overlap
) -> DataFrame:
    """Inner join rows with equal ``keys`` whose intervals overlap in every given dimension.

    Rows are exploded into the bins they span and joined on keys and bins. A pair may match in several bins, but is
    kept only in the bin where its overlap starts, so no deduplication is needed. Skewed bins on the left are salted;
    that side is read twice and should be materialized. Null keys and bounds never match. The two sides must have no
    columns in common other than the join keys.
    """
    bin_cols = [f"_bin{index}" for index in range(len(overlaps))]
    conditions = []
    for bin_col, overlap in zip(bin_cols, overlaps):
        left = left.withColumn(bin_col, F.explode(overlap.bins_of(*overlap.left)))
        right = right.withColumn(bin_col, F.explode(overlap.bins_of(*overlap.right)))
        start = F.greatest(overlap.left[0], overlap.right[0])
        end = F.least(overlap.left[1], overlap.right[1])
        conditions += [start <= end, overlap.bin_of(start) == F.col(bin_col)]
    pairs = salted_left_join(
        left,
        right.withColumn("_is_match", F.lit(True)),
        [*keys, *bin_cols],
        *conditions,
    )
    return pairs.where("_is_match").drop("_is_match", *bin_cols)
