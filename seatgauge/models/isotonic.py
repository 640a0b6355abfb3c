"""Isotonic regression per route: a non-decreasing mapping from fare to load factor.

Uses the pool adjacent violators algorithm (PAVA), whose result does not depend on merge order. Each range
partition (``slice``) of a route's prices is pooled in its own task, and only pools that violate monotonicity
across slices are merged afterwards. If there are too many for one task, they are first split into segments
(``stretch``) at prices where the fit is guaranteed to increase.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatgauge.operators.keyed import union_all
from seatgauge.operators.ranking import add_range_slices, add_running_totals
from seatgauge.runtime import (
    materialize_lookup_table,
    materialize,
    register_module_by_value,
)

register_module_by_value(__name__)

ROUTE = ("country", "route")
STRETCH = (*ROUTE, "stretch")

POOLS_PER_TASK = 500_000
# Relative tolerance: a shortfall below this fraction of a segment's load factor sum is rounding error.
ROUNDING = 1e-14

POOLED_SCHEMA = (
    "country string, route string, slice int, price double, row_count bigint, mean_lf double, "
    "pool double, fitted_lf double"
)


def fit_isotonic_curves(priced_df: DataFrame) -> DataFrame:
    """Return ``row_count``, ``mean_lf`` and the isotonic ``fitted_lf`` per country, route and distinct ``price``."""
    prices = priced_df.groupBy(*ROUTE, "price").agg(
        F.count("*").alias("row_count"), F.avg("lf").alias("mean_lf")
    )
    slices = add_range_slices(prices, ROUTE, ["price"]).groupBy(*ROUTE, "slice")
    pooled = materialize(slices.applyInPandas(_pool_violators, POOLED_SCHEMA))
    pools = pooled.groupBy(*ROUTE, "slice", F.col("pool").alias("price")).agg(
        F.sum("row_count").alias("row_count"), F.max("fitted_lf").alias("mean_lf")
    )
    fitted = _fit_segments(_find_violating_pools(pools))
    pool_fits = fitted.select(
        *ROUTE, F.col("price").alias("pool"), F.col("fitted_lf").alias("merged_lf")
    )
    merged = pooled.join(pool_fits, [*ROUTE, "pool"], "left")
    return merged.withColumn("fitted_lf", F.coalesce("merged_lf", "fitted_lf")).drop(
        "slice", "pool", "merged_lf"
    )


def _find_violating_pools(pools: DataFrame) -> DataFrame:
    """Drop pools that are already final: those with a mean above all earlier slices and below all later ones."""
    window = Window.partitionBy(*ROUTE).orderBy("slice")
    slices = pools.groupBy(*ROUTE, "slice").agg(
        F.min("mean_lf").alias("low"), F.max("mean_lf").alias("high")
    )
    lower_bound = F.max("high").over(window.rowsBetween(Window.unboundedPreceding, -1))
    upper_bound = F.min("low").over(
        window.orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)
    )
    bounds = slices.select(
        *ROUTE, "slice", lower_bound.alias("floor"), upper_bound.alias("ceiling")
    )
    return pools.join(bounds, [*ROUTE, "slice"]).where(
        "mean_lf <= floor OR mean_lf >= ceiling"
    )


def _fit_segments(pools: DataFrame) -> DataFrame:
    """Each pool's ``fitted_lf``. A stretch is cut until it fits a task, or has no cut and so is level throughout."""
    keys, results = list(STRETCH), []
    lf_sum = F.sum(F.col("row_count") * F.col("mean_lf"))
    agg_exprs = (
        F.count("*").alias("pools"),
        lf_sum.alias("load"),
        (lf_sum / F.sum("row_count")).alias("level"),
    )
    pools = materialize(pools.withColumn("stretch", F.lit(-math.inf)))
    while True:
        oversized = materialize_lookup_table(
            pools.groupBy(keys).agg(*agg_exprs).where(F.col("pools") > POOLS_PER_TASK)
        )
        results.append(
            pools.join(oversized, keys, "anti")
            .groupBy(keys)
            .applyInPandas(_pool_violators, POOLED_SCHEMA)
        )
        if oversized.isEmpty():
            return union_all(df.select(*ROUTE, "price", "fitted_lf") for df in results)
        remaining = pools.join(oversized, keys)
        with_splits = remaining.join(
            materialize_lookup_table(_find_split_points(remaining)), keys, "left"
        )
        results.append(
            with_splits.where("cut IS NULL").withColumnRenamed("level", "fitted_lf")
        )
        resegmented = with_splits.where("cut IS NOT NULL").withColumn(
            "stretch", F.expr("if(price < cut, stretch, cut)")
        )
        pools = materialize(resegmented.select(pools.columns))


def _find_split_points(pools: DataFrame) -> DataFrame:
    """Return the price, if any, at which each segment's fit rises above the segment mean (``level``).

    This is the price that maximises the cumulative shortfall of the lower-priced pools relative to the mean.
    """
    with_shortfall = pools.withColumn(
        "shortfall", F.col("row_count") * (F.col("level") - F.col("mean_lf"))
    )
    running_totals = add_running_totals(with_shortfall, STRETCH, ["price"], "shortfall")
    candidates = running_totals.where(
        F.col("shortfall_before") > ROUNDING * F.abs("load")
    )
    return candidates.groupBy(*STRETCH).agg(
        F.max(F.struct("shortfall_before", "price"))["price"].alias("cut")
    )


def _pool_violators(prices: pd.DataFrame) -> pd.DataFrame:
    """Run PAVA, adding each price's ``pool`` (identified by its lowest price) and the pool mean as ``fitted_lf``."""
    prices = prices.sort_values("price")[
        [*ROUTE, "slice", "price", "row_count", "mean_lf"]
    ]
    pools: list[tuple[int, int, float]] = []
    for start, (weight, mean) in enumerate(zip(prices["row_count"], prices["mean_lf"])):
        while pools and pools[-1][2] >= mean:
            start, prev_weight, prev_mean = pools.pop()
            mean = (prev_weight * prev_mean + weight * mean) / (prev_weight + weight)
            weight += prev_weight
        pools.append((start, weight, mean))
    starts, _, means = map(np.array, zip(*pools))
    lengths = np.diff(starts, append=len(prices))
    return prices.assign(
        pool=prices["price"].to_numpy()[starts].repeat(lengths),
        fitted_lf=means.repeat(lengths),
    )
