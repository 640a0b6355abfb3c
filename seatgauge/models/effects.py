"""Additive effects of calendar and route on load factor, fitted by backfitting.

A backfitting step needs only each level's mean label and its co-occurrence counts with the levels of the other
factors. A single aggregation computes these statistics, whose size depends on factor cardinality rather than
row count, and all iterations reuse them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatgauge.runtime import register_module_by_value

register_module_by_value(__name__)

FACTORS = ("ap", "route", "day", "departure_hour", "month")
ITERATIONS = 20

EFFECT_SCHEMA = "country string, factor string, level string, row_count bigint, raw_lf double, adjusted_lf double"


def compute_factor_effects(
    labelled_df: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Return the mean ``lf`` per country, factor and level, both raw and adjusted for the other factors."""
    grouping_sets = [("country", *pair) for pair in combinations(FACTORS, 2)]
    level_cols = [
        F.when(
            F.grouping(name) == 0,
            F.struct(
                F.lit(name).alias("factor"), F.col(name).cast("string").alias("level")
            ),
        )
        for name in FACTORS
    ]
    aggregated = labelled_df.groupingSets(grouping_sets, "country", *FACTORS).agg(
        F.array_compact(F.array(*level_cols)).alias("pair"),
        F.count("*").alias("rows"),
        F.sum("lf").alias("lf_sum"),
    )
    pair_cols = [
        F.col("pair")[side][field].alias(f"{field}_{side}")
        for side in (0, 1)
        for field in ("factor", "level")
    ]
    counts = aggregated.select("country", *pair_cols, "rows", "lf_sum")
    return counts.groupBy("country").applyInPandas(
        lambda pdf: _backfit(pdf, iterations), EFFECT_SCHEMA
    )


def _backfit(pairs: pd.DataFrame, iterations: int) -> pd.DataFrame:
    factor_levels = [
        *zip(pairs["factor_0"], pairs["level_0"]),
        *zip(pairs["factor_1"], pairs["level_1"]),
    ]
    level_to_id = {level: idx for idx, level in enumerate(dict.fromkeys(factor_levels))}
    level_ids = np.array([level_to_id[level] for level in factor_levels])
    paired_level_ids = np.roll(level_ids, len(pairs))
    pair_counts = np.tile(pairs["rows"], 2)
    lf_sums = np.tile(pairs["lf_sum"], 2)

    # Each row is counted towards its level once per other factor, so divide out the repeats.
    row_counts = np.bincount(level_ids, pair_counts) / (len(FACTORS) - 1)
    raw_lf = np.bincount(level_ids, lf_sums) / np.bincount(level_ids, pair_counts)
    mean = lf_sums.sum() / pair_counts.sum()
    result = pd.DataFrame(list(level_to_id), columns=["factor", "level"])
    effects = np.zeros(len(level_to_id))
    for factor in FACTORS * iterations:
        other_effects = (
            np.bincount(level_ids, pair_counts * effects[paired_level_ids]) / row_counts
        )
        effects = np.where(
            result["factor"] == factor, raw_lf - mean - other_effects, effects
        )
    return result.assign(
        country=pairs["country"].iloc[0],
        row_count=row_counts.astype("int64"),
        raw_lf=raw_lf,
        adjusted_lf=mean + effects,
    )
