"""Booking curve outlier detection based on k-nearest-neighbour distances.

Identical curves, such as those of full charters, are deduplicated before the search, and their flights share the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatgauge.functions.flights import OWN_FLIGHT_KEY, serialize_key
from seatgauge.operators.neighbours import NeighbourIndex, SearchSpec
from seatgauge.operators.ranking import (
    exact_percentile,
    percentile_position,
    rank_upper_tail,
    value_at,
)
from seatgauge.operators.skew import salted_left_join
from seatgauge.runtime import (
    MAX_BROADCAST_KEYS,
    broadcast_if_small,
    materialize_lookup_table,
    materialize,
    register_module_by_value,
)
from seatgauge.settings import OUTLIER_MEASURES, OutlierSettings

register_module_by_value(__name__)

BY_COUNTRY = ("country",)

# A score must exceed the threshold by more than this, so that rounding error alone cannot flag an outlier.
THRESHOLD_MARGIN = 1e-9
# Each refinement pass multiplies the fraction of top upper bounds that are scored exactly by this factor.
CANDIDATE_GROWTH_FACTOR = 4

# Maximum relative error by which an estimated score may exceed the exact score.
ESTIMATE_TOLERANCE = 0.09

FindNearest = Callable[[DataFrame, SearchSpec], DataFrame]


def compute_neighbour_distances(
    curves: DataFrame, settings: OutlierSettings
) -> DataFrame:
    """Return each flight's number of ``neighbours`` and the mean, median and largest distance to them."""
    unique_curves = _distinct_curves(curves, BY_COUNTRY)
    distance_cols = [f"{measure}_distance" for measure in OUTLIER_MEASURES]
    schema = ", ".join(
        ["neighbours bigint", *(f"{name} double" for name in distance_cols)]
    )
    distance_stats = _build_index(unique_curves, settings).nearest(
        unique_curves, SearchSpec(settings.neighbours + 1, schema, _report_measures)
    )
    return _join_results_to_flights(
        curves, distance_stats, ["neighbours", *distance_cols]
    )


def flag_outliers(curves: DataFrame, settings: OutlierSettings) -> DataFrame:
    """Return each flight's exact ``score``, its country's ``threshold`` and ``is_outlier``."""
    unique_curves = _distinct_curves(curves, BY_COUNTRY)
    labelled = _label_with_exact_scores(
        unique_curves, _build_index(unique_curves, settings), BY_COUNTRY, settings
    )
    return _join_results_to_flights(
        curves, labelled, ["score", "threshold", "is_outlier"]
    )


def drop_outlier_flights(
    curves: DataFrame, settings: OutlierSettings, group_cols: Sequence[str] = BY_COUNTRY
) -> DataFrame:
    """Drop the flights that ``flag_outliers`` would flag, using a cheaper search."""
    return find_inliers_and_thresholds(curves, settings, group_cols)[0]


def find_inliers_and_thresholds(
    curves: DataFrame, settings: OutlierSettings, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the inlier flights and each group's ``threshold``.

    An approximate search within a curve's own cell gives an upper bound on its score. Only the few curves whose
    bound is near or above the threshold need an exact search that includes other cells.
    """
    unique_curves = _distinct_curves(curves, group_cols)
    index = _build_index(unique_curves, settings)
    if index.splits:
        upper_bound = F.when(F.col("reach") < math.inf, F.col("score")).otherwise(
            math.inf
        )
        in_cell_scores = index.nearest_in_own_cell(
            unique_curves, replace(_make_score_search(settings), rough=True)
        )
        score_bounds = in_cell_scores.withColumns(
            {"score": upper_bound, "is_exact": F.lit(False)}
        )
        labelled = _refine_top_scores(
            score_bounds, index.nearest_within_reach, group_cols, settings
        )
    else:
        labelled = _label_with_exact_scores(unique_curves, index, group_cols, settings)
    return (
        _drop_labelled_outliers(curves, labelled, group_cols),
        labelled.select(*group_cols, "threshold").distinct(),
    )


def drop_new_outliers(
    new_curves: DataFrame,
    reference_curves: DataFrame,
    thresholds: DataFrame,
    settings: OutlierSettings,
) -> DataFrame:
    """Drop the flights in ``new_curves`` whose score against ``reference_curves`` exceeds the given ``thresholds``.

    ``reference_curves`` must include the new curves. The neighbour search runs only for the new flights.
    """
    index = _build_index(_distinct_curves(reference_curves, BY_COUNTRY), settings)
    scored = index.nearest(
        _distinct_curves(new_curves, BY_COUNTRY), _make_score_search(settings)
    )
    return _drop_labelled_outliers(
        new_curves, add_outlier_labels(scored, thresholds, BY_COUNTRY), BY_COUNTRY
    )


def estimate_outliers(curves: DataFrame, settings: OutlierSettings) -> DataFrame:
    """Return each flight's estimated ``score`` and exact ``is_outlier`` flag.

    The search prunes cells that could only contain a marginally closer neighbour, so each score is an upper bound
    with a relative error of at most ``ESTIMATE_TOLERANCE``. The few curves near or above the threshold are then
    rescored exactly.
    """
    unique_curves = _distinct_curves(curves, BY_COUNTRY)
    index = _build_index(unique_curves, settings)
    estimated = index.nearest(
        unique_curves,
        replace(_make_score_search(settings), tolerance=ESTIMATE_TOLERANCE),
    )
    labelled = _refine_top_scores(
        estimated.withColumn("is_exact", F.lit(False)),
        index.nearest,
        BY_COUNTRY,
        settings,
    )
    return _join_results_to_flights(curves, labelled, ["score", "is_outlier"])


def add_outlier_labels(
    scored: DataFrame, cutoffs: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Join each group's cutoffs and set ``is_outlier`` where the score exceeds the group's ``threshold``."""
    exceeds_threshold = F.col("score") - F.col("threshold") > THRESHOLD_MARGIN
    with_cutoffs = scored.join(materialize_lookup_table(cutoffs), list(group_cols))
    return with_cutoffs.withColumn(
        "is_outlier", F.coalesce(exceeds_threshold, F.lit(False))
    )


def _drop_labelled_outliers(
    curves: DataFrame, labelled: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Anti-join ``curves`` against the labelled outliers.

    Curves are joined on their hash, then checked for equality with an ordering comparison. Using the arrays directly
    as join keys would require evaluating a lambda on each one first.
    """
    outliers = (
        labelled.where("is_outlier")
        .select(*group_cols, "vector")
        .toDF(*[f"_{name}" for name in group_cols], "_odd")
    )
    join_conditions = [
        F.xxhash64("curve") == F.xxhash64("_odd"),
        F.col("curve").between(F.col("_odd"), F.col("_odd")),
    ]
    join_conditions += [F.col(name) == F.col(f"_{name}") for name in group_cols]
    inliers = curves.join(materialize_lookup_table(outliers), join_conditions, "anti")
    return inliers.select(*dict.fromkeys([*group_cols, "curve", *curves.columns]))


def _distinct_curves(curves: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Deduplicate to one search query per group and curve, with its count of ``flights``."""
    curve_counts = curves.groupBy(*group_cols, F.col("curve").alias("vector")).agg(
        F.count("*").alias("flights")
    )
    return materialize(
        curve_counts.withColumns(
            {"group": serialize_key(group_cols), "id": F.monotonically_increasing_id()}
        )
    )


def _build_index(unique_curves: DataFrame, settings: OutlierSettings) -> NeighbourIndex:
    """Build an index with one point per flight, capped at k per curve because a search returns at most k points.

    Point ids are derived from the curve, so a group's cells do not depend on any other group.
    """
    k = settings.neighbours + 1
    points = unique_curves.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.least("flights", F.lit(k))))
    )
    return NeighbourIndex.build(
        points.withColumn("id", F.xxhash64("vector", "copy")),
        max(settings.cell_size, 4 * k),
    )


def _make_score_search(settings: OutlierSettings) -> SearchSpec:
    """Build the scoring search spec, with one extra neighbour because each curve also matches itself."""
    return SearchSpec(
        settings.neighbours + 1,
        "score double",
        partial(_report_score, settings.measure),
    )


def _join_results_to_flights(
    curves: DataFrame, curve_results: DataFrame, result_cols: Sequence[str]
) -> DataFrame:
    per_curve = curve_results.select(
        "country", F.col("vector").alias("curve"), *result_cols
    )
    return salted_left_join(curves, per_curve, ["country", "curve"]).select(
        *OWN_FLIGHT_KEY, *result_cols
    )


def _label_with_exact_scores(
    unique_curves: DataFrame,
    index: NeighbourIndex,
    group_cols: Sequence[str],
    settings: OutlierSettings,
) -> DataFrame:
    scored = materialize(index.nearest(unique_curves, _make_score_search(settings)))
    if index.splits:
        return add_outlier_labels(
            scored, _compute_cutoffs(scored, group_cols, settings.share), group_cols
        )
    # Spark's built-in percentile holds a group's scores in memory, which is safe as long as the group fits in one cell.
    threshold = F.percentile("score", 1 - settings.share, F.col("flights")).alias(
        "threshold"
    )
    return add_outlier_labels(
        scored, scored.groupBy(*group_cols).agg(threshold), group_cols
    )


def _compute_cutoffs(
    scored: DataFrame,
    group_cols: Sequence[str],
    outlier_fraction: float,
    candidate_fraction: float = 0.0,
) -> DataFrame:
    """Compute each group's ``threshold``, the lowest score it depends on, and the lowest candidate score."""
    ranked = rank_upper_tail(
        scored,
        group_cols,
        "score",
        F.col("flights"),
        1 - max(outlier_fraction, candidate_fraction),
    )
    return ranked.groupBy(*group_cols).agg(
        exact_percentile("score", 1 - outlier_fraction).alias("threshold"),
        value_at("score", percentile_position(1 - outlier_fraction)).alias(
            "lowest_deciding"
        ),
        value_at("score", percentile_position(1 - candidate_fraction)).alias(
            "lowest_suspect"
        ),
    )


def _refine_top_scores(
    score_bounds: DataFrame,
    find_nearest: FindNearest,
    group_cols: Sequence[str],
    settings: OutlierSettings,
) -> DataFrame:
    """Replace the highest upper bounds with exact scores until the threshold depends only on exact scores."""
    candidate_fraction = max(settings.share, 1 / settings.cell_size)
    while True:
        candidate_fraction = min(1.0, candidate_fraction * CANDIDATE_GROWTH_FACTOR)
        score_bounds = materialize(score_bounds)
        labelled = add_outlier_labels(
            score_bounds,
            _compute_cutoffs(
                score_bounds, group_cols, settings.share, candidate_fraction
            ),
            group_cols,
        )
        if labelled.where("NOT is_exact AND score >= lowest_deciding").isEmpty():
            return labelled
        candidates = labelled.where("NOT is_exact AND score >= lowest_suspect")
        score_bounds = _compute_exact_scores(
            score_bounds, candidates, find_nearest, settings
        )


def _compute_exact_scores(
    score_bounds: DataFrame,
    candidates: DataFrame,
    find_nearest: FindNearest,
    settings: OutlierSettings,
) -> DataFrame:
    exact_scores = find_nearest(
        candidates.drop("score"), _make_score_search(settings)
    ).select("id", F.struct("score").alias("exact"))
    is_rescored = F.col("exact").isNotNull()
    updates = {
        "score": F.when(is_rescored, F.col("exact.score")).otherwise(F.col("score")),
        "is_exact": is_rescored | F.col("is_exact"),
    }
    score_lookup = broadcast_if_small(materialize(exact_scores), MAX_BROADCAST_KEYS)
    return (
        score_bounds.join(score_lookup, "id", "left").withColumns(updates).drop("exact")
    )


def _aggregate_distances(distances: np.ndarray, measure: str) -> pa.Array:
    """Return the 'mean', 'median' or 'largest' of each row's ascending finite distances, or null if there are none."""
    row_indices = np.arange(len(distances))
    counts = np.isfinite(distances).sum(axis=1)
    if measure == "mean":
        values = distances.sum(axis=1, where=np.isfinite(distances)) / np.maximum(
            counts, 1
        )
    elif measure == "median":
        values = (
            distances[row_indices, (counts - 1) // 2]
            + distances[row_indices, counts // 2]
        ) / 2
    else:
        values = distances[row_indices, counts - 1]
    return pa.array(values, mask=counts == 0)


def _report_score(
    measure: str, distances: np.ndarray, _: np.ndarray
) -> dict[str, pa.Array]:
    return {"score": _aggregate_distances(distances[:, 1:], measure)}


def _report_measures(distances: np.ndarray, _: np.ndarray) -> dict[str, Sequence]:
    neighbour_distances = distances[:, 1:]
    measures = {
        f"{measure}_distance": _aggregate_distances(neighbour_distances, measure)
        for measure in OUTLIER_MEASURES
    }
    return {"neighbours": np.isfinite(neighbour_distances).sum(axis=1), **measures}
