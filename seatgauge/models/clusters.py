"""K-means clustering of booking curves, with deterministic initialisation for reproducible results.

MLlib's k-means does not accept initial centres and fits one group at a time. Here each pass over the curves
updates all countries, and only the centres are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatgauge.functions.flights import OWN_FLIGHT_KEY
from seatgauge.operators.neighbour_tasks import as_matrix
from seatgauge.operators.ranking import rank_distinct_values, value_at
from seatgauge.runtime import (
    collect_summary,
    materialize,
    register_module_by_value,
    create_local_df,
)
from seatgauge.sources.schemas import to_ddl

register_module_by_value(__name__)

CLUSTERS = 4
ITERATIONS = 20
# Distances within this tolerance are tied and resolve to the first centre. Distances below it are reported as 0.
DISTANCE_TIE = 1e-9
# Convergence tolerance: smaller centre shifts are floating-point noise caused by summation order.
SUMMATION_NOISE = 1e-13

Centres = Mapping[str, np.ndarray]


def fit_centres(
    curves: DataFrame, num_clusters: int = CLUSTERS, max_iterations: int = ITERATIONS
) -> DataFrame:
    """Return ``cluster``, ``centre`` and ``cluster_size`` per country, numbered from late-filling to early-filling."""
    curve_counts = materialize(
        curves.groupBy("country", "curve").agg(F.count("*").alias("flights"))
    )
    centres = _init_centres(curve_counts, num_clusters)
    new_centres, sizes = _update_centres(curve_counts, centres)
    for _ in range(max_iterations):
        if all(
            np.abs(new_centres[country] - centres[country]).max() < SUMMATION_NOISE
            for country in centres
        ):
            break
        centres = new_centres
        new_centres, sizes = _update_centres(curve_counts, centres)
    rows = [
        (country, cluster_idx + 1, centre, sizes.get((country, cluster_idx), 0))
        for country in centres
        for cluster_idx, centre in enumerate(centres[country])
    ]
    schema = "country string, cluster bigint, centre array<double>, cluster_size bigint"
    return create_local_df(curves.sparkSession, rows, schema)


def assign_clusters(curves: DataFrame, centres_df: DataFrame) -> DataFrame:
    """Assign each flight its nearest ``cluster`` from ``fit_centres``, with ``distance`` and ``cluster_size``."""
    centres_by_country: dict[str, list] = {}
    for row in sorted(collect_summary(centres_df)):
        centres_by_country.setdefault(row.country, []).append(row.centre)
    centres = {
        country: np.array(points) for country, points in centres_by_country.items()
    }
    flights = curves.select(*OWN_FLIGHT_KEY, "curve")
    schema = (
        f"{to_ddl(dict(flights.drop('curve').dtypes))}, cluster bigint, distance double"
    )
    assigned = flights.mapInArrow(partial(_label_batches, centres), schema)
    return assigned.join(centres_df, ["country", "cluster"]).select(
        *assigned.columns, "cluster_size"
    )


def _init_centres(curve_counts: DataFrame, num_clusters: int) -> Centres:
    """Sort curves by earliest load factor and return the median curve of each of ``num_clusters`` equal buckets."""
    with_sort_key = curve_counts.withColumn("earliest", F.element_at("curve", -1))
    ranked = rank_distinct_values(
        with_sort_key, ["country"], ["earliest", "curve"], F.col("flights")
    )
    positions = [
        F.col("copies_total") * (2 * bucket + 1) / (2 * num_clusters)
        for bucket in range(num_clusters)
    ]
    initial_centres = ranked.groupBy("country").agg(
        F.array(*[value_at("curve", position) for position in positions])
    )
    return {
        country: np.array(points)
        for country, points in collect_summary(initial_centres)
    }


def _update_centres(
    curve_counts: DataFrame, centres: Centres
) -> tuple[Centres, dict[tuple[str, int], int]]:
    """Run one k-means iteration and return the updated centres and the flight count of each cluster."""
    schema = "country string, place int, axis int, total double, flights bigint"
    partial_sums = curve_counts.mapInArrow(
        partial(_sum_batches, centres), schema
    ).groupBy("country", "place", "axis")
    new_centres = {country: points.copy() for country, points in centres.items()}
    sizes = {}
    for country, cluster_idx, axis, total, flight_count in collect_summary(
        partial_sums.sum("total", "flights")
    ):
        new_centres[country][cluster_idx, axis] = total / flight_count
        sizes[country, cluster_idx] = flight_count
    return new_centres, sizes


def _find_nearest_centres(
    centres: Centres, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[str, pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each batch's rows by country, with the index of and distance to each row's nearest centre."""
    for batch in batches:
        for country in batch["country"].unique().to_pylist():
            rows = batch.filter(pc.equal(batch["country"], country))
            distances = np.linalg.norm(
                as_matrix(rows["curve"])[:, None, :] - centres[country], axis=2
            )
            labels = (
                distances <= distances.min(axis=1, keepdims=True) + DISTANCE_TIE
            ).argmax(axis=1)
            yield country, rows, labels, distances[np.arange(len(labels)), labels]


def _sum_batches(
    centres: Centres, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for country, rows, labels, _ in _find_nearest_centres(centres, batches):
        unique_labels = np.unique(labels)
        weights = (labels == unique_labels[:, None]) * rows["flights"].to_numpy()
        totals = weights @ as_matrix(rows["curve"])
        label_idx, axis = np.indices(totals.shape, dtype=np.int32).reshape(2, -1)
        yield pa.record_batch(
            {
                "country": [country] * totals.size,
                "place": unique_labels[label_idx].astype(np.int32),
                "axis": axis,
                "total": totals.ravel(),
                "flights": weights.sum(axis=1)[label_idx],
            }
        )


def _label_batches(
    centres: Centres, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, rows, labels, distances in _find_nearest_centres(centres, batches):
        labelled = rows.drop_columns("curve").append_column(
            "cluster", pa.array(labels + 1, pa.int64())
        )
        yield labelled.append_column(
            "distance", pa.array(np.where(distances < DISTANCE_TIE, 0.0, distances))
        )
