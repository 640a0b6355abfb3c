"""Compare iterative fits and sketches with single-machine reference implementations."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from seatgauge.functions.flights import COMPETITOR_FLIGHT_KEY, OWN_FLIGHT_KEY
from seatgauge.models.effects import FACTORS
from seatgauge.operators.features import price_names
from seatgauge.plans import bookings
from seatgauge.plans.competitor_flights_sql import FARE_LEGS, SCORING_FEATURES
from seatgauge.plans.own_flights_sql import BOOKING_CURVES, TRAINING_FEATURES
from tests.compare import run_sql


@pytest.fixture(params=["odd_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_rank_within(values, estimate, quantile, tolerance):
    assert (values < estimate - 1e-9).sum() <= (quantile + tolerance) * len(values)
    assert (values <= estimate + 1e-9).sum() >= (quantile - tolerance) * len(values)


def test_clusters_match_twenty_local_kmeans_iterations(spark, data_dir):
    curves = run_sql(data_dir, BOOKING_CURVES).to_pandas()
    result = (
        bookings.booking_curve_clusters(spark, data_dir)
        .toPandas()
        .merge(curves, on=list(OWN_FLIGHT_KEY))
    )
    assert len(result) == len(curves)
    for _, flights in result.groupby("country"):
        points = np.stack(flights.curve)
        sorted_points = sorted(points.tolist(), key=lambda curve: (curve[-1], curve))
        centroids = np.array(
            [sorted_points[len(points) * octile // 8] for octile in (1, 3, 5, 7)]
        )
        for _ in range(21):
            distances = np.linalg.norm(points[:, None] - centroids, axis=2)
            assignments = np.array(
                [np.flatnonzero(row <= row.min() + 1e-9)[0] for row in distances]
            )
            for cluster in set(assignments):
                centroids[cluster] = points[assignments == cluster].mean(axis=0)
        assert list(flights.cluster) == list(assignments + 1)
        assert list(flights.cluster_size) == list(np.bincount(assignments)[assignments])
        np.testing.assert_allclose(flights.distance, distances.min(axis=1), atol=1e-9)


def test_effects_match_row_level_backfitting(spark, odd_dir):
    labelled = run_sql(
        odd_dir,
        f"SELECT country, lf, COLUMNS({list(FACTORS)})::VARCHAR FROM ({TRAINING_FEATURES})",
    )
    expected = {}
    for country, country_pdf in (
        labelled.to_pandas().fillna("none").query("lf != 0").groupby("country")
    ):
        effects = pd.DataFrame(0.0, country_pdf.index, FACTORS)
        for factor in FACTORS * 20:
            residual = (
                country_pdf.lf
                - country_pdf.lf.mean()
                - effects.drop(columns=factor).sum(axis=1)
            )
            effects[factor] = residual.groupby(country_pdf[factor]).transform("mean")
        for factor in FACTORS:
            for level, level_pdf in country_pdf.groupby(factor):
                adjusted_mean = (
                    country_pdf.lf.mean() + effects[factor][level_pdf.index[0]]
                )
                expected[country, factor, level] = pytest.approx(
                    (len(level_pdf), level_pdf.lf.mean(), adjusted_mean), abs=1e-9
                )
    actual = bookings.load_factor_effects(spark, odd_dir).collect()
    assert {
        (row.country, row.factor, row.level or "none"): row[3:] for row in actual
    } == expected
