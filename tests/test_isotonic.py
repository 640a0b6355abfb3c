"""Tests for isotonic regression on routes too large for one task, with the max-min formula as the reference."""

import numpy as np
import pytest

from seatgauge.models import isotonic
from seatgauge.runtime import create_local_df

PRICES, POOLS_PER_TASK = 400, 24
SCHEMA = "country string, route string, price double, lf double"


def reference_isotonic_fit(means, weights):
    """Compute the isotonic fit with the max-min formula.

    The value at index i is the maximum over start <= i of the minimum over end >= i of the weighted mean
    from start to end.
    """
    cum_sums = np.append(0, np.cumsum(means * weights))
    cum_weights = np.append(0, np.cumsum(weights))
    return [
        max(
            (
                (cum_sums[i + 1 :] - cum_sums[start])
                / (cum_weights[i + 1 :] - cum_weights[start])
            ).min()
            for start in range(i + 1)
        )
        for i in range(len(means))
    ]


@pytest.fixture
def small_tasks(spark_conf, monkeypatch):
    """Spread routes across many partitions and fail any task that merges more than POOLS_PER_TASK pools."""
    spark_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark_conf("spark.sql.shuffle.partitions", "16")
    pool_violators = isotonic._pool_violators

    def pool_violators_with_limit(prices):
        if "stretch" in prices and len(prices) > POOLS_PER_TASK:
            raise MemoryError(f"{len(prices)} pools in one task")
        return pool_violators(prices)

    monkeypatch.setattr(isotonic, "POOLS_PER_TASK", POOLS_PER_TASK)
    monkeypatch.setattr(isotonic, "_pool_violators", pool_violators_with_limit)


def test_large_routes_are_split_across_tasks_and_match_reference_fit(
    spark, small_tasks
):
    rng = np.random.default_rng(0)
    trend = np.linspace(0.1, 0.9, PRICES)
    means_by_route = {
        "noisy": trend + rng.normal(0, 0.1, PRICES),
        "one spike": np.where(np.arange(PRICES) == 3, 90, trend),
        "level throughout": np.append(900, trend[1:]),
        "sawtooth": np.arange(PRICES) % 100 / 200 + trend / 4,
    }
    weights = rng.integers(1, 4, PRICES)
    prices = np.repeat(np.arange(PRICES), weights)
    rows = [
        ("CL", route, float(price), means[price])
        for route, means in means_by_route.items()
        for price in prices
    ]
    actual = (
        isotonic.fit_isotonic_curves(create_local_df(spark, rows, SCHEMA))
        .toArrow()
        .to_pandas()
        .sort_values("price")
    )
    for route, means in means_by_route.items():
        np.testing.assert_allclose(
            actual[actual.route == route].fitted_lf,
            reference_isotonic_fit(means, weights),
            rtol=1e-9,
        )


def test_empty_input_returns_no_curves(spark):
    assert (
        isotonic.fit_isotonic_curves(create_local_df(spark, [], SCHEMA)).collect() == []
    )
