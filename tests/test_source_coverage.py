"""Compare sketch-based source coverage and weekly flight turnover with exact set counts."""

from datetime import timedelta

import pytest

from seatgauge import Inputs
from seatgauge.operators.fares import explode_fare_legs
from seatgauge.operators.keyed import union_all
from seatgauge.reports.source_coverage import (
    select_covering_sources,
    compute_flight_turnover,
    build_weekly_sketches,
)
from seatgauge.reports.source_overlap import FLIGHT_KEY, build_source_sketches
from seatgauge.runtime import materialize

WEEK = timedelta(7)


@pytest.fixture(scope="module")
def legs(spark, odd_dir):
    valid_df = explode_fare_legs(Inputs(spark, odd_dir).all_quotes).dropna(
        subset=["source", *FLIGHT_KEY]
    )
    return valid_df.select(
        "country", "source", "observation_date", *FLIGHT_KEY
    ).collect()


def create_legs_from_flight_ranges(spark, flight_ranges):
    """Create synthetic legs from a range of flight numbers for each source and observation date."""
    columns = (
        "'CL' AS country",
        "'AAABBB' AS route",
        "DATE '2024-03-01' AS departure_date",
        "string(id) AS flight_no",
    )
    return union_all(
        spark.range(*bounds, 1, 2).selectExpr(
            f"'{source}' AS source", f"DATE '{day}' AS observation_date", *columns
        )
        for (source, day), bounds in flight_ranges.items()
    )


def test_covering_sources_exclude_large_redundant_source(spark):
    flight_ranges = {
        "main": (0, 500_000),
        "agency": (0, 450_000),
        "niche": (480_000, 600_000),
    }
    legs_df = create_legs_from_flight_ranges(
        spark,
        {(source, "2024-01-01"): bounds for source, bounds in flight_ranges.items()},
    )
    first, second = sorted(
        select_covering_sources(
            materialize(build_source_sketches(legs_df)), target_share=1.0
        ).collect()
    )
    assert (first.source, second.source, second.covered_share) == ("main", "niche", 1.0)
    assert (first.adds, second.adds) == pytest.approx((500_000, 100_000), rel=0.06)


def test_turnover_detects_lost_flights_at_constant_volume_across_batches(spark):
    first_batch = {
        ("site", "2024-01-01"): (0, 300_000),
        ("site", "2024-01-08"): (100_000, 250_000),
    }
    second_batch = {("site", "2024-01-14"): (200_000, 400_000)}
    sketches_df = materialize(
        union_all(
            build_weekly_sketches(create_legs_from_flight_ranges(spark, batch))
            for batch in (first_batch, second_batch)
        )
    )
    _, second_week = sorted(compute_flight_turnover(sketches_df).collect())
    assert second_week[3:] == pytest.approx(
        (300_000, 100_000, 300_000, 100_000), rel=0.05
    )
