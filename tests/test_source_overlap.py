"""Compare sketch-based overlap estimates with exact set overlaps."""

import math
from seatgauge.operators.fares import explode_fare_legs
from seatgauge.operators.keyed import union_all
from seatgauge.reports.source_overlap import (
    estimate_source_overlap,
    build_source_sketches,
    merge_sketches,
)
from seatgauge.runtime import materialize


def compute_exact_overlaps(flight_sets):
    """Return (total, shared, exclusive) flight counts and the union size for each (country, source, other source)."""
    overlaps = {}
    for (country, source), source_flights in flight_sets.items():
        other_sets = {
            name: flights
            for (other_country, name), flights in flight_sets.items()
            if other_country == country and name != source
        }
        for other_source, other_flights in {
            **other_sets,
            None: set().union(*other_sets.values()),
        }.items():
            overlaps[country, source, other_source] = (
                len(source_flights),
                len(source_flights & other_flights),
                len(source_flights - other_flights),
            ), len(source_flights | other_flights)
    return overlaps


def test_merged_sketches_of_large_sources_stay_within_error_bounds(spark):
    flight_ranges = {
        "all": (0, 900_000),
        "thirds": (0, 1_200_000, 3),
        "few": (899_000, 903_000),
        "apart": (-90_000, 0),
    }
    columns = (
        "'CL' AS country",
        "'AAABBB' AS route",
        "DATE '2024-01-01' AS departure_date",
        "string(id) AS flight_no",
    )
    flights_df = union_all(
        spark.range(*bounds).selectExpr("id", f"'{source}' AS source")
        for source, bounds in flight_ranges.items()
    )
    legs_df = flights_df.selectExpr("*", *columns)
    partial_sketches = [
        build_source_sketches(legs_df.where(condition))
        for condition in ("id < 600000", "id > 400000")
    ]
    sketches_df = materialize(merge_sketches(union_all(partial_sketches)))
    assert max(len(row.sketch) for row in sketches_df.collect()) < 140_000

    exact = compute_exact_overlaps(
        {
            ("CL", source): set(range(*bounds))
            for source, bounds in flight_ranges.items()
        }
    )
    estimated = {
        row[:3]: row[3:] for row in estimate_source_overlap(sketches_df).collect()
    }
    assert (
        estimated.keys() == exact.keys()
        and estimated["CL", "all", None] != exact["CL", "all", None][0]
    )
    for key, (counts, union_size) in exact.items():
        assert all(
            abs(actual - expected) <= 0.03 * math.sqrt(expected * union_size)
            for actual, expected in zip(estimated[key], counts)
        )
