"""Tests for the overlap join against a brute-force reference, and for undercut periods against hand-computed values."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from seatgauge.operators import skew
from seatgauge.operators.intervals import Overlap, overlap_join
from seatgauge.plans.competition import undercut_spells
from seatgauge.runtime import create_local_df
from tests.made_up import RUN_DATE, FlightDataBuilder, write_tables


def make_random_interval_rows(seed, row_count):
    """Generate rows with an ID, a join key and two intervals, some null, reversed or much longer than a bin."""
    rng, rows = random.Random(seed), []
    for row_id in range(row_count):
        x, y = rng.randint(-30, 30), rng.randint(-5, 5)
        x_end = rng.choice([None, x - 1, x, x, x + 3, x + 7, x + 40])
        rows.append(
            (
                row_id,
                rng.choice(["a", "a", "b", None]),
                x,
                x_end,
                y,
                y + rng.randint(0, 4),
            )
        )
    return rows


def overlaps(first, second):
    return None not in (*first, *second) and max(first[0], second[0]) <= min(
        first[1], second[1]
    )


@pytest.mark.parametrize(
    ("width", "rows_per_salt"), [(1, 50_000), (7, 50_000), (1000, 10)]
)
def test_overlap_join_returns_each_pair_once_for_any_bin_width_or_salting(
    spark, monkeypatch, width, rows_per_salt
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", rows_per_salt)
    monkeypatch.setattr(skew, "SAMPLE_SHARE", 1.0)
    rows_by_side = {
        "l": make_random_interval_rows(1, 200),
        "r": make_random_interval_rows(2, 150),
    }
    left_df, right_df = (
        create_local_df(
            spark,
            rows,
            f"{side} int, key string, {side}x0 int, {side}x1 int, {side}y0 int, {side}y1 int",
        )
        for side, rows in rows_by_side.items()
    )
    axes = [
        Overlap(
            *[(F.col(f"{side}{axis}0"), F.col(f"{side}{axis}1")) for side in "lr"],
            width,
        )
        for axis in "xy"
    ]
    joined_df = overlap_join(left_df.repartition(3, "l"), right_df, ["key"], *axes)
    expected = [
        (left[0], right[0])
        for left in rows_by_side["l"]
        for right in rows_by_side["r"]
        if left[1]
        and left[1] == right[1]
        and overlaps(left[2:4], right[2:4])
        and overlaps(left[4:], right[4:])
    ]
    assert (
        len(expected) > 300 and sorted(joined_df.select("l", "r").collect()) == expected
    )
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "NestedLoop" not in plan
        and "Cartesian" not in plan
        and ("_salt" in plan) == (rows_per_salt == 10)
    )


def test_undercut_period_spans_competitor_flights_and_midnight_but_ends_at_price_gap(
    spark, tmp_path
):
    builder = FlightDataBuilder()
    next_day = {"outbound_departure_date": RUN_DATE + timedelta(days=4)}

    def add_flight(designator, departure_time, prices, **overrides):
        builder.rival_flight(
            designator,
            list(prices),
            prices,
            outbound_departure_time=departure_time,
            **overrides,
        )

    add_flight(
        "HM1",
        "23:30",
        {7: 100.0, 6: 100.0, 5: 120.0, 4: 100.0, 2: 100.0, 1: 100.0, 0: 100.0},
        source="Home",
    )
    add_flight("RV1", "21:30", {7: 100.0, 6: 90.0, 5: 90.0, 1: 0.0})
    add_flight("RV2", "1:30", {5: 80.0, 4: 99.0, 3: 50.0, 2: 95.0}, **next_day)
    add_flight("RV3", "01:31", dict.fromkeys(range(8), 10.0), **next_day)
    periods = (
        undercut_spells(spark, write_tables(tmp_path, builder.tables))
        .orderBy("first_day")
        .collect()
    )
    assert [
        ((RUN_DATE - row.first_day).days, (RUN_DATE - row.last_day).days, *row[-3:])
        for row in periods
    ] == [
        (6, 4, 3, 40.0, (10 + 40 + 1) / 3),
        (2, 2, 1, 5.0, 5.0),
    ]
