"""Test that synthetic prices are shuffled in buckets of a few days and assembled into per-flight calendars."""

from datetime import timedelta
from math import inf

import pytest

from seatgauge.operators.fares import DAYS_PER_BUCKET
from seatgauge.operators.matching import CALENDAR_DAYS, build_fare_calendars
from seatgauge.runtime import create_local_df
from tests.trial import TRIAL_RUN

TODAY = TRIAL_RUN.run_date
QUOTES_BY_FLIGHT = {
    "XX1": [
        (0, 5.0),
        (0, 7.0),
        (0, None),
        (5, 1.0),
        (6, 2.0),
        (13, None),
        (20, 3.0),
        (21, 4.0),
        (35, 8.0),
    ],
    "XX2": [(-1, 6.0), (36, 9.0)],
}


@pytest.fixture
def legs(spark):
    rows = [
        (flight, TODAY, TODAY - timedelta(ap), price)
        for flight, quotes in QUOTES_BY_FLIGHT.items()
        for ap, price in quotes
    ]
    quotes_df = create_local_df(
        spark,
        rows,
        "flight_no string, departure_date date, observation_date date, price double",
    )
    return quotes_df.selectExpr("*", "'PE' AS country", "'AAABBB' AS route")


def count_partial_max_aggregates(df, capsys):
    df.explain()
    return [
        line for line in capsys.readouterr().out.splitlines() if "partial_max" in line
    ][-1].count("partial_max")


def test_fare_calendars_are_built_from_day_buckets(legs, capsys):
    calendars_df = build_fare_calendars(legs)
    rows = calendars_df.collect()
    actual = {
        (row.flight_no, row.first_ap): {
            day: price for day, price in enumerate(row.prices) if price
        }
        for row in rows
    }
    assert actual == {
        ("XX1", 0): {0: 7.0, 5: 1.0, 6: 2.0, 13: -inf, 20: 3.0, 21: 4.0, 35: 8.0},
        ("XX2", -36): {35: 6.0},
        ("XX2", 36): {0: 9.0},
    }
    assert [len(row.prices) for row in rows] == [CALENDAR_DAYS] * 3
    assert count_partial_max_aggregates(calendars_df, capsys) == DAYS_PER_BUCKET
