"""Tests for feature extraction from quotes and snapshots, using hand-computed expected values."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seatgauge import Inputs, RunSettings
from seatgauge.jobs import extraction
from seatgauge.operators import encoding, fares, series
from seatgauge.runtime import create_local_df
from tests.made_up import (
    RUN_DATE,
    FlightDataBuilder,
    to_spark_df,
    make_quote,
    make_round_trip_quote,
    write_tables,
)

SHORT_RUN = RunSettings(RUN_DATE, horizon=1, lags=2)


def collect_legs(spark, quote):
    legs_df = fares.explode_fare_legs(to_spark_df(spark, "fare_feed", [quote]))
    return {leg.leg: (leg.route, leg.flight_no, leg.price) for leg in legs_df.collect()}


def transformed_prices(spark, transform, histories):
    rows = [
        (index, [{"price": price} for price in prices])
        for index, prices in enumerate(histories)
    ]
    result_df = transform(
        create_local_df(spark, rows, "number int, data array<struct<price: double>>")
    )
    return [[entry.price for entry in row.data] for row in sorted(result_df.collect())]


def test_round_trip_explodes_into_both_legs(spark):
    assert collect_legs(spark, make_round_trip_quote()) == {
        "outbound": ("AAABBB", "HM1", 100.0),
        "inbound": ("BBBAAA", "HM2", 80.0),
    }


def test_round_trip_leg_requires_opposite_leg_price(spark):
    assert collect_legs(spark, make_round_trip_quote(price_inbound=None)) == {
        "inbound": ("BBBAAA", "HM2", None)
    }


@pytest.mark.parametrize(
    "row",
    [
        make_quote(inbound_travel_stop_over=""),
        make_quote(price_exc=None),
        make_round_trip_quote(is_one_way=2),
        make_quote(is_one_way=None),
    ],
)
def test_drops_quotes_with_stopover_unknown_trip_type_or_missing_price(spark, row):
    assert collect_legs(spark, row) == {}


def test_departure_price_is_always_replaced(spark):
    replaced = transformed_prices(
        spark, series.replace_departure_price, [[99.0, 50.0, 40.0], [99.0, None, 40.0]]
    )
    assert replaced == [[50.0, 50.0, 40.0], [None, None, 40.0]]


def test_interpolation_fills_only_first_three_prices_in_gap(spark):
    histories = [
        [10.0, None, None, None, None, 60.0],
        [None, None, 30.0],
        [10.0, None, None, None, None],
    ]
    expected = [
        [10.0, 20.0, 30.0, 40.0, None, 60.0],
        [None, None, 30.0],
        [10.0, 10.0, 10.0, 10.0, None],
    ]
    assert (
        transformed_prices(
            spark, lambda df: series.interpolate_prices(df, 3), histories
        )
        == expected
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    histories=st.lists(
        st.lists(st.none() | st.floats(-10, 1000), min_size=1, max_size=12),
        min_size=20,
        max_size=40,
    ),
    limit=st.integers(1, 4),
)
def test_interpolation_matches_pandas(spark, histories, limit):
    interpolated = transformed_prices(
        spark, lambda df: series.interpolate_prices(df, limit), histories
    )
    for prices, actual in zip(histories, interpolated, strict=True):
        expected = pd.Series(prices, dtype=float).interpolate(limit=limit)
        np.testing.assert_allclose(np.array(actual, dtype=float), expected, atol=1e-9)


def test_training_features_respect_horizon_and_lag_count(spark, tmp_path):
    builder = FlightDataBuilder()
    seats = {ap: {"tot_bkd": 90 - 10 * ap} for ap in range(4)}
    builder.own_flight(1, seats=seats, prices={0: 999.0, 1: 120.0, 2: None, 3: 80.0})
    df = extraction.training_features(
        Inputs(spark, write_tables(tmp_path, builder.tables)), SHORT_RUN
    )
    actual = df.select(
        "ap", "price", "price_1", "price_2", "price_delta_1", "price_delta_0", "lf"
    ).collect()
    np.testing.assert_allclose(
        sorted(actual),
        [[0, 120, 120, 100, 0.2, 0, 0.9], [1, 120, 100, 80, 0.25, 0.2, 0.8]],
    )


def test_completeness_check_counts_entries_and_requires_departure_day(spark, tmp_path):
    builder = FlightDataBuilder()
    for flight_no, days in enumerate(
        [
            [0, 1, 2, 3],
            [1, 2, 3, 3],
            [-1, 0, 1, 2, 3],
            [0, 1, 1, 3],
            [0] * 500,
            [0, 1, 2],
        ]
    ):
        builder.own_flight(flight_no, days=days)
    complete_df = extraction.get_complete_flights(
        Inputs(spark, write_tables(tmp_path, builder.tables)), SHORT_RUN
    )
    assert {row.flight_no for row in complete_df.collect()} == {0, 3}


def test_competitor_prices_are_never_imputed(spark, tmp_path):
    builder = FlightDataBuilder()
    tomorrow = date(2024, 2, 1)
    builder.rival_flight(
        "RV1", prices={0: 150.0, 1: 100.0, 2: 0.0}, outbound_departure_date=tomorrow
    )
    builder.rival_flight("RV2", days=[0, 2, 3], outbound_departure_date=tomorrow)
    df = extraction.scoring_features(
        Inputs(spark, write_tables(tmp_path, builder.tables)), SHORT_RUN
    )
    assert df.select("flight_no", "ap", "price_delta_0", "price_delta_1").collect() == [
        ("RV1", 1, 0.5, None)
    ]


def test_category_levels_are_deduplicated_before_naming_features(spark, monkeypatch):
    row_counts = []
    original = encoding.indicator_levels
    monkeypatch.setattr(
        encoding,
        "indicator_levels",
        lambda df, by: row_counts.append(df.count()) or original(df, by),
    )
    level_exprs = (
        "id % 2 + 1 AS day",
        "7 AS departure_hour",
        "'01' AS month",
        "string(null) AS route",
    )
    columns_df = encoding.feature_columns(
        spark.range(1000).selectExpr("'CL' AS country", *level_exprs), 1, ["country"]
    )
    assert [row.name for row in sorted(columns_df.collect())][4:] == [
        "day_1",
        "day_2",
        "hr_7",
        "month_01",
    ]
    assert row_counts == [2]
