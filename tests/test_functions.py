"""Tests for column expressions and settings, using hand-computed expected values."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from seatgauge import OutlierSettings, RunSettings
from seatgauge.functions import flights, measures, schedule
from seatgauge.runtime import create_local_df
from tests.made_up import utc_timestamp


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, data_type, values):
        df = create_local_df(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        result = column_fn(F.col("value"))
        if isinstance(result, dict):
            return [tuple(row) for row in df.select(*result.values()).collect()]
        return [row[0] for row in df.select(result).collect()]

    return evaluate


def test_only_valid_year_month_day_dates_are_well_formed(apply):
    assert not any(
        apply(
            schedule.is_malformed_date,
            "string",
            ["2024-02-29", "2023-3-7", "0001-01-01", None],
        )
    )
    # Synthetic malformed date strings.
    malformed = [
        "",
        "2023-02-29",
        "0000-01-01",
        "2023-03",
        " 2023-03-07",
        "2023-03-07\n",
        "２023-03-07",
        "12023-1-1",
    ]
    assert all(apply(schedule.is_malformed_date, "string", malformed))


def test_only_valid_hour_minute_times_are_well_formed(apply):
    assert not any(
        apply(schedule.is_malformed_time, "string", ["0:00", "07:05", "23:59", None])
    )
    # Synthetic malformed time strings.
    assert all(
        apply(
            schedule.is_malformed_time,
            "string",
            ["", "24:00", "7:5", "7:60", "07:05:00", "7:05\n"],
        )
    )


def test_departure_hour_maps_midnight_to_hour_one(apply):
    assert apply(
        schedule.departure_hour, "string", ["00:00", "1:59", "02:00", "23:59", None]
    ) == [1, 1, 2, 23, None]


def test_weeks_run_from_monday_to_sunday(apply):
    dates = [date(2024, 1, 7), date(2023, 11, 6), None]
    assert apply(schedule.calendar_features, "date", dates) == [
        (7, "01"),
        (1, "11"),
        (None, None),
    ]


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Auckland"])
def test_business_date_rolls_over_at_4am_utc_in_any_session_time_zone(
    apply, spark_conf, zone
):
    spark_conf("spark.sql.session.timeZone", zone)
    timestamps = [
        utc_timestamp(date(2024, 2, 1), 3, 59),
        utc_timestamp(date(2024, 2, 1), 4),
    ]
    assert apply(schedule.business_date, "timestamp", timestamps) == [
        date(2024, 1, 31),
        date(2024, 2, 1),
    ]


def test_load_factor_is_zero_without_positive_capacity(apply):
    seats = [[90, 180], [198, 180], [5, 0], [5, -1], [5, None], [None, 180]]
    actual = apply(
        lambda pair: measures.load_factor(pair[0], pair[1]), "array<bigint>", seats
    )
    assert actual == [0.5, 1.1, 0.0, 0.0, 0.0, None]


def test_estimates_round_half_to_even_and_are_not_clipped(apply):
    assert apply(measures.round_prediction, "double", [0.125, 0.575, 1.034, -0.02]) == [
        0.12,
        0.57,
        1.03,
        -0.02,
    ]


def test_non_finite_prices_become_null(apply):
    prices = [0.0, -1.0, math.nan, math.inf, -math.inf, None]
    assert apply(measures.finite_or_null, "double", prices) == [
        0.0,
        -1.0,
        None,
        None,
        None,
        None,
    ]


def test_join_key_is_null_for_zero_padded_or_malformed_designators(apply):
    designators = [
        "HM123",
        "4Q123",
        "HM0123",
        "HM 123",
        "HM+123",
        "HM12A",
        "HM",
        "HM0",
        None,
    ]
    assert apply(flights.flight_join_key, "string", designators) == [
        123,
        123,
        None,
        None,
        None,
        None,
        None,
        0,
        None,
    ]


def test_published_flight_numbers_allow_zero_padding_but_must_be_numeric(apply):
    actual = apply(
        flights.split_flight_no,
        "string",
        ["H20123", "H212A", "H2" + "9" * 19, "H", None],
    )
    assert actual == [
        ("H2", 123),
        ("H2", None),
        ("H2", None),
        ("H", None),
        (None, None),
    ]


def test_flight_id_distinguishes_nulls_and_column_boundaries(spark):
    keys_df = create_local_df(
        spark,
        [("a", None), (None, "a"), ("a", "null"), ("a", ""), ("", "a")],
        "x string, y string",
    )
    assert keys_df.select(flights.flight_id(["x", "y"])).distinct().count() == 5


def test_training_span_ends_yesterday_and_handles_leap_days():
    assert RunSettings(date(2024, 2, 29)).training_span == (
        date(2023, 2, 28),
        date(2024, 2, 28),
    )
    assert RunSettings(
        date(2024, 1, 31), training_years=0, training_months=2
    ).training_span[0] == date(2023, 11, 30)


@pytest.mark.parametrize(
    "build",
    [
        lambda: RunSettings(lags=0),
        lambda: RunSettings(training_years=0),
        lambda: RunSettings().for_countries(["XX"]),
        lambda: OutlierSettings(measure="sum"),
        lambda: OutlierSettings(share=2),
    ],
)
def test_invalid_settings_are_rejected(build):
    with pytest.raises(ValueError):
        build()


def test_null_check_avoids_sorting_arrays_without_negative_infinity(apply, monkeypatch):
    assert apply(
        measures.has_no_null, "array<double>", [[-math.inf, 1.0], [-math.inf, None]]
    ) == [True, False]
    monkeypatch.setattr(
        F, "sort_array", lambda _: F.raise_error("sorted").cast("array<double>")
    )
    arrays = [[2.0, 0.0], [math.nan, math.inf], [1.0, None], [None], [], None]
    assert apply(measures.has_no_null, "array<double>", arrays) == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
