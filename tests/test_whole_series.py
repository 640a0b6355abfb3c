"""Test that regular series use whole-array operations that match the per-element logic. Prices are synthetic."""

from datetime import timedelta
from math import inf, nan

from seatgauge.models.stages import SeriesStatus
from seatgauge.operators.series import build_training_series
from seatgauge.runtime import materialize, create_local_df
from tests.trial import TRIAL_RUN

EDGE_CASE_PRICES = None, nan, inf, -inf
TODAY = TRIAL_RUN.run_date
FLIGHT_COLUMN_EXPRS = (
    "'PE' AS country",
    "'AAABBB' AS route",
    "'07:05' AS departure_time",
)
QUOTE_SCHEMA = (
    "flight_no string, departure_date date, observation_date date, price double"
)


def create_legs_df(spark, prices):
    """Create a legs DataFrame with one flight per {days before departure: price} mapping."""
    quotes = [
        (f"XX{flight_no}", ap, price)
        for flight_no, flight_prices in enumerate(prices)
        for ap, price in flight_prices.items()
    ]
    rows = [
        (flight_no, TODAY, TODAY - timedelta(ap), price)
        for flight_no, ap, price in quotes
    ]
    return create_local_df(spark, rows, QUOTE_SCHEMA).selectExpr(
        "*", *FLIGHT_COLUMN_EXPRS
    )


def get_query_plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_series_status_avoids_higher_order_functions(spark, capsys):
    prices = [
        [1.0, 0.0, -3.0],
        [1.0],
        [],
        [None] * 3,
        *([1.0, invalid_price, 3.0] for invalid_price in EDGE_CASE_PRICES),
    ]
    rows = [
        (series_id, "PE", [{"price": price} for price in series_prices])
        for series_id, series_prices in enumerate(prices)
    ]
    input_df = materialize(
        create_local_df(
            spark, rows, "number int, country string, data array<struct<price: double>>"
        )
    )
    status_df = SeriesStatus(countries=["PE"], lags=2).transform(input_df)
    assert [row.status for row in sorted(status_df.collect())] == [
        "scored",
        *["incomplete"] * 2,
        *["unpriced"] * 5,
    ]
    assert "lambda" not in get_query_plan(status_df, capsys)


def test_training_series_zips_daily_snapshots_with_fares_and_falls_back_when_irregular(
    spark, capsys
):
    days = list(range(36))
    daily_prices = {ap: 50.0 + ap for ap in days}
    prices = [
        daily_prices,
        daily_prices,
        {2: 7.0},
        {38: 7.0},
        {},
        *(daily_prices | {4: invalid_price} for invalid_price in EDGE_CASE_PRICES),
    ]
    observed_days = [[0, 0, *days[2:]], *[days] * (len(prices) - 1)]
    rows = [
        (flight_no, TODAY, ap, ap / 64)
        for flight_no, flight_days in enumerate(observed_days)
        for ap in flight_days
    ]
    snapshots_df = create_local_df(
        spark, rows, "flight_no bigint, departure_date date, ap bigint, lf double"
    )
    series_df = build_training_series(
        snapshots_df.selectExpr("*", *FLIGHT_COLUMN_EXPRS),
        create_legs_df(spark, prices),
    )
    cleaned_prices = [*prices[:5], *[daily_prices | {4: None}] * len(EDGE_CASE_PRICES)]
    expected = [
        [(ap, flight_prices.get(ap), ap / 64) for ap in flight_days]
        for flight_prices, flight_days in zip(cleaned_prices, observed_days)
    ]
    assert [row.data for row in series_df.orderBy("flight_no").collect()] == expected
    assert "arrays_zip" in get_query_plan(series_df, capsys)
