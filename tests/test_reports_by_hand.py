"""Test reports on a few synthetic flights against hand-calculated results."""

from datetime import date, timedelta

import pytest

from seatgauge.cli import named_queries
from seatgauge.reports import price_rules
from tests.made_up import (
    RUN_DATE,
    FlightDataBuilder,
    estimate,
    utc_timestamp,
    make_quote,
    write_tables,
)

QUERIES = named_queries()


@pytest.fixture
def world():
    return FlightDataBuilder()


@pytest.fixture
def answer(spark, world, tmp_path):
    """Return a function that runs a query on the test data and collects the given columns, sorted if ``sort`` is set."""

    def run_query(name, columns, sort=True):
        result_df = QUERIES[name](spark, write_tables(tmp_path, world.tables)).select(
            columns.split()
        )
        rows = (result_df.orderBy(columns.split()) if sort else result_df).collect()
        return [
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]

    return run_query


def make_daily_fare_args(end_offset, prices):
    """Build ``rival_flight`` arguments for consecutive daily prices ending ``end_offset`` days before the run date."""
    prices_by_day = {
        end_offset + offset: float(price)
        for offset, price in enumerate(reversed(prices))
    }
    return {"days": list(prices_by_day), "prices": prices_by_day}


def test_flights_are_ordered_by_route_date_time_and_number(world, answer):
    tomorrow = RUN_DATE + timedelta(days=1)
    timetable = {
        "RV9": {
            "outbound_departure_date": tomorrow,
            "outbound_departure_time": "23:00",
        },
        "RV8": {"outbound_departure_time": None},
        "RV5": {},
        "RV6": {},
        "RV7": {},
        "RV3": {"outbound_departure_time": "09:00"},
        "RV2": {"destination": "CCC", "outbound_departure_date": tomorrow},
        "RV1": {"origin": "BBB", "outbound_departure_date": RUN_DATE},
    }
    for designator in sorted(timetable):
        world.rival_flight(designator, days=[0], **timetable[designator])
    assert answer("order_flights", "flight_no", sort=False) == [
        (designator,) for designator in timetable
    ]


def test_nearest_fare_ranks_by_time_then_price_without_crossing_midnight(world, answer):
    for designator, source, time, price in [
        ("HM1", "Home", "8:00", 100),
        ("HM2", "Home", "23:50", 100),
        ("RV1", "Rival", "07:30", 95),
        ("RV3", "Rival", "08:30", 90),
        ("RV2", "Rival", "8:30", 90),
        ("RV4", "Rival", "00:05", 10),
        ("RV5", "Rival", "20:00", 300),
    ]:
        world.rival_flight(
            designator,
            source=source,
            outbound_departure_time=time,
            **make_daily_fare_args(0, [price])
        )
    world.rival_flight("RV6", **make_daily_fare_args(1, [1]))
    assert answer(
        "nearest_competitor_fare",
        "departure_time competitor_flight_no competitor_price minutes_apart",
    ) == [
        ("08:00", "RV2", 90, 30),
        ("23:50", "RV5", 300, 230),
    ]


def test_fare_move_response_requires_lag_of_one_to_three_days(world, answer):
    # The home airline raises its fare on days 1 and 4, the competitor on day 5. Both lower their fares on day 8.
    world.rival_flight(
        "HM1",
        source="Home",
        **make_daily_fare_args(0, [100, 110, 110, 110, 120, 120, 120, 120, 90, 90])
    )
    world.rival_flight(
        "RV1", **make_daily_fare_args(0, [80, 80, 80, 80, 80, 85, 85, 85, 70, 70])
    )
    assert answer(
        "fare_move_responses",
        "leader direction moves followed follow_rate mean_lag_days",
    ) == [
        ("competitor", "down", 1, 0, 0, None),
        ("competitor", "up", 1, 0, 0, None),
        ("own", "down", 1, 0, 0, None),
        ("own", "up", 2, 1, 0.5, 1),
    ]


def test_last_known_fare_forward_fills_stale_prices_without_lookahead(world, answer):
    world.own_flight(1, days=[0, 2, 3, 5], prices={0: None, 2: 70.0, 3: None, 5: None})
    world.own_flight(1, days=[90], prices={90: 40.0})
    world.own_flight(2, days=[1, 2], prices={1: 55.0, 2: None})
    dates = {
        "observation_date": date(2023, 6, 8),
        "outbound_departure_date": date(2023, 6, 10),
    }
    world.add_quote(
        "fare_history", make_quote(outbound_flight_no="XX1", price_exc=75.0, **dates)
    )
    assert answer("last_known_fares", "flight_no ap price age_days") == [
        (1, 0, 75, 2),
        (1, 2, 75, 0),
        (1, 3, 40, 87),
        (1, 5, 40, 85),
        (2, 1, 55, 0),
        (2, 2, None, None),
    ]


def test_booking_pace_counts_peers_with_strictly_lower_load_and_adds_peer_pickup(
    world, answer
):
    def add_flight(flight_no, departure_date, booked):
        world.own_flight(
            flight_no,
            departure_date,
            days=booked,
            seats={ap: {"tot_bkd": seats} for ap, seats in booked.items()},
        )

    add_flight(1, RUN_DATE + timedelta(days=3), {3: 50})
    add_flight(2, RUN_DATE + timedelta(days=15), {15: 10})
    add_flight(3, RUN_DATE + timedelta(days=16), {16: 10})
    add_flight(4, date(2023, 1, 31), {3: 40, 0: 70})
    add_flight(5, date(2023, 6, 1), {3: 50, 0: 60})
    add_flight(6, date(2023, 6, 1), {3: 90})
    add_flight(7, date(2024, 1, 30), {3: 70})
    add_flight(8, date(2023, 1, 30), {3: 1, 0: 99})
    assert answer("booking_pace", "flight_no peers pace projected_lf") == [
        (1, 4, 0.25, 0.7),
        (2, 0, None, None),
    ]


def test_linear_fares_have_zero_interpolation_error(world, answer):
    world.own_flight(1, prices={ap: 200.0 - 2 * ap for ap in range(36)})
    assert answer(
        "price_repair_error", "gap_length gaps interpolated_mae carried_mae"
    ) == [(gap_length, 29, 0, gap_length + 1) for gap_length in range(1, 7)]


def test_departure_day_fares_are_compared_with_previous_day(world, answer):
    for flight_no, price in enumerate([150.0, 80.0, 100.0, 100.0, None]):
        world.own_flight(flight_no, prices={0: price, 1: 100.0})
    columns = "flights changed_flights mean_change mean_absolute_change"
    assert answer("departure_price_shift", columns) == [(4, 2, 0.075, 0.175)]


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_correction_supersedes_fare_only_if_max_price_changes(
    world, answer, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(price_rules, "MAX_BROADCAST_KEYS", broadcast_limit)
    corrected_at = utc_timestamp(date(2024, 1, 22))
    for quote_id, designator, first_price, corrected_price in [
        (1, "HM1", 100, 80),
        (2, "HM2", 100, 130),
        (3, "HM3", 50, 60),
    ]:
        original = make_quote(
            quote_id=quote_id,
            outbound_flight_no=designator,
            price_exc=float(first_price),
        )
        world.tables["fare_history"] += [
            original,
            original | {"price_exc": float(corrected_price), "loaded_at": corrected_at},
        ]
    world.add_quote(
        "fare_history", make_quote(outbound_flight_no="HM3", price_exc=70.0)
    )
    assert answer(
        "superseded_fares", "flight_no first_price corrected_price price"
    ) == [
        ("HM1", 100, 80, 100),
        ("HM2", 100, 130, 130),
    ]


def test_estimates_are_compared_with_latest_departure_day_estimate(world, answer):
    departure_date = date(2024, 1, 25)
    world.tables["estimate_log"] += [
        estimate(flight=1),
        estimate(flight=1, observation_date=departure_date, predicted_load_factor=0.9),
        estimate(
            flight=1,
            observation_date=departure_date,
            predicted_load_factor=0.8,
            loaded_at=utc_timestamp(departure_date),
        ),
        estimate(flight=2),
        estimate(flight=2, observation_date=departure_date, predicted_load_factor=0.4),
        estimate(flight=3),
    ]
    assert answer(
        "estimate_convergence", "ap flights mean_change mean_absolute_change"
    ) == [(5, 2, 0.1, 0.2)]
