"""Tests that the named queries that fit models match row-by-row scoring of features built in SQL.

Training is deterministic, so every query must produce the same model.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import numpy as np
import pyarrow.compute as pc
import pytest

from seatgauge.cli import named_queries
from seatgauge.plans.model_inputs_sql import FLAG_OUTLIER_FLIGHTS
from seatgauge.plans.steps.modelling_sql import ALIGN_FEATURES, ASSEMBLE_FEATURES
from tests.compare import assert_same_rows, run_sql
from tests.made_up import (
    RUN_DATE,
    FlightDataBuilder,
    utc_timestamp,
    make_quote,
    write_tables,
)
from tests.trial import TRIAL_RUN

QUERIES = named_queries()

SCORING_QUERIES = [
    "score_flights",
    "round_prediction",
    "attach_predictions",
    "prediction_output",
    "combine_competitors",
    "predict_competitor",
    "estimate_load_factors",
    "append_predictions",
]
SINGLE_COUNTRY_RUN = TRIAL_RUN.for_countries(["CL"])
# A Saturday in February, to match the departure weekday and month of the upcoming flights.
PAST_DEPARTURE_DATE = date(2023, 2, 25)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    builder = FlightDataBuilder()
    for flight_no in range(60):
        route = {"orgn": "BBB", "dstn": "AAA"} if flight_no % 2 else {}
        builder.own_flight(
            flight_no,
            RUN_DATE - timedelta(days=1 + flight_no * flight_no // 20),
            **route
        )
    builder.own_flight(
        70, dept_time=None, seats={2: {"cap": 0}}, prices={4: None, 9: 0.0}
    )
    builder.own_flight(71, seats={3: {"tot_bkd": None}})
    builder.rival_flight("RV1", prices=dict.fromkeys(range(28), 70.0))
    builder.rival_flight("RV2", prices=dict.fromkeys(range(28), 115.0))
    builder.rival_flight(
        "RV3X", destination="ZZZ", outbound_departure_time=None, prices={3: 0.0}
    )
    builder.rival_flight(None, outbound_departure_date=date(2024, 2, 15))
    builder.rival_flight("HM80", source="Home", prices=dict.fromkeys(range(28), 115.0))
    builder.rival_flight("HM81", source="Home")
    builder.own_flight(80, date(2024, 2, 3), days=[3, 4], tot_bkd=91)
    builder.own_flight(
        80,
        date(2024, 2, 3),
        days=[3],
        tot_bkd=88,
        loaded_at=utc_timestamp(RUN_DATE, 20),
    )
    builder.own_flight(81, date(2024, 2, 3), days=[3], cap=0)
    for designator, price, days in (
        ("RV1", 70.0, range(25)),
        ("RV2", 115.0, range(21)),
        ("RV3", 90.0, [30]),
    ):
        for ap in days:
            dates = {
                "outbound_departure_date": PAST_DEPARTURE_DATE,
                "observation_date": PAST_DEPARTURE_DATE - timedelta(days=ap),
            }
            fare = make_quote(
                source="Rival", outbound_flight_no=designator, price_exc=price, **dates
            )
            builder.add_quote("fare_history", fare)
    return write_tables(tmp_path_factory.mktemp("world"), builder.tables)


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    return lambda name, **options: QUERIES[name](
        spark, data_dir, SINGLE_COUNTRY_RUN, **options
    ).toArrow()


@pytest.fixture(scope="module")
def scoring_results(result_of):
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(result_of, name) for name in SCORING_QUERIES}
        pool.shutdown(cancel_futures=True)


def test_approximate_outliers_match_exact_result_for_small_country(result_of, data_dir):
    expected = run_sql(data_dir, FLAG_OUTLIER_FLIGHTS).drop_columns("threshold")
    assert_same_rows(result_of("approx_outlier_flights"), expected)
