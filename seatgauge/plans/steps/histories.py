"""Steps that aggregate daily rows into flight series and derive feature rows from them.

Series are returned as one row per observation, indexed by ``pos``, except in the steps that build the nested series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatgauge.functions import flights
from seatgauge.jobs import extraction
from seatgauge.operators import features, series
from seatgauge.plans.defaults import default_run_settings
from seatgauge.reports.competitors import TIMETABLE_ORDER
from seatgauge.settings import RunSettings
from seatgauge.sources.inputs import Inputs


def training_series(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Return one row per own flight in the training window, with its observations nested."""
    run = run or default_run_settings()
    return extraction.own_flights(Inputs(spark, data_dir), run)


def sequence_observations(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Number each own flight's observations in the order used for price repair and lag features."""
    regular_df, oversized_df = extraction.split_own_flights_by_size(
        Inputs(spark, data_dir), run or default_run_settings()
    )
    return series.unnest_series(regular_df).unionByName(
        series.number_observations(oversized_df)
    )


def complete_training_series(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Return the observations of own flights that were flown and have a complete history."""
    run = run or default_run_settings()
    return series.unnest_series(_load_complete_flights(spark, data_dir, run))


def replace_departure_price(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Replace each complete own flight's departure-day price with the previous day's price."""
    run = run or default_run_settings()
    return series.unnest_series(
        series.replace_departure_price(_load_complete_flights(spark, data_dir, run))
    )


def interpolate_prices(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Replace the departure-day price and interpolate short price gaps for each complete own flight."""
    run = run or default_run_settings()
    return series.unnest_series(
        series.repair_prices(_load_complete_flights(spark, data_dir, run), run)
    )


def fully_priced_series(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Return the observations of own flights that have no null prices after repair."""
    run = run or default_run_settings()
    return series.unnest_series(
        extraction.get_trainable_flights(Inputs(spark, data_dir), run)
    )


def price_lags(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Return own-flight observations within the horizon, with lagged price columns."""
    run = run or default_run_settings()
    return features.add_price_lags(
        extraction.get_trainable_flights(Inputs(spark, data_dir), run), run.lags
    )


def complete_feature_rows(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Return the lagged own-flight observations that have a non-null label."""
    return features.drop_unlabelled_rows(price_lags(spark, data_dir, run))


def price_deltas(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Add relative price changes to the labelled own-flight observations."""
    run = run or default_run_settings()
    return features.add_price_deltas(
        complete_feature_rows(spark, data_dir, run), run.lags
    )


def nonzero_labels(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Return the training feature rows with a non-zero load factor."""
    run = run or default_run_settings()
    return features.drop_zero_labels(
        extraction.training_features(Inputs(spark, data_dir), run)
    )


def competitor_series(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Return one row per upcoming competitor flight, with its daily fares nested."""
    run = run or default_run_settings()
    return extraction.competitor_flights(Inputs(spark, data_dir), run)


def unnest_series(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Explode each upcoming competitor flight's series into one row per day."""
    return series.unnest_series(competitor_series(spark, data_dir, run))


def complete_scoring_series(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Return the daily fares of competitor flights that have a quote for every day of their history."""
    run = run or default_run_settings()
    return series.unnest_series(
        series.filter_complete_scoring_series(
            competitor_series(spark, data_dir, run), run
        )
    )


def attach_flight_attributes(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Add the departure weekday, month and hour bucket to each upcoming competitor flight."""
    return features.attach_flight_attributes(
        competitor_series(spark, data_dir, run).drop("data")
    )


def flight_id(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Add a deterministic ``flight_id`` to each upcoming competitor flight."""
    flight_keys_df = competitor_series(spark, data_dir, run).drop("data")
    return flight_keys_df.withColumn(
        "flight_id", flights.flight_id(flights.COMPETITOR_FLIGHT_KEY)
    )


def order_flights(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Return the upcoming flights of all competitors, sorted by route, date and time."""
    return (
        competitor_series(spark, data_dir, run)
        .drop("data")
        .orderBy(*TIMETABLE_ORDER, *flights.COMPETITOR_KEY)
    )


def _load_complete_flights(
    spark: SparkSession, data_dir: str, run: RunSettings
) -> DataFrame:
    return extraction.get_complete_flights(Inputs(spark, data_dir), run)
