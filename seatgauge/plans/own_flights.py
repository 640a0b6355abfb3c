"""Queries that derive labelled feature rows from the home airline's raw snapshots and quotes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatgauge.functions.flights import OWN_FLIGHT_KEY
from seatgauge.jobs import extraction, series_exports
from seatgauge.operators import fares, features, inventory, matching, series
from seatgauge.plans.defaults import default_run_settings
from seatgauge.runtime import run_concurrently, materialize, make_unique_path
from seatgauge.settings import RunSettings
from seatgauge.sources import exports
from seatgauge.sources.inputs import Inputs


def typed_inventory(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load raw seat snapshots into a typed table partitioned by departure month. Malformed rows are quarantined."""
    inputs = Inputs(spark, data_dir)
    snapshots = inventory.parse_snapshots(inputs.inventory)
    with_month = snapshots.withColumn(
        "departure_month", F.trunc("departure_date", "month")
    )
    tasks = [
        partial(
            exports.export,
            with_month,
            output or make_unique_path(spark, "typed-inventory"),
            ["departure_month"],
        ),
        partial(extraction.screen_snapshots, inputs),
    ]
    return run_concurrently(spark, tasks)[0].select(*snapshots.columns)


def inventory_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the seat snapshots whose dates or time cannot be parsed, with the names of the invalid fields."""
    malformed = inventory.malformed_snapshots(Inputs(spark, data_dir).inventory)
    return exports.export(
        malformed, output or make_unique_path(spark, "malformed-snapshots")
    )


def domestic_inventory(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Return the seat snapshots of each country's domestic flights that departed in the training window."""
    run = run or default_run_settings()
    inputs = Inputs(spark, data_dir)
    return inventory.extract_domestic_snapshots(inputs.inventory, inputs.airports, run)


def daily_own_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home airline's maximum nonstop fare per flight and observation date across the full archive."""
    inputs = Inputs(spark, data_dir)
    return fares.aggregate_daily_own_fares(
        fares.extract_own_legs(inputs.fare_history, inputs.own_sources)
    )


def priced_inventory(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Join each training snapshot to the home airline's fare for the same observation date."""
    run = run or default_run_settings()
    return extraction.priced_snapshots(Inputs(spark, data_dir), run)


def last_known_fares(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Join each training snapshot to the latest own fare as of its observation date, filling gaps without lookahead."""
    run = run or default_run_settings()
    inputs = Inputs(spark, data_dir)
    legs = inventory.filter_training_window(
        fares.extract_own_legs(inputs.fare_history, inputs.own_sources), run
    )
    snapshots = extraction.read_training_snapshots(inputs, run).drop("departure_hour")
    return matching.attach_last_known_fares(
        snapshots, legs, extraction.find_hot_flights(inputs, run)
    )


def extract_training_series(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export one record per own flight with an array of its price and load factor history, by country."""
    run = run or default_run_settings()
    return series_exports.export_own_series(
        Inputs(spark, data_dir), output or make_unique_path(spark, "own-series"), run
    )


def import_training_series(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the own flight records as JSON lines, and read them back as one row per observation."""
    run = run or default_run_settings()
    output_dir = output or make_unique_path(spark, "training-series-json")
    exports.write_series_json(
        series_exports.to_own_export_records(
            extraction.own_flights(Inputs(spark, data_dir), run)
        ),
        output_dir,
    )
    observations = series.unnest_series(
        features.attach_flight_attributes(exports.read_series_json(spark, output_dir))
    )
    return observations.select(
        *OWN_FLIGHT_KEY, "pos", *series.OWN_ENTRY, *features.FLIGHT_ATTRIBUTES
    )


def repaired_prices(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Return the raw and repaired price for every observation of the complete own flights."""
    run = run or default_run_settings()
    complete_flights = extraction.get_complete_flights(Inputs(spark, data_dir), run)
    observations = series.unnest_series(
        series.repair_prices(
            complete_flights.withColumn("raw_prices", F.col("data.price")), run
        )
    )
    raw_price = F.element_at("raw_prices", F.col("pos").cast("int"))
    return observations.select(
        *OWN_FLIGHT_KEY, "pos", "ap", "lf", raw_price.alias("raw_price"), "price"
    )


def training_features(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Return labelled rows for each complete own flight, with repaired prices, lags, deltas and calendar features."""
    run = run or default_run_settings()
    return extraction.training_features(Inputs(spark, data_dir), run)


def booking_curves(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Return each usable own flight's load factors over the horizon, in ascending order of days to departure."""
    run = run or default_run_settings()
    flights = materialize(
        extraction.get_trainable_flights(Inputs(spark, data_dir), run)
    )
    extraction.count_short_curves(flights, run)
    return series.extract_booking_curves(flights, run).select(*OWN_FLIGHT_KEY, "curve")
