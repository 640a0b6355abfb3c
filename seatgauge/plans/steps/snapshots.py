"""Steps that parse, enrich and filter seat snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatgauge.functions.flights import OWN_FLIGHT_KEY
from seatgauge.functions.schedule import minute_of_day
from seatgauge.jobs import extraction
from seatgauge.operators import features, inventory
from seatgauge.plans.defaults import default_run_settings
from seatgauge.settings import RunSettings
from seatgauge.sources.inputs import Inputs


def scan_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw seat snapshots using the declared schema."""
    return Inputs(spark, data_dir).inventory


def typed_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed dates and departure time of each well-formed snapshot."""
    departure_minute = minute_of_day(F.col("departure_time")).alias("minute_of_day")
    return _load_typed_snapshots(spark, data_dir).select(
        *inventory.SNAPSHOT_KEY, "departure_time", departure_minute
    )


def route_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's origin, destination and derived route key."""
    return _load_typed_snapshots(spark, data_dir).select(
        "origin", "destination", *inventory.SNAPSHOT_KEY
    )


def advance_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days before departure for each snapshot."""
    return _load_typed_snapshots(spark, data_dir).select(*inventory.SNAPSHOT_KEY, "ap")


def departure_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's departure time and hour bucket."""
    return _load_typed_snapshots(spark, data_dir).select(
        *inventory.SNAPSHOT_KEY, "departure_time", "departure_hour"
    )


def load_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's capacity, bookings and load factor label."""
    return _load_typed_snapshots(spark, data_dir).select(
        *inventory.SNAPSHOT_KEY, "capacity", "booked", "lf"
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's departure weekday and month."""
    return features.attach_flight_attributes(
        _load_typed_snapshots(spark, data_dir)
    ).select(*inventory.SNAPSHOT_KEY, "day", "month")


def country_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's airports with the count of raw snapshots per origin airport."""
    inputs = Inputs(spark, data_dir)
    origin_counts_df = inputs.inventory.groupBy(F.col("orgn").alias("airport")).agg(
        F.count("*").alias("snapshots")
    )
    airports_df = inventory.get_country_airports(inputs.read("airports")).join(
        origin_counts_df, "airport", "left"
    )
    return airports_df.select("country", "airport", "snapshots").fillna(0, "snapshots")


def domestic_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots of domestic flights with their country, without filtering by date."""
    domestic_df = inventory.filter_domestic_flights(
        _load_typed_snapshots(spark, data_dir), Inputs(spark, data_dir).airports
    )
    return domestic_df.select(*OWN_FLIGHT_KEY, "observation_date", "lf")


def training_window(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Return the snapshots of all flights, domestic or not, that departed in the training window."""
    run = run or default_run_settings()
    return inventory.filter_training_window(_load_typed_snapshots(spark, data_dir), run)


def history_horizon(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Return the domestic snapshots in the training window that fall within their flight's history horizon."""
    run = run or default_run_settings()
    return extraction.read_training_snapshots(Inputs(spark, data_dir), run)


def _load_typed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.parse_snapshots(Inputs(spark, data_dir).inventory)
