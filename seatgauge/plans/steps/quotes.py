"""Steps that transform quotes into daily fares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatgauge.functions import flights, schedule
from seatgauge.jobs import extraction
from seatgauge.operators import fares, inventory, matching
from seatgauge.plans.defaults import default_run_settings
from seatgauge.settings import RunSettings
from seatgauge.sources.inputs import Inputs


def scan_fares(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Read quotes for the run's countries from both fare tables, using the declared schema."""
    run = run or default_run_settings()
    return Inputs(spark, data_dir).for_countries(*run.trees).all_quotes


def business_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each feed quote's business date from its load timestamp."""
    business_date_col = schedule.business_date("loaded_at").alias("business_date")
    return Inputs(spark, data_dir).fare_feed.select(
        "quote_id", "loaded_at", business_date_col
    )


def own_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical quotes from the home airline's own sites."""
    inputs = Inputs(spark, data_dir)
    return fares.filter_own_quotes(inputs.fare_history, inputs.own_sources)


def competitor_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per feed quote and listed competitor whose name appears in the quote's source."""
    inputs = Inputs(spark, data_dir)
    return fares.match_competitor_quotes(inputs.fare_feed, inputs.competitors)


def nonstop_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes from both fare tables that have no stopover in either direction."""
    return fares.nonstop_quotes(Inputs(spark, data_dir).all_quotes)


def oneway_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legs of one-way quotes, using the itinerary price."""
    return _load_fare_legs(spark, data_dir).where(F.col("leg") == "oneway")


def outbound_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outbound legs of round trips whose inbound leg has a price."""
    return _load_fare_legs(spark, data_dir).where(F.col("leg") == "outbound")


def inbound_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inbound legs of round trips whose outbound leg has a price, with origin and destination swapped."""
    return _load_fare_legs(spark, data_dir).where(F.col("leg") == "inbound")


def flight_join_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leg's flight designator and the numeric key, if any, used to join it to seat snapshots."""
    join_key = flights.flight_join_key(F.col("flight_no")).alias("number")
    return _load_fare_legs(spark, data_dir).select(
        "quote_id", "leg", "flight_no", join_key
    )


def split_flight_no(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each leg's flight designator into the carrier and flight number used in the published output."""
    designators_df = _load_fare_legs(spark, data_dir).select(
        "quote_id", "leg", "flight_no"
    )
    return designators_df.withColumns(flights.split_flight_no(F.col("flight_no")))


def split_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each leg's route into the origin and destination used in the published output."""
    return (
        _load_fare_legs(spark, data_dir)
        .select("quote_id", "leg", "route")
        .withColumns(flights.split_route("route"))
    )


def daily_own_fare(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Aggregate daily own fares for flights in the training window, within the history horizon."""
    run = run or default_run_settings()
    return fares.aggregate_daily_own_fares(
        extraction.read_training_legs(Inputs(spark, data_dir), run)
    )


def attach_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join domestic snapshots to the same day's own fare, without filtering by date."""
    inputs = Inputs(spark, data_dir)
    domestic_df = inventory.filter_domestic_flights(
        inventory.parse_snapshots(inputs.inventory), inputs.airports
    )
    legs_df = fares.extract_own_legs(inputs.fare_history, inputs.own_sources)
    return matching.attach_fares(
        domestic_df.select(*flights.OWN_FLIGHT_KEY, "observation_date", "lf"), legs_df
    )


def scoring_window(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Return the well-formed competitor legs in the scoring window."""
    run = run or default_run_settings()
    return fares.filter_scoring_window(
        fares.drop_malformed_legs(
            extraction.read_competitor_legs(Inputs(spark, data_dir))
        ),
        run,
    )


def daily_competitor_fare(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Aggregate the competitor legs in the scoring window into daily fares."""
    return fares.daily_competitor_fare(scoring_window(spark, data_dir, run))


def _load_fare_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares.explode_fare_legs(Inputs(spark, data_dir).all_quotes, keep=["family"])
