"""Split itinerary fare quotes into legs and aggregate them to one price per flight and day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatgauge.functions.flights import COMPETITOR_FLIGHT_KEY, route_key
from seatgauge.functions.measures import (
    finite_or_null,
    highest_price_per_day,
    is_finite,
)
from seatgauge.functions.schedule import (
    advance_purchase,
    business_date,
    is_malformed_time,
)
from seatgauge.operators.inventory import filter_history_horizon, filter_training_window
from seatgauge.settings import RunSettings

LEG_KINDS = ("oneway", "outbound", "inbound")

# The own-fare join key omits the departure time so that fares still match a retimed flight.
OWN_FARE_DAY = ("country", "route", "departure_date", "flight_no", "observation_date")
COMPETITOR_FARE_DAY = (*COMPETITOR_FLIGHT_KEY, "observation_date")

# A flight's prices are shuffled in buckets of this many days. Affects performance only, not results.
DAYS_PER_BUCKET = 6


def filter_own_quotes(quotes: DataFrame, own_sources: DataFrame) -> DataFrame:
    """Keep quotes whose source exactly matches one of the home airline's sites."""
    return quotes.join(own_sources, "source", "semi").select(*quotes.columns)


def match_competitor_quotes(quotes: DataFrame, competitors: DataFrame) -> DataFrame:
    """Join each quote to every ``competitor`` in its country whose name is a substring of its source."""
    matched = quotes.join(competitors.distinct(), "country").where(
        F.col("source").contains(F.col("competitor"))
    )
    return matched.select(*quotes.columns, "competitor")


def is_nonstop() -> Column:
    """Return true for quotes that are nonstop in both directions. Any non-null stopover, even empty, is a stop."""
    return (
        F.col("outbound_travel_stop_over").isNull()
        & F.col("inbound_travel_stop_over").isNull()
    )


def nonstop_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes whose flights are all nonstop."""
    return quotes.where(is_nonstop())


def _select_leg_column(leg: Column, oneway: str, outbound: str, inbound: str) -> Column:
    return (
        F.when(leg == "oneway", F.col(oneway))
        .when(leg == "outbound", F.col(outbound))
        .otherwise(F.col(inbound))
    )


def leg_price(leg: Column) -> Column:
    """Return the price of the given leg of a quote, or null if it is not finite."""
    return finite_or_null(
        _select_leg_column(leg, "price_exc", "price_outbound", "price_inbound")
    )


def has_leg(leg: Column) -> Column:
    """Return true for quotes that have a leg of the given kind.

    A round-trip leg is included when the opposite leg has a price, so its own price may be null.
    """
    matches_trip_type = F.col("is_one_way") == (leg == "oneway").cast("long")
    return matches_trip_type & is_finite(
        _select_leg_column(leg, "price_exc", "price_inbound", "price_outbound")
    )


def explode_fare_legs(quotes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode nonstop quotes into one row per leg in a single scan, passing through the ``keep`` columns."""
    leg_kinds = F.when(F.col("is_one_way") == 1, F.lit(["oneway"])).otherwise(
        F.lit(["outbound", "inbound"])
    )
    leg = F.col("leg")

    def select_by_direction(outbound: str, inbound: str) -> Column:
        return F.when(leg == "inbound", F.col(inbound)).otherwise(F.col(outbound))

    origin = select_by_direction("origin", "destination")
    destination = select_by_direction("destination", "origin")
    departure_date = select_by_direction(
        "outbound_departure_date", "inbound_departure_date"
    )
    legs = (
        nonstop_quotes(quotes)
        .withColumn("leg", F.explode_outer(leg_kinds))
        .where(has_leg(leg))
    )
    return legs.select(
        *keep,
        "quote_id",
        "leg",
        "country",
        "source",
        "observation_date",
        origin.alias("origin"),
        destination.alias("destination"),
        route_key(origin, destination).alias("route"),
        select_by_direction("outbound_flight_no", "inbound_flight_no").alias(
            "flight_no"
        ),
        departure_date.alias("departure_date"),
        select_by_direction("outbound_departure_time", "inbound_departure_time").alias(
            "departure_time"
        ),
        advance_purchase(departure_date, "observation_date").alias("ap"),
        leg_price(leg).alias("price"),
    )


def extract_own_legs(quotes: DataFrame, own_sources: DataFrame) -> DataFrame:
    """Return the legs quoted on the home airline's sites."""
    return explode_fare_legs(filter_own_quotes(quotes, own_sources))


def extract_training_legs(
    quotes: DataFrame, own_sources: DataFrame, run: RunSettings
) -> DataFrame:
    """Return the own legs that can join to a training snapshot.

    The snapshot date filters also apply to fares, because both dates are join keys. The observation date
    predicate is pushed down to the scan, which skips older years of the archive.
    """
    min_observation_date = run.training_span[0] - timedelta(days=run.history_days)
    legs = extract_own_legs(
        quotes.where(F.col("observation_date") >= min_observation_date), own_sources
    )
    return filter_history_horizon(filter_training_window(legs, run), run)


def extract_competitor_legs(quotes: DataFrame, competitors: DataFrame) -> DataFrame:
    """Return the legs quoted by listed competitors, including ``competitor`` and ``loaded_at``."""
    return explode_fare_legs(
        match_competitor_quotes(quotes, competitors), keep=("competitor", "loaded_at")
    )


def malformed_legs(legs: DataFrame) -> DataFrame:
    """Return legs whose departure time cannot be parsed. These are excluded from daily competitor fares."""
    return legs.where(is_malformed_time(F.col("departure_time")))


def drop_malformed_legs(legs: DataFrame) -> DataFrame:
    """Keep legs whose departure time is valid or null."""
    return legs.where(~is_malformed_time(F.col("departure_time")))


def aggregate_daily_own_fares(legs: DataFrame) -> DataFrame:
    """Compute the maximum price and leg count per own flight and observation date."""
    return legs.groupBy(*OWN_FARE_DAY).agg(
        F.max("price").alias("price"), F.count("*").alias("legs")
    )


def daily_competitor_fare(legs: DataFrame) -> DataFrame:
    """Compute the maximum price per competitor flight and observation date.

    The output is also valid input, so stored daily fares can be merged incrementally with new ones.
    """
    ap = advance_purchase("departure_date", "observation_date").alias("ap")
    return (
        drop_malformed_legs(legs)
        .groupBy(*COMPETITOR_FARE_DAY)
        .agg(ap, F.max("price").alias("price"))
    )


def collect_daily_prices(
    legs: DataFrame, keys: Sequence[str], day_col: str, num_days: int
) -> DataFrame:
    """Aggregate legs to one row per key, with its ``highest_price_per_day`` array as ``prices``.

    Quotes arrive daily, so a task reading part of a large table sees only a few days per flight. Aggregating into small
    day buckets avoids full-length, mostly null arrays. Duplicate quotes are still combined before the shuffle.
    """
    bucket = F.when(
        F.col(day_col).between(0, num_days - 1),
        F.floor(F.col(day_col) / DAYS_PER_BUCKET),
    )
    bucketed = legs.withColumns(
        {"_stretch": bucket, "_place": F.col(day_col) % DAYS_PER_BUCKET}
    )
    bucket_prices = bucketed.groupBy(*keys, "_stretch").agg(
        highest_price_per_day("_place", DAYS_PER_BUCKET).alias("prices")
    )
    positions = (divmod(day, DAYS_PER_BUCKET) for day in range(num_days))
    prices_sql = ", ".join(
        f"max(if(_stretch = {bucket_id}, prices[{offset}], null))"
        for bucket_id, offset in positions
    )
    return (
        bucket_prices.repartition(*keys)
        .groupBy(*keys)
        .agg(F.expr(f"array({prices_sql})").alias("prices"))
    )


def filter_scoring_window(df: DataFrame, run: RunSettings) -> DataFrame:
    """Keep rows that depart within the horizon and were observed on the run date or up to ``lags`` days before."""
    run_date = run.run_date
    return df.where(
        F.col("observation_date").between(run_date - timedelta(days=run.lags), run_date)
        & F.col("departure_date").between(
            run_date, run_date + timedelta(days=run.horizon)
        )
    )


def explode_scoring_windows(
    legs: DataFrame, run_dates: Sequence[date], run: RunSettings
) -> DataFrame:
    """Emit each leg once per ``run_date`` whose scoring window contains it, if it was loaded by the end of that day."""
    in_observation_range = F.col("observation_date").between(
        min(run_dates) - timedelta(days=run.lags), max(run_dates)
    )
    exploded = legs.where(in_observation_range).withColumn(
        "run_date", F.explode(F.lit(sorted(set(run_dates))))
    )
    return exploded.where(
        F.datediff("run_date", "observation_date").between(0, run.lags)
        & F.datediff("departure_date", "run_date").between(0, run.horizon)
        & (business_date("loaded_at") <= F.col("run_date"))
    )
