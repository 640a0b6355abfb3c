"""Reports comparing the home airline with its competitors on the same routes and dates."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatgauge.functions.flights import COMPETITOR_KEY, OWN_FLIGHT_KEY
from seatgauge.functions.schedule import advance_purchase, minute_of_day, padded_time
from seatgauge.operators.estimates import PUBLISHED_FLIGHT
from seatgauge.operators.fares import drop_malformed_legs
from seatgauge.operators.inventory import deduplicate_snapshots, filter_known_load
from seatgauge.operators.keyed import group_window, hashed_key_window
from seatgauge.runtime import broadcast_if_small, materialize

MARKET_DAY_KEY = ("country", "route", "departure_date", "observation_date")

OPPOSITE_SIDE = {"own": "competitor", "competitor": "own"}


def compute_route_fare_position(
    competitor_fares: DataFrame, own_fares: DataFrame
) -> DataFrame:
    """Compare own and competitor flight counts and lowest daily fares, per competitor and market day."""

    def summarize_fares(
        daily_fares: DataFrame, side: str, *group_keys: str
    ) -> DataFrame:
        valid_fares = daily_fares.where(F.col("price") > 0).dropna(
            subset=list(MARKET_DAY_KEY)
        )
        return valid_fares.groupBy(*group_keys).agg(
            F.count("*").alias(f"{side}_flights"),
            F.min("price").alias(f"{side}_lowest"),
        )

    competitor_stats = summarize_fares(
        competitor_fares, "competitor", *COMPETITOR_KEY, *MARKET_DAY_KEY[1:]
    )
    joined = competitor_stats.join(
        summarize_fares(own_fares, "own", *MARKET_DAY_KEY), list(MARKET_DAY_KEY), "left"
    ).fillna(0, "own_flights")
    ratio = F.col("competitor_lowest") / F.col("own_lowest")
    return joined.select(
        *competitor_stats.columns,
        "own_flights",
        "own_lowest",
        ratio.alias("fare_ratio"),
    )


def fare_move_responses(positions: DataFrame, within_days: int = 3) -> DataFrame:
    """Measure how often a rise or fall in one side's lowest fare is followed by the other within ``within_days``."""
    day = F.col("day")
    market_window = group_window([*COMPETITOR_KEY, "route", "departure_date"]).orderBy(
        day
    )
    response_window = market_window.rangeBetween(1, within_days)

    move_flags = {}
    for side in OPPOSITE_SIDE:
        fare = F.col(f"{side}_lowest")
        previous_day_fare = F.when(
            day - F.lag(day).over(market_window) == 1, F.lag(fare).over(market_window)
        )
        move_flags[f"{side}_up"], move_flags[f"{side}_down"] = (
            fare > previous_day_fare,
            fare < previous_day_fare,
        )
    days_until_move = {
        f"until_{move}": F.min(F.when(F.col(move), day)).over(response_window) - day
        for move in move_flags
    }
    candidates = [
        F.struct(
            F.lit(side).alias("leader"),
            F.lit(direction).alias("direction"),
            F.col(f"{side}_{direction}").alias("has_moved"),
            F.col(f"until_{OPPOSITE_SIDE[side]}_{direction}").alias("lag_days"),
        )
        for side, direction in product(OPPOSITE_SIDE, ("up", "down"))
    ]
    return (
        positions.where(F.col("own_lowest").isNotNull())
        .withColumn("day", F.unix_date("observation_date"))
        .withColumns(move_flags)
        .withColumns(days_until_move)
        .select("country", "competitor", F.inline(F.array(*candidates)))
        .where("has_moved")
        .groupBy("country", "competitor", "leader", "direction")
        .agg(
            F.count("*").alias("moves"),
            F.count("lag_days").alias("followed"),
            (F.count("lag_days") / F.count("*")).alias("follow_rate"),
            F.avg("lag_days").alias("mean_lag_days"),
        )
    )


def aggregate_own_fares_by_day(own_legs: DataFrame) -> DataFrame:
    """Return the maximum ``price`` per own flight and ``observation_date``, dropping null keys and padding times."""
    return (
        drop_malformed_legs(own_legs)
        .dropna(subset=[*OWN_FLIGHT_KEY, "observation_date", "price"])
        .withColumn("departure_time", padded_time(F.col("departure_time")))
        .groupBy(*OWN_FLIGHT_KEY, "observation_date")
        .agg(F.max("price").alias("price"))
    )


def nearest_competitor_fare(
    own_legs: DataFrame, competitor_fares: DataFrame
) -> DataFrame:
    """Match each own flight to the competitor flight with the nearest departure time on the same market day.

    This avoids a pairwise join of flights. Only the cheapest offer per departure minute can match, so each market day
    reduces to at most 1,440 rows, each of which is compared with the nearest preceding and following offers.
    """
    minute = minute_of_day(F.col("departure_time")).alias("minute")
    own_fares = materialize(aggregate_own_fares_by_day(own_legs).select("*", minute))
    offers = competitor_fares.dropna(
        subset=[*MARKET_DAY_KEY, "departure_time", "price"]
    ).select(
        *MARKET_DAY_KEY,
        minute,
        F.struct("price", "competitor", "flight_no", "departure_time", minute).alias(
            "offer"
        ),
    )
    departure_minutes = offers.unionByName(
        own_fares.select(*MARKET_DAY_KEY, "minute"), allowMissingColumns=True
    )
    cheapest_offers = departure_minutes.groupBy(*MARKET_DAY_KEY, "minute").agg(
        F.min("offer").alias("offer")
    )

    def find_nearest_offer(sort_order: Column) -> Column:
        offer = F.last("offer", ignorenulls=True).over(
            group_window(MARKET_DAY_KEY).orderBy(sort_order)
        )
        minutes_apart = F.abs(offer.minute - F.col("minute"))
        return F.when(
            offer.isNotNull(),
            F.struct(minutes_apart.alias("apart"), offer.alias("offer")),
        )

    nearest_offers = cheapest_offers.withColumn(
        "nearest",
        F.least(
            find_nearest_offer(F.asc("minute")), find_nearest_offer(F.desc("minute"))
        ),
    )
    return own_fares.join(
        nearest_offers.dropna(subset=["nearest"]), [*MARKET_DAY_KEY, "minute"]
    ).select(
        *OWN_FLIGHT_KEY,
        "observation_date",
        "price",
        "nearest.offer.competitor",
        F.col("nearest.offer.flight_no").alias("competitor_flight_no"),
        F.col("nearest.offer.departure_time").alias("competitor_time"),
        F.col("nearest.offer.price").alias("competitor_price"),
        F.col("nearest.apart").alias("minutes_apart"),
    )


def summarize_estimate_revisions(estimates: DataFrame) -> DataFrame:
    """Summarize current estimates per flight: the first and last values, and the largest run-to-run revision."""
    estimate = F.col("predicted_load_factor")
    day = F.col("observation_date")
    flight_window = group_window(PUBLISHED_FLIGHT).orderBy(day)
    return (
        estimates.withColumn(
            "revision", F.abs(estimate - F.lag(estimate).over(flight_window))
        )
        .groupBy(*PUBLISHED_FLIGHT)
        .agg(
            F.count("*").alias("runs"),
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            F.min_by(estimate, day).alias("first_estimate"),
            F.max_by(estimate, day).alias("last_estimate"),
            F.max("revision").alias("largest_revision"),
        )
    )


def estimate_convergence(estimates: DataFrame) -> DataFrame:
    """Measure how far current estimates differ from the final estimate, per carrier and days before departure.

    The departure-day estimate is the baseline, so flights without one are excluded.
    """
    estimate = F.col("predicted_load_factor")
    final_estimate = F.max(F.when(F.col("ap") == 0, estimate)).over(
        hashed_key_window(PUBLISHED_FLIGHT)
    )
    return (
        estimates.withColumn(
            "ap", advance_purchase("departure_date", "observation_date")
        )
        .withColumn("change", final_estimate - estimate)
        .where((F.col("ap") > 0) & F.col("change").isNotNull())
        .groupBy("carrier", "ap")
        .agg(
            F.count("*").alias("flights"),
            F.avg("change").alias("mean_change"),
            F.avg(F.abs("change")).alias("mean_absolute_change"),
        )
    )


def compare_market_load_factors(
    estimates: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Compare competitors' mean current estimate with the seat-weighted own load factor from typed snapshots.

    Estimates cover only a few of the inventory's dates, so snapshots are filtered to those dates before any shuffle.
    """
    date_keys = ["departure_date", "observation_date"]
    market_keys = ["origin", "destination", *date_keys]
    competitor_loads = materialize(
        estimates.dropna(subset=["origin", "destination"])
        .groupBy(*market_keys)
        .agg(
            F.count("*").alias("competitor_flights"),
            F.avg("predicted_load_factor").alias("competitor_lf"),
        )
    )
    matching_snapshots = snapshots.join(
        broadcast_if_small(competitor_loads.select(*date_keys).distinct()),
        date_keys,
        "semi",
    )
    own_loads = (
        filter_known_load(deduplicate_snapshots(matching_snapshots))
        .groupBy(*market_keys)
        .agg(
            F.count("*").alias("own_flights"),
            (F.sum("booked") / F.sum("capacity")).alias("own_lf"),
        )
    )
    return competitor_loads.join(own_loads, market_keys, "left").fillna(
        0, "own_flights"
    )
