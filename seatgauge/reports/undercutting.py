"""Report when, and by how much, competitors undercut the home airline on flights with similar departure times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatgauge.functions.flights import COMPETITOR_KEY, OWN_FLIGHT_KEY
from seatgauge.functions.schedule import minute_of_day
from seatgauge.operators.intervals import Overlap, overlap_join, find_consecutive_runs
from seatgauge.reports.markets import aggregate_own_fares_by_day
from seatgauge.runtime import materialize

MINUTES_PER_DAY = 1440
# Bin size for the range join. A fare typically stays unchanged for a few days.
DAYS_PER_BIN = 7


def find_undercut_periods(
    own_legs: DataFrame, competitor_fares: DataFrame, within_minutes: int = 120
) -> DataFrame:
    """Find runs of consecutive days on which a competitor undercut an own flight with a similar departure time.

    The daily gap is the own price minus the competitor's lowest price for departures within ``within_minutes``,
    including across midnight. ``max_gap`` and ``mean_gap`` aggregate over the run's ``days``. Only positive prices count.

    Both sides are collapsed into constant-price intervals, then range-joined on observation dates and departure time.
    Keeping only each competitor's cheapest flight per departure minute bounds the join fan-out.
    """
    own_daily_fares = aggregate_own_fares_by_day(own_legs).where(F.col("price") > 0)
    own_intervals = materialize(
        find_consecutive_runs(
            own_daily_fares, [*OWN_FLIGHT_KEY, "price"], "observation_date"
        ).withColumn("minute", _departure_epoch_minutes())
    )

    offer_keys = [*COMPETITOR_KEY, "route", "rival_minute"]
    offers = competitor_fares.where(F.col("price") > 0).withColumn(
        "rival_minute", _departure_epoch_minutes()
    )
    cheapest_offers = (
        offers.groupBy(*offer_keys, "observation_date")
        .agg(F.min("price").alias("rival_price"))
        .dropna()
    )
    competitor_intervals = find_consecutive_runs(
        cheapest_offers, [*offer_keys, "rival_price"], "observation_date"
    )
    competitor_intervals = competitor_intervals.withColumnsRenamed(
        {"first_day": "rival_first_day", "last_day": "rival_last_day"}
    )

    own_minute = F.col("minute")
    competitor_minute = F.col("rival_minute")
    departure_range = (own_minute - within_minutes, own_minute + within_minutes)
    time_overlap = Overlap(
        departure_range, (competitor_minute, competitor_minute), 2 * within_minutes + 1
    )
    date_overlap = Overlap(
        _to_epoch_day_range("first_day", "last_day"),
        _to_epoch_day_range("rival_first_day", "rival_last_day"),
        DAYS_PER_BIN,
    )
    pairs = overlap_join(
        own_intervals,
        competitor_intervals,
        ["country", "route"],
        time_overlap,
        date_overlap,
    )

    group_keys = [*OWN_FLIGHT_KEY, "competitor"]
    price_gap = F.col("price") - F.col("rival_price")
    overlapping_days = F.sequence(
        F.greatest("first_day", "rival_first_day"),
        F.least("last_day", "rival_last_day"),
    )
    undercut_days = pairs.where(price_gap > 0).withColumn(
        "day", F.explode(overlapping_days)
    )
    daily_gaps = undercut_days.groupBy(*group_keys, "day").agg(
        F.max(price_gap).alias("gap")
    )
    aggregations = (
        F.count("*").alias("days"),
        F.max("gap").alias("max_gap"),
        F.avg("gap").alias("mean_gap"),
    )
    return find_consecutive_runs(daily_gaps, group_keys, "day", *aggregations)


def _departure_epoch_minutes() -> Column:
    """Return a flight's departure time in minutes since the Unix epoch."""
    return F.unix_date("departure_date").cast("long") * MINUTES_PER_DAY + minute_of_day(
        F.col("departure_time")
    )


def _to_epoch_day_range(start_col: str, end_col: str) -> tuple[Column, Column]:
    return F.unix_date(start_col), F.unix_date(end_col)
