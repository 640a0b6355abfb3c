"""Reports on competitor schedules and pricing, derived from fare data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatgauge.functions.flights import (
    COMPETITOR_KEY,
    COMPETITOR_FLIGHT_KEY,
    split_flight_no,
    split_route,
)
from seatgauge.operators.keyed import group_window, hashed_key_window
from seatgauge.operators.ranking import add_row_numbers
from seatgauge.settings import RunSettings

TIMETABLE_ORDER = ("route", "departure_date", "departure_time", "flight_no")


def build_timetable(competitor_series: DataFrame) -> DataFrame:
    """Return each competitor's flights with a row number, ``seq``, ordered by route, date, time and designator."""
    flights_df = competitor_series.select(
        *COMPETITOR_FLIGHT_KEY, F.size("data").cast("long").alias("days_seen")
    )
    split_columns = {**split_flight_no(F.col("flight_no")), **split_route("route")}
    numbered_df = add_row_numbers(
        flights_df, COMPETITOR_KEY, TIMETABLE_ORDER, "seq"
    ).withColumns(split_columns)
    return numbered_df.select(
        *COMPETITOR_FLIGHT_KEY, "seq", *split_columns, "days_seen"
    )


def find_constant_fare_periods(daily_fares: DataFrame) -> DataFrame:
    """Return one row per period of consecutive days in which a competitor flight's price was unchanged."""
    flight_window = group_window(COMPETITOR_FLIGHT_KEY).orderBy("observation_date")
    day = F.col("observation_date")
    price = F.col("price")
    flagged_df = daily_fares.dropna(subset=["price", "observation_date"]).withColumns(
        {
            "previous_price": F.lag(price).over(flight_window),
            "continues": (F.datediff(day, F.lag(day).over(flight_window)) == 1)
            & (F.lag(price).over(flight_window) == price),
            "is_latest": F.lead(day).over(flight_window).isNull(),
        }
    )
    period_start = F.max(F.when(F.col("continues"), None).otherwise(day)).over(
        flight_window
    )
    return (
        flagged_df.withColumn("valid_from", period_start)
        .groupBy(*COMPETITOR_FLIGHT_KEY, "valid_from")
        .agg(
            F.max(day).alias("valid_to"),
            F.count("*").alias("days"),
            F.max(price).alias("price"),
            F.min_by("previous_price", day).alias("previous_price"),
            F.bool_or("is_latest").alias("is_latest"),
        )
    )


def fare_jumps(daily_fares: DataFrame, change: float = 0.25) -> DataFrame:
    """Return the competitor fares that rose or fell day over day by at least the fraction ``change``."""
    flight_window = hashed_key_window(COMPETITOR_FLIGHT_KEY).orderBy("observation_date")
    day = F.col("observation_date")
    price = F.col("price")
    prev_price = F.col("previous_price")
    lagged_price = F.when(
        F.datediff(day, F.lag(day).over(flight_window)) == 1,
        F.lag(price).over(flight_window),
    )
    direction = F.when(price >= (1 + change) * prev_price, "up").when(
        price <= (1 - change) * prev_price, "down"
    )
    return (
        daily_fares.where(price > 0)
        .select(
            *COMPETITOR_FLIGHT_KEY, day, lagged_price.alias("previous_price"), price
        )
        .withColumns({"price_ratio": price / prev_price, "direction": direction})
        .where(F.col("direction").isNotNull())
    )


def get_top_fare_movers(
    scoring_features: DataFrame, lag_days: int = 7, top_n: int = 10
) -> DataFrame:
    """Return each competitor's ``top_n`` flights by relative fare change over ``lag_days`` days, per direction."""
    price = F.col("price")
    lagged_price = F.col(f"price_{lag_days}")
    changed_df = scoring_features.where(
        (price > 0) & (lagged_price > 0) & (price != lagged_price)
    ).withColumns(
        {
            "price_ratio": price / lagged_price,
            "direction": F.when(price > lagged_price, "up").otherwise("down"),
        }
    )
    sort_key = F.when(price > lagged_price, -F.col("price_ratio")).otherwise(
        F.col("price_ratio")
    )
    rank_window = Window.partitionBy(*COMPETITOR_KEY, "direction").orderBy(
        sort_key, *TIMETABLE_ORDER
    )
    top_df = changed_df.withColumn("place", F.row_number().over(rank_window)).where(
        F.col("place") <= top_n
    )
    return top_df.select(
        *COMPETITOR_FLIGHT_KEY,
        "direction",
        F.col("place").cast("long"),
        price,
        lagged_price,
        "price_ratio",
    )


def find_withdrawn_flights(
    competitor_series: DataFrame,
    run: RunSettings,
    min_days_priced: int = 3,
    days_missing: int = 2,
) -> DataFrame:
    """Return upcoming flights that were on sale but have had no price for the last ``days_missing`` days.

    ``retimed`` flags flights whose number was priced more recently at another time on the same route and date.
    """
    priced_entries = F.filter("data", lambda entry: entry.price.isNotNull())
    latest_entry = F.get(priced_entries, 0)
    flights_df = competitor_series.select(
        *COMPETITOR_FLIGHT_KEY,
        F.size(priced_entries).cast("long").alias("days_priced"),
        F.date_sub("departure_date", latest_entry.ap.cast("int")).alias("last_seen"),
        latest_entry.price.alias("last_price"),
    )
    flight_date_window = hashed_key_window(
        [name for name in COMPETITOR_FLIGHT_KEY if name != "departure_time"]
    )
    flagged_df = flights_df.withColumn(
        "retimed", F.max("last_seen").over(flight_date_window) > F.col("last_seen")
    )
    is_withdrawn = F.col("last_seen") <= run.run_date - timedelta(days=days_missing)
    return flagged_df.where((F.col("days_priced") >= min_days_priced) & is_withdrawn)
