"""Join seat snapshots to their matching own fares.

Fares are first aggregated into calendars: one fixed-size row per designator, with a price for each day before
departure. A flight is then shuffled and joined as that single row, regardless of how many quotes it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatgauge.functions.flights import flight_join_key
from seatgauge.functions.measures import finite_or_null, has_finite_range, is_finite
from seatgauge.operators.fares import collect_daily_prices
from seatgauge.operators.keyed import (
    shuffle_left_join,
    nest_by_key,
    hashed_key_window,
    with_columns_evaluated_once,
)
from seatgauge.operators.skew import salted_left_join

# Join keys between a seat snapshot and its flight's fares.
FARE_JOIN_KEYS = ("country", "route", "departure_date", "flight_no")

# One calendar covers a training history of the default length. Days outside it go into additional calendars.
CALENDAR_DAYS = 36


def key_by_flight_number(own_fares: DataFrame) -> DataFrame:
    """Replace the designator in own legs or daily fares with the ``flight_no`` join key used by snapshots."""
    return with_columns_evaluated_once(
        own_fares, flight_no=flight_join_key(F.col("flight_no"))
    )


def with_calendar_day(df: DataFrame) -> DataFrame:
    """Add the calendar start (``first_ap``) and the offset from it (``calendar_day``) to snapshots or fares."""
    ap = F.datediff("departure_date", "observation_date")
    day = F.pmod(ap, F.lit(CALENDAR_DAYS))
    return df.withColumns({"first_ap": ap - day, "calendar_day": day})


def build_fare_calendars(own_fares: DataFrame) -> DataFrame:
    """Aggregate own legs or daily fares into ``prices``: each designator's daily maximum, starting at ``first_ap``."""
    dated_fares = with_calendar_day(own_fares).where(F.col("first_ap").isNotNull())
    return collect_daily_prices(
        dated_fares, [*FARE_JOIN_KEYS, "first_ap"], "calendar_day", CALENDAR_DAYS
    )


def attach_fares(
    snapshots: DataFrame, own_fares: DataFrame, hot_keys: DataFrame | None = None
) -> DataFrame:
    """Add the highest same-day ``price`` from own legs or daily fares to each snapshot, or null if there is none.

    A snapshot is duplicated if two designators end in its flight number, as with a codeshare. ``hot_keys`` is an
    optional precomputed ``find_hot_keys`` result for the snapshots.
    """
    price = F.get("prices", "calendar_day")
    dated_snapshots = with_calendar_day(snapshots)
    calendars = key_by_flight_number(build_fare_calendars(own_fares))
    joined = salted_left_join(
        dated_snapshots,
        calendars,
        [*FARE_JOIN_KEYS, "first_ap"],
        price.isNotNull(),
        hot=hot_keys,
    )
    return joined.select(*snapshots.columns, finite_or_null(price).alias("price"))


def attach_fares_to_series(series: DataFrame, own_fares: DataFrame) -> DataFrame:
    """Like ``attach_fares``, but for flights whose snapshots are nested in ``data`` as (``ap``, ``lf``) structs."""
    keyed_calendars = key_by_flight_number(build_fare_calendars(own_fares)).where(
        F.col("flight_no").isNotNull()
    )
    calendars = nest_by_key(
        keyed_calendars, FARE_JOIN_KEYS, ["first_ap", "prices"], "calendars"
    )

    def get_price(entry: Column, calendar: Column) -> Column:
        return F.get(calendar.prices, entry.ap.cast("int") - calendar.first_ap)

    def with_price(entry: Column, price: Column) -> Column:
        return F.struct(
            entry.ap.alias("ap"),
            finite_or_null(price).alias("price"),
            entry.lf.alias("lf"),
        )

    def expand_matches(entry: Column) -> Column:
        matches = F.array_compact(
            F.transform("calendars", lambda calendar: get_price(entry, calendar))
        )
        prices = F.when(F.size(matches) > 0, matches).otherwise(F.array(F.lit(None)))
        return F.transform(prices, lambda price: with_price(entry, price))

    multi_calendar_data = F.sort_array(F.flatten(F.transform("data", expand_matches)))
    first_calendar = F.get("calendars", 0)
    all_days = F.sequence(F.lit(0), F.lit(CALENDAR_DAYS - 1)).cast("array<bigint>")
    single_calendar_data = F.transform(
        "data", lambda entry: with_price(entry, get_price(entry, first_calendar))
    )
    # Fast path: lambdas are interpreted per element, so use arrays_zip for flights with one snapshot per calendar day.
    is_daily = (
        (first_calendar.first_ap == 0)
        & (F.col("data.ap") == all_days)
        & has_finite_range(first_calendar.prices)
    )
    zipped = F.arrays_zip(
        F.col("data.ap").alias("ap"),
        first_calendar.prices.alias("price"),
        F.col("data.lf").alias("lf"),
    )
    data = (
        F.when(F.size("calendars") > 1, multi_calendar_data)
        .when(is_daily, zipped)
        .otherwise(single_calendar_data)
    )
    return with_columns_evaluated_once(
        shuffle_left_join(series, calendars, FARE_JOIN_KEYS), data=data
    ).drop("calendars")


def attach_last_known_fares(
    snapshots: DataFrame, legs: DataFrame, hot_keys: DataFrame | None = None
) -> DataFrame:
    """Add the latest own ``price`` as of each snapshot's observation date, with its ``fare_date`` and ``age_days``.

    A fare is valid until the flight's next fare, and same-day ties resolve to the highest price, so each snapshot
    matches at most one fare.
    """
    fare_date = F.col("fare_date")
    snapshot_date = F.col("observation_date")
    # Repartition for both the window and the join before exploding the calendars into daily rows.
    calendars = key_by_flight_number(build_fare_calendars(legs)).repartition(
        F.xxhash64(*FARE_JOIN_KEYS), *FARE_JOIN_KEYS
    )
    valid_fares = (
        calendars.select(
            *FARE_JOIN_KEYS,
            "first_ap",
            F.posexplode("prices").alias("calendar_day", "price"),
        )
        .where(is_finite(F.col("price")))
        .withColumn(
            "fare_date",
            F.date_sub("departure_date", F.col("first_ap") + F.col("calendar_day")),
        )
        .withColumn(
            "next_date",
            F.lead(fare_date).over(
                hashed_key_window(FARE_JOIN_KEYS).orderBy(fare_date, "price")
            ),
        )
    )
    is_valid = (fare_date <= snapshot_date) & (
        F.col("next_date").isNull() | (snapshot_date < F.col("next_date"))
    )
    joined = salted_left_join(
        snapshots, valid_fares, FARE_JOIN_KEYS, is_valid, hot=hot_keys
    )
    age_days = F.datediff(snapshot_date, fare_date).cast("long").alias("age_days")
    return joined.select(*snapshots.columns, "price", fare_date, age_days)
