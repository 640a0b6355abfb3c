"""Data quality reports for the fare quote feed: validity, timeliness and daily completeness."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatgauge.functions.measures import is_finite
from seatgauge.functions.schedule import business_date, is_malformed_time
from seatgauge.operators.fares import LEG_KINDS, has_leg, is_nonstop, leg_price
from seatgauge.settings import RunSettings

AIRPORT_PATTERN = r"\A[A-Z]{3}\z"
DESIGNATOR_PATTERN = r"\A[A-Z0-9]{2}[0-9]+\z"
REQUIRED_FIELDS = (
    "source",
    "observation_date",
    "origin",
    "destination",
    "outbound_flight_no",
    "outbound_departure_date",
)

# A new delivery session starts when a source has been inactive for longer than this gap.
DELIVERY_SESSION_GAP = timedelta(minutes=30)
VOLUME_METRICS = ("quotes", "nonstop_quotes", "priced_legs")


def _any_column_matches(
    predicate: Callable[[Column], Column], *column_names: str
) -> Column:
    return reduce(or_, [predicate(F.col(name)) for name in column_names])


def build_quote_validation_rules() -> dict[str, Column]:
    """Map each rule name to a condition that is true when a quote violates the rule."""
    one_way_flag = F.col("is_one_way")
    return {
        "missing_field": _any_column_matches(F.isnull, *REQUIRED_FIELDS),
        "bad_flag": one_way_flag.isNull() | ~one_way_flag.isin(0, 1),
        "bad_code": _any_column_matches(
            lambda code: ~code.rlike(AIRPORT_PATTERN), "origin", "destination"
        ),
        "bad_designator": _any_column_matches(
            lambda designator: ~designator.rlike(DESIGNATOR_PATTERN),
            "outbound_flight_no",
            "inbound_flight_no",
        ),
        "bad_time": _any_column_matches(
            is_malformed_time, "outbound_departure_time", "inbound_departure_time"
        ),
        "bad_price": _any_column_matches(
            lambda fare: (fare <= 0) | ~is_finite(fare),
            "price_exc",
            "price_outbound",
            "price_inbound",
        ),
        "half_priced": (one_way_flag == 0)
        & (F.isnull("price_outbound") != F.isnull("price_inbound")),
        "departed": F.col("outbound_departure_date") < F.col("observation_date"),
        "blank_stop": _any_column_matches(
            lambda stopover: stopover == "",
            "outbound_travel_stop_over",
            "inbound_travel_stop_over",
        ),
    }


def find_invalid_quotes(quotes: DataFrame) -> DataFrame:
    """Return the quotes that fail validation, listing every violated rule in ``broken_rules``."""
    rules = build_quote_validation_rules()
    violated_rules = F.array_compact(
        F.array(*[F.when(is_violated, name) for name, is_violated in rules.items()])
    )
    return quotes.where(reduce(or_, rules.values())).withColumn(
        "broken_rules", violated_rules
    )


def count_rule_violations(quotes: DataFrame, invalid_quotes: DataFrame) -> DataFrame:
    """Count invalid ``quotes`` per family, country and rule, with their ``share`` of the family and country total."""
    totals = quotes.groupBy("family", "country").agg(F.count("*").alias("all_quotes"))
    violations = invalid_quotes.select(
        "family", "country", F.explode("broken_rules").alias("rule")
    )
    counts = violations.groupBy("family", "country", "rule").agg(
        F.count("*").alias("quotes")
    )
    share = F.col("quotes") / F.col("all_quotes")
    return counts.join(totals, ["family", "country"]).select(
        *counts.columns, share.alias("share")
    )


def compute_feed_lateness(quotes: DataFrame) -> DataFrame:
    """Count late-arriving quotes and measure their delay in days, per family, country and business date of arrival."""
    dated_quotes = quotes.withColumn("business_date", business_date("loaded_at"))
    delay_days = F.datediff("business_date", "observation_date").cast("long")
    return dated_quotes.groupBy("family", "country", "business_date").agg(
        F.count("*").alias("quotes"),
        F.count_if(delay_days > 0).alias("late_quotes"),
        F.count_if(delay_days.isNull()).alias("undated_quotes"),
        F.max(delay_days).alias("max_delay"),
        F.avg(delay_days).alias("mean_delay"),
    )


def find_source_outages(
    legs: DataFrame, competitors: DataFrame, since: date, run: RunSettings
) -> DataFrame:
    """Find each range of consecutive days, from ``since`` to the run date, on which a competitor has no fares.

    A single missing day disqualifies a flight, so an outage blocks estimates until it falls outside the price history.
    """
    competitor_key = ("country", "competitor")
    day = F.col("observation_date")
    observed_days = (
        legs.where(day.between(since, run.run_date))
        .select(*competitor_key, day)
        .distinct()
    )
    sentinel_dates = F.lit(
        [since - timedelta(days=1), run.run_date + timedelta(days=1)]
    )
    padded_days = observed_days.union(
        competitors.select(*competitor_key, F.explode(sentinel_dates))
    )
    outages = padded_days.select(
        *competitor_key,
        F.date_add(
            F.lag(day).over(Window.partitionBy(*competitor_key).orderBy(day)), 1
        ).alias("first_day"),
        F.date_sub(day, 1).alias("last_day"),
    ).where(F.col("first_day") <= F.col("last_day"))
    blocked_until = F.date_add("last_day", run.lags)
    return outages.withColumns(
        {
            "days": (F.datediff("last_day", "first_day") + 1).cast("long"),
            "blocked_until": blocked_until,
            "blocks_today": blocked_until >= run.run_date,
        }
    )


def compute_quote_volumes(quotes: DataFrame) -> DataFrame:
    """Compute each quote's contribution to its source's ``VOLUME_METRICS``."""
    priced_flags = [
        has_leg(F.lit(kind)) & leg_price(F.lit(kind)).isNotNull() for kind in LEG_KINDS
    ]
    return quotes.select(
        "loaded_at",
        "country",
        "source",
        F.lit(1).alias("quotes"),
        is_nonstop().cast("int").alias("nonstop_quotes"),
        sum(
            F.when(is_nonstop() & is_priced, 1).otherwise(0)
            for is_priced in priced_flags
        ).alias("priced_legs"),
    )


def sliding_volumes(volumes: DataFrame) -> DataFrame:
    """Sum ``compute_quote_volumes`` output over 24-hour windows that slide every six hours from midnight UTC."""
    tumbling_totals = add_volumes(
        volumes.withColumn("window_start", F.window("loaded_at", "6 hours").start)
    )
    return add_volumes(
        tumbling_totals.withColumn(
            "window_start", F.window("window_start", "24 hours", "6 hours").start
        )
    )


def add_volumes(volumes: DataFrame) -> DataFrame:
    """Sum the volume metrics per ``window_start``, country and source."""
    totals = [F.sum(name).alias(name) for name in VOLUME_METRICS]
    return volumes.groupBy("window_start", "country", "source").agg(*totals)


def delivery_fragments(quotes: DataFrame) -> DataFrame:
    """Pre-aggregate quotes into tumbling windows one session gap long, so each fragment belongs to one delivery."""
    period = F.floor(
        F.unix_seconds("loaded_at") / DELIVERY_SESSION_GAP.total_seconds()
    ).alias("period")
    fragments = quotes.groupBy("country", "source", period).agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count("*").alias("quotes"),
        F.min("observation_date").alias("oldest_observation"),
        F.max("observation_date").alias("newest_observation"),
    )
    return fragments.drop("period")


def unite_deliveries(fragments: DataFrame) -> DataFrame:
    """Merge a source's fragments, or existing deliveries, that overlap or fall within the session gap of each other."""
    source_window = Window.partitionBy("country", "source").orderBy("first_loaded_at")
    previous_end = F.max("last_loaded_at").over(
        source_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros("first_loaded_at") - F.unix_micros(previous_end)
    flagged = fragments.withColumn(
        "starts_delivery",
        gap_micros > DELIVERY_SESSION_GAP // timedelta(microseconds=1),
    )
    sessionized = flagged.withColumn(
        "delivery", F.count_if("starts_delivery").over(source_window)
    )
    deliveries = sessionized.groupBy("country", "source", "delivery").agg(
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
        F.sum("quotes").alias("quotes"),
        F.min("oldest_observation").alias("oldest_observation"),
        F.max("newest_observation").alias("newest_observation"),
    )
    return deliveries.drop("delivery")
