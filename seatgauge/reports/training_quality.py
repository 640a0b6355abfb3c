"""Training data quality reports: why own flights are included or excluded, and how their features are distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatgauge.functions.flights import (
    OWN_FLIGHT_KEY,
    designator_suffix,
    flight_join_key,
    parse_canonical_int,
)
from seatgauge.functions.measures import is_finite
from seatgauge.operators import series
from seatgauge.operators.features import numeric_names
from seatgauge.operators.keyed import (
    shuffle_left_join,
    nest_by_key,
    hashed_key_window,
    with_columns_evaluated_once,
)
from seatgauge.operators.matching import (
    CALENDAR_DAYS,
    FARE_JOIN_KEYS,
    build_fare_calendars,
    with_calendar_day,
)
from seatgauge.settings import RunSettings

PROFILE_QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)
# A KLL quantile sketch of this size has a rank error of at most about 0.1%, regardless of input size.
PROFILE_SKETCH_SIZE = 4096


def classify_flight_outcomes(
    flight_series: DataFrame, oversized_snapshots: DataFrame, run: RunSettings
) -> DataFrame:
    """Return each own flight's ``entries``, ``missing_prices`` and first failed check, or 'usable' if all pass.

    ``flight_series`` holds nested series, and ``oversized_snapshots`` the priced snapshots of flights too large to nest.
    """
    entry_count = F.size("data").cast("long")
    counts = {
        "entries": entry_count,
        "missing_prices": entry_count - F.size(F.array_compact("data.price")),
    }
    outcome = (
        F.when(~series.has_flown(), "cancelled")
        .when(~series.has_full_history(run), "wrong_length")
        .when(~series.is_fully_priced(), "unpriced")
        .when(~series.has_whole_curve(run), "short_curve")
        .otherwise("usable")
    )
    classified = series.repair_prices(
        flight_series.withColumns(counts), run
    ).withColumn("outcome", outcome)
    rejected = oversized_snapshots.groupBy(*OWN_FLIGHT_KEY).agg(
        F.count("*").alias("entries"),
        F.count_if(F.col("price").isNull()).alias("missing_prices"),
        F.when(F.bool_or(F.col("ap") == 0), "wrong_length")
        .otherwise("cancelled")
        .alias("outcome"),
    )
    return classified.select(*rejected.columns).union(rejected)


def audit_fare_matches(snapshots: DataFrame, legs: DataFrame) -> DataFrame:
    """Count snapshots per country, route and match ``outcome``: one fare, several, or the reason for having none.

    Snapshot counts are packed into the same calendar arrays as fares, so neither side shuffles one row per day.
    """
    calendar_keys = [*FARE_JOIN_KEYS, "first_ap"]
    daily_counts_sql = ", ".join(
        f"count_if(calendar_day = {day})" for day in range(CALENDAR_DAYS)
    )
    snapshot_calendars = (
        with_calendar_day(snapshots)
        .groupBy(*calendar_keys)
        .agg(F.expr(f"array({daily_counts_sql})").alias("counts"))
    )

    exact_key = flight_join_key(F.col("flight_no"))
    unpadded_key = parse_canonical_int(
        F.ltrim(designator_suffix(F.col("flight_no")), F.lit("0"))
    )
    join_key = F.coalesce(exact_key, unpadded_key)
    fare_calendars = with_columns_evaluated_once(
        build_fare_calendars(legs), is_exact=exact_key.isNotNull(), flight_no=join_key
    )
    designators = nest_by_key(
        fare_calendars, calendar_keys, ["is_exact", "prices"], "designators"
    )

    daily_rows = shuffle_left_join(
        snapshot_calendars, designators, calendar_keys
    ).select("*", F.posexplode("counts").alias("day", "snapshots"))
    quoted = F.filter(
        "designators", lambda designator: F.get(designator.prices, "day").isNotNull()
    )
    exact_matches = F.filter("quoted", lambda designator: designator.is_exact)
    outcome = (
        F.when(F.size("matches") > 1, "several")
        .when(is_finite(F.get(F.get("matches", 0).prices, "day")), "priced")
        .when(F.size("matches") == 1, "null_price")
        .when(F.size("quoted") > 0, "zero_padded")
        .otherwise("absent")
    )
    daily_matches = (
        daily_rows.where(F.col("snapshots") > 0)
        .withColumn("quoted", quoted)
        .withColumn("matches", exact_matches)
    )
    counts = daily_matches.groupBy("country", "route", outcome.alias("outcome")).agg(
        F.sum("snapshots").alias("snapshots")
    )
    route_total = F.sum("snapshots").over(Window.partitionBy("country", "route"))
    return counts.withColumn("share", F.col("snapshots") / route_total)


def find_price_gaps(
    flight_series: DataFrame, oversized_snapshots: DataFrame
) -> DataFrame:
    """Find each run of consecutive null prices per own flight, along with the prices on either side.

    Takes the same input DataFrames as ``classify_flight_outcomes``.
    """
    is_leading = F.col("later_price").isNull()
    is_trailing = F.col("earlier_price").isNull()
    kind = (
        F.when(is_leading & is_trailing, "whole")
        .when(is_leading, "leading")
        .when(is_trailing, "trailing")
        .otherwise("inner")
    )
    return (
        _find_gaps_in_series(flight_series)
        .unionByName(_find_gaps_in_snapshots(oversized_snapshots))
        .withColumn("kind", kind)
    )


def _find_gaps_in_series(flight_series: DataFrame) -> DataFrame:
    index = F.col("place")
    gap_length = F.col("length")
    later_price = F.get("data", index - 1).price
    entries = flight_series.select("*", F.posexplode("data").alias("place", "entry"))
    gap_starts = entries.where(
        F.col("entry.price").isNull() & (later_price.isNotNull() | (index == 0))
    )
    priced_flags = F.transform(
        F.slice("data.price", index + 1, F.size("data")),
        lambda price: price.isNotNull(),
    )
    gaps = gap_starts.withColumn(
        "length",
        F.array_position(F.array_append(priced_flags, True), True).cast("int") - 1,
    )
    return gaps.select(
        *OWN_FLIGHT_KEY,
        (index + 1).cast("long").alias("first_pos"),
        gap_length.cast("long").alias("gap_length"),
        F.col("entry.ap").alias("first_ap"),
        F.get("data", index + gap_length - 1).ap.alias("last_ap"),
        later_price.alias("later_price"),
        F.get("data", index + gap_length).price.alias("earlier_price"),
    )


def _find_gaps_in_snapshots(priced_snapshots: DataFrame) -> DataFrame:
    """Find price gaps in flat snapshots, collapsing duplicates into counts before the window to avoid skew."""
    flight_window = hashed_key_window(OWN_FLIGHT_KEY).orderBy(*series.OWN_ENTRY)
    cumulative_window = flight_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    entries = series.count_distinct_observations(priced_snapshots).withColumns(
        {
            "last_pos": F.sum("copies").over(cumulative_window),
            "later_price": F.lag("price").over(flight_window),
            "earlier_price": F.lead("price").over(flight_window),
            "is_last": F.lead("copies").over(flight_window).isNull(),
        }
    )
    first_pos = F.col("last_pos") - F.col("copies") + 1
    is_gap_start = F.col("later_price").isNotNull() | (first_pos == 1)
    gap_start = F.when(
        is_gap_start, F.struct(first_pos.alias("pos"), "ap", "later_price")
    )
    gaps = (
        entries.where(F.col("price").isNull())
        .withColumn(
            "start", F.last(gap_start, ignorenulls=True).over(cumulative_window)
        )
        .where(F.col("earlier_price").isNotNull() | F.col("is_last"))
    )
    return gaps.select(
        *OWN_FLIGHT_KEY,
        F.col("start.pos").alias("first_pos"),
        (F.col("last_pos") - F.col("start.pos") + 1).alias("gap_length"),
        F.col("start.ap").alias("first_ap"),
        F.col("ap").alias("last_ap"),
        "start.later_price",
        "earlier_price",
    )


def profile_features(features: DataFrame, lags: int) -> DataFrame:
    """Profile the label and each numeric feature per country: exact counts and range, and approximate quantiles."""
    quantiles_sql = ", ".join(f"{quantile}D" for quantile in PROFILE_QUANTILES)
    profile_exprs = [f"""struct(
            '{name}' AS name,
            count({name}) AS value_count,
            count(*) - count({name}) AS null_count,
            double(min({name})) AS min_value,
            double(max({name})) AS max_value,
            CASE WHEN count({name}) > 0 THEN kll_sketch_get_quantile_double(
                kll_sketch_agg_double(double({name}), {PROFILE_SKETCH_SIZE}), array({quantiles_sql})
            ) END AS quantiles
        )""" for name in ("lf", *numeric_names(lags))]
    country_profiles = features.groupBy("country").agg(
        F.array(*map(F.expr, profile_exprs)).alias("profiles")
    )
    return country_profiles.select("country", F.inline("profiles"))
