"""Validate, parse and deduplicate seat inventory snapshots, and select those used for training."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatgauge.functions import schedule
from seatgauge.functions.flights import OWN_FLIGHT_KEY, route_key
from seatgauge.functions.measures import load_factor
from seatgauge.operators.keyed import get_max_row_per_key, with_columns_evaluated_once
from seatgauge.settings import RunSettings

# Omits the departure time so that a retimed flight keeps the same key.
SCHEDULED_FLIGHT = ("route", "departure_date", "flight_no")
SNAPSHOT_KEY = (*SCHEDULED_FLIGHT, "observation_date")

# Deduplication keeps the snapshot that ranks highest on these columns for each key.
SNAPSHOT_PRECEDENCE = ("loaded_at", "booked", "capacity", "departure_time", "origin")

# Zero-padded dates in this range use a lookup table; other strings are parsed. Affects performance only, not results.
COMMON_DATE_RANGE = (date(2000, 1, 1), date(2049, 12, 31))


def _malformed_field_checks(
    observation_date: Column | None = None, departure_date: Column | None = None
) -> dict[str, Column]:
    return {
        "scheffdate": schedule.is_malformed_date(F.col("scheffdate"), observation_date),
        "dept_date": schedule.is_malformed_date(F.col("dept_date"), departure_date),
        "dept_time": schedule.is_malformed_time(F.col("dept_time")),
    }


def is_malformed(
    observation_date: Column | None = None, departure_date: Column | None = None
) -> Column:
    """Return true for raw rows with an unparseable date or time. Pass already parsed dates to avoid reparsing."""
    return F.greatest(
        *_malformed_field_checks(observation_date, departure_date).values()
    )


def with_fast_path_dates(inventory: DataFrame) -> DataFrame:
    """Add ``usual_scheffdate`` and ``usual_dept_date`` by lookup; null unless zero-padded and in ``COMMON_DATE_RANGE``.

    ``is_usual`` flags rows with both dates and a valid zero-padded time, which cannot be malformed. A broadcast lookup
    is much cheaper than parsing and validating each string.
    """
    spark, (start_date, end_date) = inventory.sparkSession, COMMON_DATE_RANGE
    day = F.date_add(F.lit(start_date), F.col("id").cast("int"))
    dates = spark.range(0, (end_date - start_date).days + 1, 1, 1).select(
        day.cast("string").alias("text"), day.alias("value")
    )
    times = spark.range(0, 24 * 60, 1, 1).selectExpr(
        "format_string('%02d:%02d', id div 60, id % 60)", "id"
    )
    df, is_fast_path = inventory, F.lit(True)
    for name, lookup in {
        "scheffdate": dates,
        "dept_date": dates,
        "dept_time": times,
    }.items():
        df = df.join(F.broadcast(lookup.toDF(name, f"usual_{name}")), name, "left")
        is_fast_path &= F.col(f"usual_{name}").isNotNull()
    return df.select(
        *inventory.columns,
        "usual_scheffdate",
        "usual_dept_date",
        is_fast_path.alias("is_usual"),
    )


def malformed_snapshots(inventory: DataFrame) -> DataFrame:
    """Return raw rows with an unparseable date or time, listing the invalid columns in ``bad_fields``."""
    bad_fields = [
        F.when(is_invalid, name)
        for name, is_invalid in _malformed_field_checks().items()
    ]
    return inventory.where(is_malformed()).withColumn(
        "bad_fields", F.concat_ws(",", *bad_fields)
    )


def parse_snapshots(inventory: DataFrame) -> DataFrame:
    """Parse raw rows, drop malformed ones, and derive route, days to departure, hour band and load factor.

    The expensive validation filter depends on the parsed dates, so Spark cannot push it below an upstream join.
    """
    parsed = with_columns_evaluated_once(
        with_fast_path_dates(inventory),
        observation_date=F.coalesce(
            "usual_scheffdate", schedule.parse_date(F.col("scheffdate"))
        ),
        departure_date=F.coalesce(
            "usual_dept_date", schedule.parse_date(F.col("dept_date"))
        ),
    )
    return parsed.where(
        F.col("is_usual")
        | ~is_malformed(F.col("observation_date"), F.col("departure_date"))
    ).select(
        F.col("orgn").alias("origin"),
        F.col("dstn").alias("destination"),
        route_key("orgn", "dstn").alias("route"),
        "observation_date",
        "departure_date",
        schedule.padded_time(F.col("dept_time")).alias("departure_time"),
        schedule.departure_hour(F.col("dept_time")).alias("departure_hour"),
        F.col("flt").alias("flight_no"),
        schedule.advance_purchase("departure_date", "observation_date").alias("ap"),
        F.col("cap").alias("capacity"),
        F.col("tot_bkd").alias("booked"),
        load_factor(F.col("tot_bkd"), F.col("cap")).alias("lf"),
        "loaded_at",
    )


def parse_snapshots_departing_between(
    inventory: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Apply ``parse_snapshots`` to flights departing between ``start_date`` and ``end_date``, inclusive.

    A filter on a parsed date cannot be pushed down, and unpadded date strings do not sort chronologically.
    Their year prefix does, so filtering on it lets the scan skip all other years.
    """
    in_year_range = F.col("dept_date").between(
        f"{start_date.year:04d}", f"{end_date.year:04d}-99"
    )
    return parse_snapshots(inventory.where(in_year_range)).where(
        F.col("departure_date").between(start_date, end_date)
    )


def get_country_airports(airports: DataFrame) -> DataFrame:
    """Return distinct ``country`` and ``airport`` pairs. A border airport may belong to two countries."""
    pairs = airports.select(
        F.col("country_code").alias("country"), F.col("airport_code").alias("airport")
    )
    return pairs.dropna().distinct()


def filter_domestic_flights(snapshots: DataFrame, airports: DataFrame) -> DataFrame:
    """Return each snapshot once per ``country`` that contains both its origin and destination."""
    country_airports = get_country_airports(airports)
    with_country = snapshots.join(
        country_airports.withColumnRenamed("airport", "origin"), "origin"
    )
    return with_country.join(
        country_airports.withColumnRenamed("airport", "destination"),
        ["country", "destination"],
        "semi",
    )


def filter_training_window(df: DataFrame, run: RunSettings) -> DataFrame:
    """Keep rows whose departure date is within the run's training span."""
    return df.where(F.col("departure_date").between(*run.training_span))


def filter_history_horizon(df: DataFrame, run: RunSettings) -> DataFrame:
    """Keep rows observed at most ``history_days`` before departure, including those observed after departure."""
    return df.where(F.col("ap") <= run.history_days)


def select_domestic_observations(
    snapshots: DataFrame, airports: DataFrame
) -> DataFrame:
    """Filter parsed snapshots to domestic flights and select the columns needed for training."""
    return filter_domestic_flights(snapshots, airports).select(
        *OWN_FLIGHT_KEY, "departure_hour", "observation_date", "ap", "lf"
    )


def extract_domestic_snapshots(
    inventory: DataFrame, airports: DataFrame, run: RunSettings
) -> DataFrame:
    """Parse raw rows into snapshots of domestic flights that departed within the training span.

    Rows are filtered by origin airport first, so a single-country run does not parse every country's snapshots.
    """
    origins = get_country_airports(airports).select(F.col("airport").alias("orgn"))
    origin_inventory = inventory.join(origins, "orgn", "semi")
    return select_domestic_observations(
        parse_snapshots_departing_between(origin_inventory, *run.training_span),
        airports,
    )


def extract_training_snapshots(
    inventory: DataFrame, airports: DataFrame, run: RunSettings
) -> DataFrame:
    """Return the rows from ``extract_domestic_snapshots`` that fall within the training history horizon."""
    return filter_history_horizon(
        extract_domestic_snapshots(inventory, airports, run), run
    )


def has_snapshot_key() -> Column:
    """Return true for parsed snapshots whose ``SNAPSHOT_KEY`` columns are all non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in SNAPSHOT_KEY))


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Deduplicate parsed snapshots by flight and observation date, so that corrections supersede earlier loads."""
    return get_max_row_per_key(
        snapshots.where(has_snapshot_key()), SNAPSHOT_KEY, SNAPSHOT_PRECEDENCE
    )


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each flight's latest parsed snapshot by observation date, breaking ties by ``SNAPSHOT_PRECEDENCE``."""
    order_cols = ("observation_date", *SNAPSHOT_PRECEDENCE)
    return get_max_row_per_key(
        snapshots.where(has_snapshot_key()), SCHEDULED_FLIGHT, order_cols
    )


def filter_known_load(snapshots: DataFrame) -> DataFrame:
    """Keep parsed snapshots with a measured load factor: positive capacity and a non-null booking count."""
    return snapshots.where((F.col("capacity") > 0) & F.col("booked").isNotNull())
