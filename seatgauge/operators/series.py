"""Flight series: one row per flight, with its observations nested in the array ``data``.

Entries are sorted by ascending ``ap``, so the one nearest departure comes first. Once a flight's rows are nested,
every downstream step (repair, lags, curves) is a projection, and the flight is stored and shuffled as one small row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatgauge.functions.flights import COMPETITOR_FLIGHT_KEY, OWN_FLIGHT_KEY
from seatgauge.functions.measures import (
    finite_or_null,
    has_no_null,
    highest_price_per_day,
)
from seatgauge.functions.schedule import advance_purchase
from seatgauge.operators.fares import drop_malformed_legs
from seatgauge.operators.keyed import (
    nest_by_key,
    hashed_key_window,
    with_columns_evaluated_once,
)
from seatgauge.operators.matching import FARE_JOIN_KEYS, attach_fares_to_series
from seatgauge.operators.ranking import add_row_numbers
from seatgauge.runtime import materialize
from seatgauge.settings import RunSettings

OWN_ENTRY = ("ap", "price", "lf")
COMPETITOR_ENTRY = ("ap", "price")


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def count_distinct_observations(priced_snapshots: DataFrame) -> DataFrame:
    """Return each own flight's distinct entries, with their occurrence count in ``copies``."""
    return priced_snapshots.groupBy(*OWN_FLIGHT_KEY, *OWN_ENTRY).agg(
        F.count("*").alias("copies")
    )


def build_training_series(snapshots: DataFrame, legs: DataFrame) -> DataFrame:
    """Build each own flight's series, with one entry per snapshot and matching fare. Split off hot keys first."""
    return attach_fares_to_series(
        nest_by_key(snapshots, OWN_FLIGHT_KEY, ["ap", "lf"], "data", FARE_JOIN_KEYS),
        legs,
    )


def build_hot_key_series(priced_snapshots: DataFrame) -> DataFrame:
    """Build training series from any number of priced snapshots. Duplicates are kept as counts until the last step."""
    nested = nest_by_key(
        count_distinct_observations(priced_snapshots),
        OWN_FLIGHT_KEY,
        [*OWN_ENTRY, "copies"],
        "data",
    )
    repeated = F.transform(
        "data",
        lambda entry: F.array_repeat(
            entry.dropFields("copies"), entry.copies.cast("int")
        ),
    )
    return nested.withColumn("data", F.flatten(repeated))


def number_observations(priced_snapshots: DataFrame) -> DataFrame:
    """Number each flight's observations without collecting a whole flight into one task.

    Equivalent to ``unnest_series(build_hot_key_series(priced_snapshots))``.
    """
    observations = materialize(
        priced_snapshots.select(
            *OWN_FLIGHT_KEY, *OWN_ENTRY, F.monotonically_increasing_id().alias("copy")
        )
    )
    return add_row_numbers(
        observations, OWN_FLIGHT_KEY, [*OWN_ENTRY, "copy"], "pos"
    ).select(*OWN_FLIGHT_KEY, "pos", *OWN_ENTRY)


def has_flown() -> Column:
    """Return whether an own series has an observation on its departure day."""
    return F.array_contains("data.ap", 0)


def has_full_history(run: RunSettings) -> Column:
    """Return whether an own series has exactly the length training requires. Counts entries, not distinct days."""
    return F.size("data") == run.history_days + 1


def filter_complete_training_series(series: DataFrame, run: RunSettings) -> DataFrame:
    """Keep the own flights that have flown and have a full history."""
    return series.where(has_full_history(run) & has_flown())


def competitor_series(legs: DataFrame, run: RunSettings) -> DataFrame:
    """Build a series per ``run_date`` and competitor flight, with the highest price for each day it was quoted.

    Legs observed outside the ``lags``-day lookback window ending on their ``run_date`` produce no entry.
    """
    flights = (
        drop_malformed_legs(legs)
        .withColumn("days_ago", F.datediff("run_date", "observation_date"))
        .groupBy("run_date", *COMPETITOR_FLIGHT_KEY)
        .agg(highest_price_per_day("days_ago", run.lags + 1).alias("prices"))
    )

    def build_entry(price: Column, days_ago: Column) -> Column:
        ap = advance_purchase("departure_date", "run_date") + days_ago
        return F.when(
            price.isNotNull(),
            F.struct(ap.alias("ap"), finite_or_null(price).alias("price")),
        )

    return with_columns_evaluated_once(
        flights, data=F.array_compact(F.transform("prices", build_entry))
    ).drop("prices")


def build_rolling_competitor_series(
    daily_fares: DataFrame, run: RunSettings
) -> DataFrame:
    """Build each competitor flight's point-in-time series as of every ``observation_date``."""
    lookback_window = (
        hashed_key_window(COMPETITOR_FLIGHT_KEY).orderBy("ap").rangeBetween(0, run.lags)
    )
    data = F.sort_array(
        F.collect_list(F.struct(*COMPETITOR_ENTRY)).over(lookback_window)
    )
    return (
        daily_fares.where(F.col("ap").between(0, run.history_days))
        .withColumn("data", data)
        .where(F.col("ap") <= run.horizon)
        .select(*COMPETITOR_FLIGHT_KEY, "observation_date", "data")
    )


def filter_complete_scoring_series(series: DataFrame, run: RunSettings) -> DataFrame:
    """Keep the competitor flights quoted on the run date and on each of the preceding ``lags`` days."""
    return series.where(F.size("data") == run.lags + 1)


def replace_departure_price(series: DataFrame) -> DataFrame:
    """Replace the first entry's price with the second's, even if null, because departure-day fares are unreliable."""
    first_entry = F.get("data", 0).withField("price", F.get("data", 1).price)
    return series.withColumn(
        "data", F.concat(F.array(first_entry), F.slice("data", 2, F.size("data")))
    )


def interpolate_prices(series: DataFrame, limit: int) -> DataFrame:
    """Fill up to ``limit`` consecutive null prices after each known price.

    Prices are linearly interpolated by position, or forward-filled if no known price follows. Leading nulls
    are left unfilled.
    """
    data = F.col("data")
    priced_positions = F.transform(
        data.price, lambda price, position: F.when(price.isNotNull(), position)
    )
    filled = _bind_once(
        priced_positions,
        lambda positions: F.transform(data, _make_interpolator(data, positions, limit)),
    )
    return with_columns_evaluated_once(
        series, data=F.when(has_no_null(data.price), data).otherwise(filled)
    )


def _make_interpolator(
    data: Column, priced_positions: Column, limit: int
) -> Callable[[Column, Column], Column]:
    def interpolate_entry(entry: Column, position: Column) -> Column:
        prev_position = F.array_max(F.slice(priced_positions, 1, position))
        next_position = F.array_min(
            F.slice(priced_positions, position + 1, F.size(data))
        )
        prev_price = F.get(data, prev_position).price
        next_price = F.get(data, next_position).price
        interpolated = (next_price - prev_price) / (next_position - prev_position) * (
            position - prev_position
        ) + prev_price
        filled_price = F.when(
            position - prev_position <= limit, F.coalesce(interpolated, prev_price)
        )
        return F.when(
            entry.price.isNull(), entry.withField("price", filled_price)
        ).otherwise(entry)

    return interpolate_entry


def repair_prices(series: DataFrame, run: RunSettings) -> DataFrame:
    """Replace own flights' departure-day prices and fill gaps before training. Competitor prices are never repaired."""
    return interpolate_prices(replace_departure_price(series), run.fill_limit)


def is_fully_priced() -> Column:
    """Return whether every entry in a series has a price."""
    return has_no_null(F.col("data.price"))


def filter_fully_priced_series(series: DataFrame) -> DataFrame:
    """Keep the flights with no null prices."""
    return series.where(is_fully_priced())


def filter_scorable_series(series: DataFrame, run: RunSettings) -> DataFrame:
    """Keep the competitor flights that produce a feature row: complete and fully priced without repair."""
    return filter_fully_priced_series(filter_complete_scoring_series(series, run))


def booking_curve(run: RunSettings) -> Column:
    """Return an own series' load factors over the horizon, nearest departure first."""
    return F.slice("data.lf", 1, run.horizon + 1)


def has_whole_curve(run: RunSettings) -> Column:
    """Return whether an own series has a load factor for every entry of its booking curve."""
    return has_no_null(booking_curve(run))


def extract_booking_curves(series: DataFrame, run: RunSettings) -> DataFrame:
    """Keep the trainable flights whose booking curve has no nulls, and add it as ``curve``."""
    return series.where(has_whole_curve(run)).withColumn("curve", booking_curve(run))


def unnest_series(series: DataFrame) -> DataFrame:
    """Explode each series to one row per entry, with its flight's columns and its one-based position ``pos``."""
    flight_cols = [name for name in series.columns if name != "data"]
    entries = series.select(*flight_cols, F.posexplode("data").alias("place", "entry"))
    return entries.select(
        *flight_cols, (F.col("place") + 1).cast("long").alias("pos"), "entry.*"
    )
