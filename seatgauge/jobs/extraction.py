"""Shared pipelines that build own and competitor flight series from the input tables for all other jobs."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatgauge.functions.flights import OWN_FLIGHT_KEY
from seatgauge.operators import fares, features, inventory, matching, series
from seatgauge.operators.keyed import null_safe_join, union_all
from seatgauge.operators.skew import (
    find_hot_keys,
    in_key_sample,
    sample_keys,
    split_by_hot_keys,
)
from seatgauge.runtime import (
    MAX_BROADCAST_KEYS,
    collect_summary,
    materialize,
    make_unique_path,
)
from seatgauge.settings import RunSettings
from seatgauge.sources.exports import quarantine_rows
from seatgauge.sources.inputs import Inputs

log = logging.getLogger(__name__)


def read_training_snapshots(inputs: Inputs, run: RunSettings) -> DataFrame:
    """Read the training window's domestic seat snapshots that fall within the history horizon."""
    return inventory.extract_training_snapshots(inputs.inventory, inputs.airports, run)


def read_training_legs(inputs: Inputs, run: RunSettings) -> DataFrame:
    """Read the home airline's fare legs that can be joined to training snapshots."""
    return fares.extract_training_legs(inputs.fare_history, inputs.own_sources, run)


def find_hot_flights(
    inputs: Inputs, run: RunSettings, sample_df: DataFrame | None = None
) -> DataFrame:
    """Find hot flight keys in the training snapshots, using ``sample_df`` or a new sample of the raw rows."""
    raw_sample = sample_keys(inputs.inventory) if sample_df is None else sample_df
    key_cols = ["origin", "destination", "departure_time", *inventory.SCHEDULED_FLIGHT]
    hot_keys = find_hot_keys(
        inventory.filter_history_horizon(
            inventory.parse_snapshots_departing_between(raw_sample, *run.training_span),
            run,
        ),
        key_cols,
    )
    return inventory.filter_domestic_flights(hot_keys, inputs.airports).select(
        *OWN_FLIGHT_KEY, "sampled"
    )


def find_oversized_flights(
    inputs: Inputs, run: RunSettings, sample_df: DataFrame | None = None
) -> DataFrame:
    """Find hot flights whose sampled snapshot count alone exceeds the limit for a training series."""
    return find_hot_flights(inputs, run, sample_df).where(
        F.col("sampled") > run.history_days + 1
    )


def priced_snapshots(inputs: Inputs, run: RunSettings) -> DataFrame:
    """Join each training snapshot to the home airline's fare from the same day."""
    return matching.attach_fares(
        read_training_snapshots(inputs, run),
        read_training_legs(inputs, run),
        find_hot_flights(inputs, run),
    )


def split_own_flights_by_size(
    inputs: Inputs, run: RunSettings, sample_df: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split the training window's own flights into series (regular flights) and priced snapshots (oversized ones)."""
    hot_keys = find_oversized_flights(inputs, run, sample_df)
    legs = read_training_legs(inputs, run)
    regular_df, oversized_df = split_by_hot_keys(
        read_training_snapshots(inputs, run), hot_keys
    )
    return series.build_training_series(regular_df, legs), matching.attach_fares(
        oversized_df, legs, hot_keys
    )


def own_flights(
    inputs: Inputs, run: RunSettings, sample_df: DataFrame | None = None
) -> DataFrame:
    """Build a series for every own flight in the training window, including incomplete ones."""
    regular_df, oversized_df = split_own_flights_by_size(inputs, run, sample_df)
    return regular_df.unionByName(series.build_hot_key_series(oversized_df))


def get_complete_flights(
    inputs: Inputs, run: RunSettings, sample_df: DataFrame | None = None
) -> DataFrame:
    """Return the series of flown own flights that have a full history, before price repair."""
    regular_df, _ = split_by_hot_keys(
        read_training_snapshots(inputs, run),
        find_oversized_flights(inputs, run, sample_df),
    )
    return series.filter_complete_training_series(
        series.build_training_series(regular_df, read_training_legs(inputs, run)), run
    )


def get_trainable_flights(
    inputs: Inputs, run: RunSettings, sample_df: DataFrame | None = None
) -> DataFrame:
    """Return the series eligible for feature generation: complete, and fully priced after repair."""
    return series.filter_fully_priced_series(
        series.repair_prices(get_complete_flights(inputs, run, sample_df), run)
    )


def find_affected_flights(
    inputs: Inputs, run: RunSettings, inventory_filter: Column, fare_filter: Column
) -> DataFrame:
    """Find the training window's scheduled flights with a raw snapshot or quote matching the respective filter."""
    snapshots = inventory.extract_training_snapshots(
        inputs.inventory.where(inventory_filter), inputs.airports, run
    )
    legs = matching.key_by_flight_number(
        fares.extract_training_legs(
            inputs.fare_history.where(fare_filter), inputs.own_sources, run
        )
    )
    return union_all(
        df.select(*inventory.SCHEDULED_FLIGHT) for df in (snapshots, legs)
    ).distinct()


def get_trainable_flights_subset(
    inputs: Inputs,
    run: RunSettings,
    flights: DataFrame,
    departure_dates: Collection[date],
) -> DataFrame:
    """Like ``get_trainable_flights``, but only for the given ``flights`` and all flights on ``departure_dates``.

    ``flights`` holds materialized scheduled flight keys. Only their dates and ``departure_dates`` are scanned, so a
    correction to an old flight adds one day to the scan rather than a year.
    """
    counts_by_date = dict(collect_summary(flights.groupBy("departure_date").count()))
    inputs = inputs.departing_on([*departure_dates, *counts_by_date])
    run = replace(
        run,
        training_from=max(
            min(inputs.departures, default=date.min), run.training_span[0]
        ),
    )
    flight_keys = (
        F.broadcast(flights)
        if sum(counts_by_date.values()) <= MAX_BROADCAST_KEYS
        else flights
    )

    def filter_to_subset(df: DataFrame) -> DataFrame:
        flagged_df = null_safe_join(
            df,
            flight_keys.withColumn("is_listed", F.lit(True)),
            inventory.SCHEDULED_FLIGHT,
            "left",
        )
        return flagged_df.where(
            F.col("is_listed") | F.col("departure_date").isin(list(departure_dates))
        )

    legs = read_training_legs(inputs, run).withColumn("designator", F.col("flight_no"))
    subset_legs = filter_to_subset(matching.key_by_flight_number(legs)).withColumn(
        "flight_no", F.col("designator")
    )
    snapshots = materialize(filter_to_subset(read_training_snapshots(inputs, run)))
    oversized_keys = find_hot_keys(sample_keys(snapshots), OWN_FLIGHT_KEY).where(
        F.col("sampled") > run.history_days + 1
    )
    series_df = series.build_training_series(
        split_by_hot_keys(snapshots, oversized_keys)[0], subset_legs
    )
    return series.filter_fully_priced_series(
        series.repair_prices(
            series.filter_complete_training_series(series_df, run), run
        )
    )


def materialize_booking_curves(inputs: Inputs, run: RunSettings) -> DataFrame:
    """Materialize the complete booking curves of trainable own flights for reuse across searches."""
    return materialize(
        series.extract_booking_curves(get_trainable_flights(inputs, run), run).drop(
            "data"
        )
    )


def count_short_curves(trainable: DataFrame, run: RunSettings) -> int:
    """Log and return how many materialized trainable series have no booking curve due to a missing load factor."""
    count = trainable.where(~series.has_whole_curve(run)).count()
    log.info("left out %d flights for a short booking curve", count)
    return count


def training_features(inputs: Inputs, run: RunSettings) -> DataFrame:
    """Build labelled feature rows for all trainable own flights, including outliers."""
    return features.training_features(get_trainable_flights(inputs, run), run)


def read_competitor_legs(inputs: Inputs) -> DataFrame:
    """Read all legs in the fare feed that were quoted by listed competitors."""
    return fares.extract_competitor_legs(inputs.fare_feed, inputs.competitors)


def get_competitor_fares(inputs: Inputs) -> DataFrame:
    """Return daily competitor fares for the entire feed."""
    return fares.daily_competitor_fare(read_competitor_legs(inputs))


def competitor_flights(inputs: Inputs, run: RunSettings) -> DataFrame:
    """Build a series for every competitor flight departing within the horizon, including incomplete ones."""
    legs = fares.filter_scoring_window(read_competitor_legs(inputs), run).withColumn(
        "run_date", F.lit(run.run_date)
    )
    return series.competitor_series(legs, run).drop("run_date")


def scoring_features(inputs: Inputs, run: RunSettings) -> DataFrame:
    """Build one feature row per competitor flight that can be scored on the run date."""
    return features.scoring_features(competitor_flights(inputs, run), run)


def build_own_scoring_features(inputs: Inputs, run: RunSettings) -> DataFrame:
    """Build scoring features for the home airline's upcoming flights, treating it as another competitor."""
    legs = fares.filter_scoring_window(
        fares.extract_own_legs(inputs.fare_feed, inputs.own_sources), run
    )
    tagged_legs = legs.withColumns(
        {"competitor": F.lit("own"), "run_date": F.lit(run.run_date)}
    )
    return features.scoring_features(
        series.competitor_series(tagged_legs, run).drop("run_date"), run
    )


def get_flown_competitor_flights(inputs: Inputs, run: RunSettings) -> DataFrame:
    """Return the series of each archived competitor flight in the training window, as of its departure date."""
    legs = inventory.filter_training_window(
        fares.extract_competitor_legs(inputs.fare_history, inputs.competitors), run
    )
    return series.competitor_series(
        legs.withColumn("run_date", F.col("departure_date")), run
    ).drop("run_date")


def build_historical_scoring_features(
    inputs: Inputs, run_dates: Sequence[date], run: RunSettings
) -> DataFrame:
    """Build point-in-time scoring features for several run dates in one scan, from the quotes received by each."""
    legs = fares.explode_scoring_windows(read_competitor_legs(inputs), run_dates, run)
    return features.scoring_features(series.competitor_series(legs, run), run)


def screen_snapshots(inputs: Inputs) -> DataFrame:
    """Quarantine and count malformed seat snapshots, and return the ``sample_keys`` sample of the raw rows.

    Both come from a single scan. Jobs pass the sample downstream so that they only scan the table once more.
    """
    flagged_df = inventory.with_fast_path_dates(inputs.inventory).withColumn(
        "is_sampled", in_key_sample()
    )
    sampled_or_malformed = materialize(
        flagged_df.where(
            F.col("is_sampled") | (~F.col("is_usual") & inventory.is_malformed())
        )
    )
    raw_cols = inputs.inventory.columns
    path = make_unique_path(inputs.spark, "malformed-snapshots", inputs.quarantine)
    quarantine_rows(
        inventory.malformed_snapshots(sampled_or_malformed.select(*raw_cols)),
        path,
        "snapshots with malformed dates or times",
    )
    return sampled_or_malformed.where("is_sampled").select(*raw_cols)


def set_aside_malformed_legs(inputs: Inputs) -> int:
    """Quarantine malformed competitor legs and return their count."""
    path = make_unique_path(inputs.spark, "malformed-legs", inputs.quarantine)
    return quarantine_rows(
        fares.malformed_legs(read_competitor_legs(inputs)),
        path,
        "competitor legs with malformed times",
    )
