"""Streaming jobs that incrementally maintain daily competitor fares and the tables derived from them."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from seatgauge.functions.flights import COMPETITOR_FLIGHT_KEY
from seatgauge.models.store import ModelStore
from seatgauge.operators import fares, features, series
from seatgauge.operators.estimates import with_published_estimate
from seatgauge.reports import competitors
from seatgauge.runtime import run_concurrently, materialize
from seatgauge.settings import RunSettings
from seatgauge.sources.change_log import ChangeLog
from seatgauge.sources.inputs import Inputs
from seatgauge.sources.layout import PartitionLayout
from seatgauge.streaming.live_table import Feed, LiveTable, quarantine_batch


class _DailyFareStore:
    """The daily fare table for one job. All observation days of a flight share a partition."""

    def __init__(self, inputs: Inputs, folder: str, grain: str) -> None:
        self.folder = folder
        self.arrivals = fares.extract_competitor_legs(
            inputs.stream("fare_feed"), inputs.competitors
        )
        schema = dict(fares.daily_competitor_fare(self.arrivals).dtypes)
        layout = PartitionLayout.by_date("departure_date", grain)
        self.table = ChangeLog(
            inputs.spark, f"{folder}/fares", fares.COMPETITOR_FARE_DAY, layout, schema
        )

    def take_in(self, legs: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of legs into the table and concurrently quarantine the malformed ones."""
        steps = [
            partial(self.table.merge, legs, fares.daily_competitor_fare, batch_id),
            partial(
                quarantine_batch, self.folder, fares.malformed_legs(legs), batch_id
            ),
        ]
        run_concurrently(legs.sparkSession, steps)


def daily_fares(inputs: Inputs, folder: str, grain: str = "week") -> LiveTable:
    """Maintain each competitor flight's highest fare per observation day. Late quotes update the day they were observed."""
    daily = _DailyFareStore(inputs, folder, grain)
    return LiveTable(
        folder, {"fare_feed": Feed(daily.arrivals, daily.take_in)}, daily.table.read
    )


def fare_jumps(inputs: Inputs, folder: str, grain: str = "week") -> LiveTable:
    """Maintain alerts for day-over-day fare jumps and drops. A late quote may create, update or retract an alert."""
    return _build_table_from_daily_fares(inputs, folder, grain, competitors.fare_jumps)


def scoring_features(
    inputs: Inputs, folder: str, run: RunSettings, grain: str = "week"
) -> LiveTable:
    """Maintain features for each flight and day with a complete price history, recomputing them for late quotes."""
    return _build_table_from_daily_fares(
        inputs, folder, grain, partial(_build_rolling_features, run=run)
    )


def estimates(
    inputs: Inputs,
    folder: str,
    store: ModelStore,
    run: RunSettings,
    grain: str = "week",
) -> LiveTable:
    """Score every row of ``scoring_features`` with the saved models, which are reloaded on each job start."""
    models = store.load(run.lags)

    def predict_load_factors(daily: DataFrame) -> DataFrame:
        scored = with_published_estimate(
            models.score(_build_rolling_features(daily, run))
        )
        return scored.select(
            *fares.COMPETITOR_FARE_DAY, "ap", "price", "predicted_load_factor"
        )

    return _build_table_from_daily_fares(inputs, folder, grain, predict_load_factors)


def _build_rolling_features(daily: DataFrame, run: RunSettings) -> DataFrame:
    return features.scoring_features(
        series.build_rolling_competitor_series(daily, run), run
    )


def _build_table_from_daily_fares(
    inputs: Inputs, folder: str, grain: str, transform: Callable[[DataFrame], DataFrame]
) -> LiveTable:
    """Build a live table by applying ``transform`` to daily fares. Each micro-batch recomputes only affected flights."""
    daily = _DailyFareStore(inputs, folder, grain)
    result_table = ChangeLog(
        inputs.spark, f"{folder}/result", COMPETITOR_FLIGHT_KEY, daily.table.layout
    )

    def apply_batch(legs: DataFrame, batch_id: int) -> None:
        daily.take_in(legs, batch_id)
        if not result_table.batches:
            result_table.write(transform(daily.table.read()), batch=batch_id)
        elif not result_table.has_reached(batch_id):
            affected_flights = materialize(
                legs.select(*COMPETITOR_FLIGHT_KEY).distinct()
            )
            result_table.write(
                transform(daily.table.read_keys(affected_flights)),
                removed=affected_flights,
                batch=batch_id,
            )

    def read() -> DataFrame:
        return (
            result_table.read()
            if result_table.batches
            else transform(daily.table.read([]))
        )

    return LiveTable(folder, {"fare_feed": Feed(daily.arrivals, apply_batch)}, read)
