"""Queries on the home airline's schedule, bookings and booking patterns."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from seatgauge.jobs import extraction
from seatgauge.models import clusters, effects
from seatgauge.operators.features import drop_zero_labels
from seatgauge.operators.inventory import (
    parse_snapshots_departing_between,
    parse_snapshots,
)
from seatgauge.plans.defaults import default_run_settings
from seatgauge.reports import bookings
from seatgauge.runtime import make_unique_path
from seatgauge.settings import RunSettings
from seatgauge.sources.exports import export
from seatgauge.sources.inputs import Inputs


def schedule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect own flights' retimings and aircraft swaps, which split or distort the histories used for training."""
    return bookings.detect_schedule_changes(_load_snapshots(spark, data_dir))


def cancellation_rates(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Summarize cancelled own flights (no departure-day snapshot) and affected bookings per route and month."""
    run = run or default_run_settings()
    return bookings.cancellation_rates(_load_snapshots(spark, data_dir), run)


def flown_load_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seat-weighted load factor at departure by route and month, with subtotals and a grand total."""
    return bookings.flown_load_rollup(_load_snapshots(spark, data_dir))


def route_booking_profile(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Build each route's typical booking curve: the load factor mean and percentiles by days to departure."""
    run = run or default_run_settings()
    snapshots = parse_snapshots_departing_between(
        Inputs(spark, data_dir).inventory, *run.training_span
    )
    return bookings.build_route_booking_profile(snapshots, run)


def booking_pace(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Rank each upcoming own flight's load factor against last year's on the route, and project its final value."""
    run = run or default_run_settings()
    start_date = run.training_span[0]
    end_date = run.run_date + timedelta(days=run.horizon)
    return bookings.booking_pace(
        parse_snapshots_departing_between(
            Inputs(spark, data_dir).inventory, start_date, end_date
        ),
        run,
    )


def booking_curve_clusters(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings | None = None,
    output: str | None = None,
) -> DataFrame:
    """Group each country's own flights into four clusters by booking curve, and export the cluster centres."""
    run = run or default_run_settings()
    curves = extraction.materialize_booking_curves(Inputs(spark, data_dir), run)
    centres = clusters.fit_centres(curves)
    export(centres.coalesce(1), output or make_unique_path(spark, "curve-centres"))
    return clusters.assign_clusters(curves, centres)


def load_factor_effects(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Estimate how days to departure, route, weekday, hour and month each affect load factor, controlling for the rest."""
    run = run or default_run_settings()
    return effects.compute_factor_effects(
        drop_zero_labels(extraction.training_features(Inputs(spark, data_dir), run))
    )


def _load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_snapshots(Inputs(spark, data_dir).inventory)
