"""Queries that derive daily competitor fares and scoring features from raw quotes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from seatgauge.jobs import extraction, feature_tables, series_exports
from seatgauge.operators import fares
from seatgauge.plans.defaults import default_run_settings
from seatgauge.runtime import make_unique_path
from seatgauge.settings import RunSettings
from seatgauge.sources.inputs import Inputs


def fare_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the nonstop quotes from both fare tables into one row per fare leg."""
    return fares.explode_fare_legs(Inputs(spark, data_dir).all_quotes, keep=["family"])


def daily_competitor_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed competitor's maximum nonstop fare per flight and day. Malformed legs are quarantined."""
    inputs = Inputs(spark, data_dir)
    extraction.set_aside_malformed_legs(inputs)
    return extraction.get_competitor_fares(inputs)


def extract_competitor_series(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export one record per upcoming flight with an array of its recent fares, by country and competitor."""
    run = run or default_run_settings()
    output_dir = output or make_unique_path(spark, "competitor-series")
    return series_exports.export_competitor_series(
        Inputs(spark, data_dir), output_dir, run
    )


def scoring_features(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Return the current fare with its lags and deltas for each competitor flight departing within the horizon."""
    run = run or default_run_settings()
    return extraction.scoring_features(Inputs(spark, data_dir), run)


def backfill_scoring_features(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings | None = None,
    output: str | None = None,
    days: int = 7,
) -> DataFrame:
    """Backfill scoring features for the last ``days`` run dates, using only the quotes loaded as of each date."""
    run = run or default_run_settings()
    table = feature_tables.open_scoring_feature_table(
        spark, output or make_unique_path(spark, "scoring-features")
    )
    run_dates = [run.run_date - timedelta(days=offset) for offset in range(days)]
    feature_tables.backfill_scoring_features(
        Inputs(spark, data_dir), table, run_dates, run
    )
    return table.read()
