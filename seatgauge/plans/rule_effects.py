"""Queries that measure the impact of the price rules: gap filling, departure-day replacement and the daily maximum."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatgauge.jobs import extraction
from seatgauge.plans.defaults import default_run_settings
from seatgauge.reports import price_rules
from seatgauge.settings import RunSettings
from seatgauge.sources.inputs import Inputs


def price_repair_error(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Measure price imputation error on simulated gaps of each length, to help choose the repair limit."""
    run = run or default_run_settings()
    return price_rules.price_repair_error(
        extraction.get_complete_flights(Inputs(spark, data_dir), run)
    )


def departure_price_shift(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Measure departure-day fare changes per route. They are masked in training but present at scoring time."""
    run = run or default_run_settings()
    return price_rules.departure_price_shift(
        extraction.get_complete_flights(Inputs(spark, data_dir), run)
    )


def superseded_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily own fares that were later corrected, with the original price, corrected price and price jobs use."""
    inputs = Inputs(spark, data_dir)
    return price_rules.superseded_fares(inputs.fare_history, inputs.own_sources)
