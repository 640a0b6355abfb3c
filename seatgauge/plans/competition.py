"""Queries on competitors' timetables and fares, including comparisons with the home airline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatgauge.functions.flights import COMPETITOR_KEY
from seatgauge.jobs import extraction
from seatgauge.operators import fares
from seatgauge.operators.estimates import deduplicate_estimates
from seatgauge.operators.inventory import parse_snapshots
from seatgauge.plans.defaults import default_run_settings
from seatgauge.reports import competitors, markets, undercutting
from seatgauge.runtime import materialize, make_unique_path
from seatgauge.settings import RunSettings
from seatgauge.sources.exports import export
from seatgauge.sources.inputs import Inputs


def competitor_schedule(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export each competitor's timetable over the horizon, derived from its fares and sorted by route, date and time."""
    run = run or default_run_settings()
    timetable = materialize(
        competitors.build_timetable(
            extraction.competitor_flights(Inputs(spark, data_dir), run)
        )
    )
    order_cols = (*COMPETITOR_KEY, "seq")
    sorted_timetable = timetable.repartitionByRange(*order_cols).sortWithinPartitions(
        *order_cols
    )
    return export(
        sorted_timetable,
        output or make_unique_path(spark, "timetables"),
        COMPETITOR_KEY,
    )


def competitor_fare_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change history of competitors' daily fares, with one row per period of consecutive days at one price."""
    return competitors.find_constant_fare_periods(
        extraction.get_competitor_fares(Inputs(spark, data_dir))
    )


def top_fare_movers(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Return each competitor's ten upcoming flights whose fares rose most in the past week, and the ten that fell most."""
    run = run or default_run_settings()
    return competitors.get_top_fare_movers(
        extraction.scoring_features(Inputs(spark, data_dir), run)
    )


def withdrawn_competitor_flights(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Find upcoming competitor flights that are no longer on sale (possibly sold out), which scoring silently drops."""
    run = run or default_run_settings()
    return competitors.find_withdrawn_flights(
        extraction.competitor_flights(Inputs(spark, data_dir), run), run
    )


def route_fare_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each competitor's lowest fare and flight count with the home airline's, per route and day."""
    inputs = Inputs(spark, data_dir)
    own_fares = fares.aggregate_daily_own_fares(
        fares.extract_own_legs(inputs.fare_feed, inputs.own_sources)
    )
    return markets.compute_route_fare_position(
        extraction.get_competitor_fares(inputs), own_fares
    )


def fare_move_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the home airline and each competitor follow each other's route fare changes within three days."""
    return markets.fare_move_responses(route_fare_position(spark, data_dir))


def nearest_competitor_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each own flight, per observation date, to the competitor flight on its route that departs closest in time."""
    inputs = Inputs(spark, data_dir)
    own_legs = fares.extract_own_legs(inputs.fare_feed, inputs.own_sources)
    return markets.nearest_competitor_fare(
        own_legs, extraction.get_competitor_fares(inputs)
    )


def undercut_spells(
    spark: SparkSession, data_dir: str, within_minutes: int = 120
) -> DataFrame:
    """Find periods of consecutive days when a competitor undercut an own flight, and the fare gap.

    Only competitor flights departing within ``within_minutes`` of the own flight are compared.
    """
    inputs = Inputs(spark, data_dir)
    own_legs = fares.extract_own_legs(inputs.fare_feed, inputs.own_sources)
    return undercutting.find_undercut_periods(
        own_legs, extraction.get_competitor_fares(inputs), within_minutes
    )


def estimate_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each competitor flight's latest published estimate and how much it was revised between runs."""
    return markets.summarize_estimate_revisions(
        deduplicate_estimates(Inputs(spark, data_dir).estimate_log)
    )


def estimate_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far estimates differ from the departure-day estimate, by carrier and days to departure."""
    return markets.estimate_convergence(
        deduplicate_estimates(Inputs(spark, data_dir).estimate_log)
    )


def market_load_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare published competitor load factor estimates with the home airline's actuals for the same route and dates."""
    inputs = Inputs(spark, data_dir)
    return markets.compare_market_load_factors(
        deduplicate_estimates(inputs.estimate_log), parse_snapshots(inputs.inventory)
    )
