"""Format and deduplicate load factor estimates for publishing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatgauge.functions.flights import (
    COMPETITOR_FLIGHT_KEY,
    flight_id,
    split_flight_no,
    split_route,
)
from seatgauge.functions.measures import round_prediction
from seatgauge.operators.keyed import get_max_row_per_key
from seatgauge.sources.schemas import ESTIMATES_SCHEMA

PUBLISHED_FLIGHT = (
    "carrier",
    "origin",
    "destination",
    "flight",
    "departure_date",
    "departure_time",
)
ESTIMATE_KEY = ("observation_date", *PUBLISHED_FLIGHT)


def with_published_estimate(predictions: DataFrame) -> DataFrame:
    """Round ``prediction`` into ``predicted_load_factor`` and rename the original to ``raw_estimate``."""
    rounded = predictions.withColumn(
        "predicted_load_factor", round_prediction(F.col("prediction"))
    )
    return rounded.withColumnRenamed("prediction", "raw_estimate")


def prediction_output(
    scored: DataFrame, run_date: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Project scored competitor flights to the ``keep`` columns followed by the eight published columns."""
    derived_cols = {
        "observation_date": run_date,
        **split_flight_no(F.col("flight_no")),
        **split_route("route"),
    }
    return scored.withColumns(derived_cols).select(*keep, *ESTIMATES_SCHEMA)


def key_by_flight_id(scored: DataFrame) -> DataFrame:
    """Key scored competitor flights by their exported series ID. Scoring preserves keys, so no join is needed."""
    return scored.select(
        flight_id(COMPETITOR_FLIGHT_KEY).alias("flight_id"),
        *COMPETITOR_FLIGHT_KEY,
        "predicted_load_factor",
    )


def deduplicate_estimates(estimate_log: DataFrame) -> DataFrame:
    """Keep the most recently loaded estimate per flight and run date, breaking ties by the highest value."""
    return get_max_row_per_key(
        estimate_log, ESTIMATE_KEY, ["loaded_at", "predicted_load_factor"]
    )
