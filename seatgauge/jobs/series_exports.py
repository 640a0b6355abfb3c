"""Export flight series with nested histories for downstream tools."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatgauge.functions.flights import (
    COMPETITOR_KEY,
    COMPETITOR_FLIGHT_KEY,
    OWN_FLIGHT_KEY,
    flight_id,
)
from seatgauge.jobs import extraction
from seatgauge.operators.features import attach_flight_attributes
from seatgauge.operators.keyed import union_all
from seatgauge.runtime import run_concurrently
from seatgauge.settings import RunSettings
from seatgauge.sources.exports import export
from seatgauge.sources.inputs import Inputs


def to_own_export_records(flights: DataFrame) -> DataFrame:
    """Convert own flight series to the export schema."""
    return attach_flight_attributes(flights).select(
        *OWN_FLIGHT_KEY, "departure_hour", "data"
    )


def export_own_series(inputs: Inputs, path: str, run: RunSettings) -> DataFrame:
    """Export the training window's own flights, partitioned by country, and read them back.

    Malformed snapshots are quarantined.
    """
    records = to_own_export_records(
        extraction.own_flights(inputs, run, extraction.screen_snapshots(inputs))
    )
    return export(records.hint("rebalance", "country"), path, ["country"])


def export_competitor_series(inputs: Inputs, path: str, run: RunSettings) -> DataFrame:
    """Export upcoming competitor flights, partitioned by country and competitor, and read them back.

    Malformed legs are quarantined.
    """
    flights = attach_flight_attributes(extraction.competitor_flights(inputs, run))
    flights_with_id = flights.withColumn(
        "flight_id", flight_id(COMPETITOR_FLIGHT_KEY)
    ).hint("rebalance", *COMPETITOR_KEY)
    records = flights_with_id.select(
        "flight_id", *COMPETITOR_FLIGHT_KEY, "departure_hour", "data"
    )
    tasks = [
        partial(export, records, path, COMPETITOR_KEY),
        partial(extraction.set_aside_malformed_legs, inputs),
    ]
    return run_concurrently(inputs.spark, tasks)[0]


def export_all_series(inputs: Inputs, path: str, run: RunSettings) -> DataFrame:
    """Export own ('history') and competitor ('feed') series, and return summary statistics per family and route."""
    jobs = {"history": export_own_series, "feed": export_competitor_series}
    exported_dfs = run_concurrently(
        inputs.spark,
        [partial(job, inputs, f"{path}/{name}", run) for name, job in jobs.items()],
    )
    prices = F.posexplode("data.price").alias("pos", "price")
    entries = union_all(
        df.select(F.lit(name).alias("family"), "country", "route", prices)
        for name, df in zip(jobs, exported_dfs)
    )
    return entries.groupBy("family", "country", "route").agg(
        F.count_if(F.col("pos") == 0).alias("flights"),
        F.count("*").alias("entries"),
        F.count("price").alias("priced_entries"),
        F.avg("price").alias("mean_price"),
    )
