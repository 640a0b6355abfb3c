"""Co-bucketed tables of seat snapshots and own fares that can be joined without a shuffle.

This is the library's largest join, and analysts rerun it for many date ranges. Bucketing incurs the shuffle once per
load. Both tables use the same bucketing and are sorted by departure date, so a filter on it skips most of each file.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatgauge.functions.flights import OWN_FLIGHT_KEY
from seatgauge.operators import fares, inventory
from seatgauge.operators.keyed import (
    MAX_COPIES_PER_ROW,
    repeated,
    repeated_by_many_tasks,
)
from seatgauge.operators.matching import key_by_flight_number
from seatgauge.runtime import run_concurrently
from seatgauge.sources.bucketed_table import BucketedTable
from seatgauge.sources.inputs import Inputs

# Bucket on the most granular key shared by both tables to avoid skew from any one country, route or flight.
FLIGHT_DAY_KEY = ("departure_date", "observation_date", "flight_no", "route", "country")
SNAPSHOT_COLUMNS = (*OWN_FLIGHT_KEY, "observation_date", "lf")


class ColocatedFares:
    """The bucketed ``seat_snapshots`` and ``own_fares`` tables in an existing session catalog database."""

    def __init__(self, spark: SparkSession, database: str, buckets: int) -> None:
        self.snapshots = BucketedTable(
            spark, f"{database}.seat_snapshots", FLIGHT_DAY_KEY, buckets
        )
        self.fares = BucketedTable(
            spark, f"{database}.own_fares", FLIGHT_DAY_KEY, buckets
        )

    def load(self, inputs: Inputs, load_id: str) -> None:
        """Append domestic snapshots and own fares. Rerun with the same ``load_id`` to resume an interrupted load.

        Rows may arrive arbitrarily late. Duplicate snapshots are stored once with a count, and quotes are
        aggregated to the daily maximum.
        """
        domestic_snapshots = inventory.filter_domestic_flights(
            inventory.parse_snapshots(inputs.inventory), inputs.airports
        )
        snapshots = domestic_snapshots.groupBy(*SNAPSHOT_COLUMNS).agg(
            F.count("*").alias("copies")
        )
        daily_fares = fares.aggregate_daily_own_fares(
            fares.extract_own_legs(inputs.fare_history, inputs.own_sources)
        )
        keyed_fares = key_by_flight_number(
            daily_fares.withColumn("designator", F.col("flight_no"))
        )
        joinable_fares = keyed_fares.dropna(subset=list(FLIGHT_DAY_KEY)).select(
            *FLIGHT_DAY_KEY, "designator", "price"
        )
        loads = [
            partial(self.snapshots.append, snapshots, load_id),
            partial(self.fares.append, joinable_fares, load_id),
        ]
        run_concurrently(inputs.spark, loads)

    def compact_from(self, database: str) -> None:
        """Compact another database's tables into this one, regardless of bucket count. Rerun if interrupted."""
        source = ColocatedFares(self.fares.spark, database, self.fares.buckets)
        table_pairs = (self.snapshots, source.snapshots), (self.fares, source.fares)
        run_concurrently(
            self.fares.spark,
            [partial(dst.compact_from, src.name) for dst, src in table_pairs],
        )

    def priced_snapshots(self) -> DataFrame:
        """Return the same rows as ``attach_fares`` for all loaded data, using a bucketed join.

        Only heavily duplicated snapshots are shuffled, after the join, to spread their expansion across tasks.
        """
        snapshots = self.snapshots.read()
        max_fares = (
            self.fares.read()
            .groupBy(*FLIGHT_DAY_KEY, "designator")
            .agg(F.max("price").alias("price"))
        )
        joined = snapshots.join(max_fares.hint("merge"), list(FLIGHT_DAY_KEY), "left")
        expand = (
            repeated
            if snapshots.where(F.col("copies") > MAX_COPIES_PER_ROW).isEmpty()
            else repeated_by_many_tasks
        )
        return expand(joined, "copies").select(*SNAPSHOT_COLUMNS, "price")
