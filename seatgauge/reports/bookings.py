"""Reports on the home airline's schedule and bookings.

Every function takes parsed snapshots. Date filters are applied before deduplication so that only the required
days are shuffled. This is safe because filtering by date cannot change which of a day's snapshots is the latest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatgauge.operators.inventory import (
    SCHEDULED_FLIGHT,
    deduplicate_snapshots,
    has_snapshot_key,
    filter_training_window,
    filter_known_load,
)
from seatgauge.operators.keyed import hashed_key_window
from seatgauge.operators.ranking import (
    exact_percentile,
    add_range_slices,
    rank_distinct_values,
    add_running_totals,
)
from seatgauge.runtime import materialize
from seatgauge.settings import RunSettings

ROLLUP_LEVELS = {
    "route_month": ("origin", "destination", "departure_month"),
    "route": ("origin", "destination"),
    "origin": ("origin",),
    "month": ("departure_month",),
    "total": (),
}
PROFILE_PERCENTILES = {"p10_lf": 0.1, "p50_lf": 0.5, "p90_lf": 0.9}
PEER_GROUP = ("route", "ap")


def detect_schedule_changes(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots where a flight's departure time or capacity changed since its previous snapshot."""
    flight_window = hashed_key_window(SCHEDULED_FLIGHT).orderBy("observation_date")
    lagged_df = deduplicate_snapshots(snapshots).select(
        *SCHEDULED_FLIGHT,
        "observation_date",
        F.lag("observation_date").over(flight_window).alias("previous_date"),
        F.lag("departure_time").over(flight_window).alias("old_time"),
        F.col("departure_time").alias("new_time"),
        F.lag("capacity").over(flight_window).alias("old_capacity"),
        F.col("capacity").alias("new_capacity"),
    )
    old = F.col("old_capacity")
    new = F.col("new_capacity")
    change_flags = {
        "retimed": F.col("old_time") != F.col("new_time"),
        "resized": (old > 0) & (new > 0) & (old != new),
    }
    return (
        lagged_df.withColumns(change_flags)
        .fillna(False, list(change_flags))
        .where("retimed OR resized")
    )


def cancellation_rates(snapshots: DataFrame, run: RunSettings) -> DataFrame:
    """Compute the cancellation rate and affected bookings per route and month.

    A past flight counts as cancelled if it has no departure-day snapshot. Affected bookings are taken from
    its latest snapshot.
    """
    past_df = snapshots.where(
        has_snapshot_key() & (F.col("departure_date") < run.run_date)
    )
    latest_snapshot = F.max(F.struct("observation_date", "loaded_at", "booked"))
    flights_df = past_df.groupBy(F.xxhash64(*SCHEDULED_FLIGHT), *SCHEDULED_FLIGHT).agg(
        F.bool_and(F.col("ap") != 0).alias("is_cancelled"),
        latest_snapshot.booked.alias("booked"),
    )
    return flights_df.groupBy(
        "route", F.trunc("departure_date", "month").alias("departure_month")
    ).agg(
        F.count("*").alias("flights"),
        F.count_if("is_cancelled").alias("cancelled"),
        (F.count_if("is_cancelled") / F.count("*")).alias("cancellation_rate"),
        F.coalesce(
            F.sum(F.when(F.col("is_cancelled"), F.col("booked"))), F.lit(0)
        ).alias("affected_bookings"),
    )


def flown_load_rollup(snapshots: DataFrame) -> DataFrame:
    """Aggregate departure-day seats, bookings and seat-weighted load factor at each level in ``ROLLUP_LEVELS``."""
    flown_df = filter_known_load(
        deduplicate_snapshots(snapshots.where(F.col("ap") == 0))
    )
    dimensions = ROLLUP_LEVELS["route_month"]
    grouping_set = F.concat_ws(
        ",", *[F.when(F.grouping(name) == 0, name) for name in dimensions]
    )
    level = F.coalesce(
        *[
            F.when(grouping_set == ",".join(columns), name)
            for name, columns in ROLLUP_LEVELS.items()
        ]
    )
    totals_df = (
        flown_df.withColumn("departure_month", F.trunc("departure_date", "month"))
        .groupingSets(list(ROLLUP_LEVELS.values()), *dimensions)
        .agg(
            F.count("*").alias("flights"),
            F.sum("capacity").alias("seats"),
            F.sum("booked").alias("booked"),
            (F.sum("booked") / F.sum("capacity")).alias("load_factor"),
            F.count_if(F.col("booked") > F.col("capacity")).alias("overbooked_flights"),
            level.alias("level"),
        )
    )
    return totals_df.select("level", *totals_df.columns[:-1])


def build_route_booking_profile(snapshots: DataFrame, run: RunSettings) -> DataFrame:
    """Compute the load factor mean and exact percentiles per route and days to departure in the training window."""
    ranked_df = rank_distinct_values(
        _get_historical_load_factors(snapshots, run, run.history_days),
        PEER_GROUP,
        ["lf"],
    )
    return ranked_df.groupBy(*PEER_GROUP).agg(
        F.sum("copies").alias("flights"),
        (F.sum(F.col("lf") * F.col("copies")) / F.sum("copies")).alias("mean_lf"),
        *[
            exact_percentile("lf", quantile).alias(name)
            for name, quantile in PROFILE_PERCENTILES.items()
        ],
    )


def booking_pace(snapshots: DataFrame, run: RunSettings) -> DataFrame:
    """Compare each upcoming flight's load factor with its historical peers.

    Peers are flights in the training window on the same route, observed the same number of days before departure.
    ``pace`` is the fraction of peers with a lower load factor. ``projected_lf`` is the current load factor plus
    the peers' mean pickup until departure. Current load factors are ranked within the peer distribution, which
    avoids a pairwise join between flights and peers.
    """
    is_upcoming = (F.col("observation_date") == run.run_date) & F.col("ap").between(
        0, run.horizon
    )
    upcoming_df = filter_known_load(
        deduplicate_snapshots(snapshots.where(is_upcoming))
    ).select(*SCHEDULED_FLIGHT, "ap", "lf")
    upcoming_df = materialize(upcoming_df)

    final_lf = F.max(F.when(F.col("ap") == 0, F.col("lf"))).over(
        hashed_key_window(SCHEDULED_FLIGHT)
    )
    peers_df = _get_historical_load_factors(snapshots, run, run.horizon).select(
        *PEER_GROUP,
        "lf",
        F.lit(True).alias("is_peer"),
        (final_lf - F.col("lf")).alias("pickup"),
    )
    load_factors_df = peers_df.unionByName(
        upcoming_df.select(*PEER_GROUP, "lf"), allowMissingColumns=True
    )
    counts_df = load_factors_df.groupBy(*PEER_GROUP, "lf").agg(
        F.count("is_peer").alias("peers"),
        F.sum("pickup").alias("pickup"),
        F.count("pickup").alias("pickups"),
    )
    sliced_df = add_range_slices(counts_df, PEER_GROUP, ["lf"])
    mean_pickup_df = sliced_df.groupBy(*PEER_GROUP).agg(
        F.try_divide(F.sum("pickup"), F.sum("pickups")).alias("gain")
    )
    running_totals_df = add_running_totals(sliced_df, PEER_GROUP, ["lf"], "peers")
    ranked_df = upcoming_df.join(running_totals_df, [*PEER_GROUP, "lf"]).join(
        mean_pickup_df, list(PEER_GROUP)
    )
    return ranked_df.select(
        *upcoming_df.columns,
        F.col("peers_total").alias("peers"),
        F.try_divide("peers_before", "peers_total").alias("pace"),
        (F.col("lf") + F.col("gain")).alias("projected_lf"),
    )


def _get_historical_load_factors(
    snapshots: DataFrame, run: RunSettings, max_ap: int
) -> DataFrame:
    return filter_known_load(
        deduplicate_snapshots(
            filter_training_window(snapshots, run).where(F.col("ap").between(0, max_ap))
        )
    )
