"""Fare source coverage and flight turnover, computed with set operations on stored Theta sketches."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatgauge.operators.keyed import union_all
from seatgauge.reports.source_overlap import FLIGHT_KEY, SKETCH_BITS
from seatgauge.runtime import broadcast_if_small, materialize_lookup_table, materialize

# Broadcast threshold for the total number of entries across all sketches, at eight bytes per entry.
MAX_BROADCAST_ENTRIES = 1 << 22


def select_covering_sources(
    sketches: DataFrame, target_share: float = 0.99, lg_nom_entries: int = SKETCH_BITS
) -> DataFrame:
    """Select sources that together cover ``target_share`` of each country's flights, using greedy set cover.

    Takes stored ``build_source_sketches`` output. Each ``rank`` picks the source with the most uncovered flights
    (``adds``, out of its total ``flights``), breaking ties by name, so large but redundant sources are skipped.
    ``covered_share`` is cumulative. All countries are processed together, in one pass over the sketches per rank.
    """
    if not 0 < target_share <= 1:
        raise ValueError("the target share must be above 0 and at most 1")
    country_sketches = sketches.groupBy("country").agg(
        F.theta_union_agg("sketch", lg_nom_entries).alias("uncovered")
    )
    pending_countries = materialize(
        country_sketches.withColumn("total", F.theta_sketch_estimate("uncovered"))
    )
    marginal_gain = F.theta_sketch_estimate(F.theta_intersection("sketch", "uncovered"))
    best_source = F.min_by(
        F.struct("source", "adds", "sketch", "uncovered", "total"),
        F.struct(-F.col("adds"), "source"),
    )
    selections = []
    for rank in count(1):
        candidates = sketches.join(
            broadcast_if_small(
                pending_countries, MAX_BROADCAST_ENTRIES >> lg_nom_entries
            ),
            "country",
        )
        selected = (
            candidates.withColumn("adds", marginal_gain)
            .groupBy("country")
            .agg(best_source.alias("best"))
            .select("country", "best.*")
        )
        uncovered = F.theta_difference("uncovered", "sketch")
        coverage_columns = {
            "rank": F.lit(rank).cast("long"),
            "flights": F.theta_sketch_estimate("sketch"),
            "covered_share": (F.col("total") - F.theta_sketch_estimate(uncovered))
            / F.col("total"),
            "uncovered": uncovered,
        }
        selections.append(
            materialize(selected.withColumns(coverage_columns).drop("sketch"))
        )
        pending_countries = (
            selections[-1]
            .where(F.col("covered_share") < target_share)
            .select(*pending_countries.columns)
        )
        if pending_countries.isEmpty():
            return union_all(selections).select(
                "country", "rank", "source", "flights", "adds", "covered_share"
            )


def build_weekly_sketches(
    legs: DataFrame, lg_nom_entries: int = SKETCH_BITS
) -> DataFrame:
    """Build flight sketches per source and observation ``week``, with weeks starting on Monday.

    ``quoted`` covers all quoted flights, and ``ahead`` covers those departing after the following week.
    """
    valid_legs = legs.dropna(subset=["source", "observation_date", *FLIGHT_KEY])
    flight_hash = F.xxhash64(*FLIGHT_KEY)
    departs_after_next_week = F.datediff("departure_date", "week") >= 14
    sketch_inputs = {
        "quoted": flight_hash,
        "ahead": F.when(departs_after_next_week, flight_hash),
    }
    weekly_groups = valid_legs.withColumn(
        "week", F.trunc("observation_date", "week")
    ).groupBy("country", "source", "week")
    return weekly_groups.agg(
        *[
            F.theta_sketch_agg(column, lg_nom_entries).alias(name)
            for name, column in sketch_inputs.items()
        ]
    )


def compute_flight_turnover(
    sketches: DataFrame, lg_nom_entries: int = SKETCH_BITS
) -> DataFrame:
    """Estimate each source's weekly ``flights``, ``gained`` and ``lost`` from stored ``build_weekly_sketches`` output.

    A flight is ``expected`` if the source quoted it the previous week and it departs after the current week, so
    departed flights do not count as lost. A week without quotes gets a row if the previous week had quotes, up to the
    country's last week. Multiple sketches per week are merged, so late-arriving data can simply be appended.
    """
    shifted = sketches.withColumn("week", F.date_add("week", 7))
    previous_week = shifted.withColumnsRenamed(
        {"quoted": "before", "ahead": "expected"}
    )
    combined = sketches.drop("ahead").unionByName(
        previous_week, allowMissingColumns=True
    )
    last_weeks = materialize_lookup_table(
        sketches.groupBy("country").agg(F.max("week").alias("last_week"))
    )
    weekly_groups = (
        combined.join(last_weeks, "country")
        .where("week <= last_week")
        .groupBy("country", "source", "week")
    )
    merged = weekly_groups.agg(
        *[
            F.theta_union_agg(name, lg_nom_entries).alias(name)
            for name in ("quoted", "before", "expected")
        ]
    )
    metric_sketches = {
        "flights": F.col("quoted"),
        "gained": F.theta_difference("quoted", "before"),
        "expected": F.col("expected"),
        "lost": F.theta_difference("expected", "quoted"),
    }
    counts = [
        F.theta_sketch_estimate(sketch).alias(name)
        for name, sketch in metric_sketches.items()
    ]
    return merged.select("country", "source", "week", *counts)
