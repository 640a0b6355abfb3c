"""Flight overlap between fare sources, estimated from one Theta sketch per source.

A sketch retains the smallest hashes of a source's flights. Unlike the HyperLogLog sketches in ``fare_statistics``,
Theta sketches support intersection and difference as well as union. They are exact up to their nominal entry count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 16,384 entries take 128 kB. A count of x out of u flights has a standard error of about sqrt(x * u) / 128.
SKETCH_BITS = 14
# Number of blocks that a country's sources are hashed into. Each pair of blocks is one unit of work in the self-join.
SOURCE_BLOCKS = 4

FLIGHT_KEY = ("route", "departure_date", "flight_no")


def build_source_sketches(
    legs: DataFrame, lg_nom_entries: int = SKETCH_BITS
) -> DataFrame:
    """Build a ``sketch`` of the quoted flights per country and ``source``. Only sketches are shuffled."""
    valid_legs = legs.dropna(subset=["source", *FLIGHT_KEY])
    return valid_legs.groupBy("country", "source").agg(
        F.theta_sketch_agg(F.xxhash64(*FLIGHT_KEY), lg_nom_entries).alias("sketch")
    )


def merge_sketches(sketches: DataFrame, lg_nom_entries: int = SKETCH_BITS) -> DataFrame:
    """Merge sketches into one per source, for example to add a new delivery to a stored sketch."""
    return sketches.groupBy("country", "source").agg(
        F.theta_union_agg("sketch", lg_nom_entries).alias("sketch")
    )


def estimate_source_overlap(
    sketches: DataFrame, lg_nom_entries: int = SKETCH_BITS
) -> DataFrame:
    """Estimate how many of a source's ``flights`` are ``shared`` with ``other_source`` or covered ``alone``.

    Takes stored sketches and returns one row per ordered pair of sources in a country. A null ``other_source``
    represents the union of all other sources.
    """
    source_block = F.pmod(F.hash("source"), F.lit(SOURCE_BLOCKS))
    all_blocks = F.explode(F.lit([*range(SOURCE_BLOCKS)]))
    left = sketches.withColumn("block", source_block).withColumn(
        "other_block", all_blocks
    )
    right = sketches.withColumn("other_block", source_block).withColumn(
        "block", all_blocks
    )
    right = right.withColumnsRenamed(
        {"source": "other_source", "sketch": "other_sketch"}
    )
    pairs = left.join(right.hint("merge"), ["country", "block", "other_block"])

    is_other_source = F.col("source") != F.col("other_source")
    others_union = F.theta_union_agg(
        F.when(is_other_source, F.col("other_sketch")), lg_nom_entries
    ).alias("other_sketch")
    one_vs_rest = pairs.groupBy("country", "source").agg(
        F.first("sketch").alias("sketch"), others_union
    )
    comparisons = pairs.where(is_other_source).unionByName(
        one_vs_rest, allowMissingColumns=True
    )
    return comparisons.select(
        "country",
        "source",
        "other_source",
        *_build_overlap_estimates("sketch", "other_sketch"),
    )


def _build_overlap_estimates(left_col: str, right_col: str) -> list[Column]:
    metric_sketches = {
        "flights": F.col(left_col),
        "shared": F.theta_intersection(left_col, right_col),
        "alone": F.theta_difference(left_col, right_col),
    }
    return [
        F.theta_sketch_estimate(sketch).alias(name)
        for name, sketch in metric_sketches.items()
    ]
