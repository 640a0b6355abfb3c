"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

The number of iterations grows logarithmically with component size, regardless of diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatgauge.llm.frames import salted_left_join
from seatgauge.runtime import materialize


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in the (``left``, ``right``) pairs to its ``root``, the smallest node in its component.

    Nodes that are their own root are omitted.
    """
    oriented = pairs.select(
        F.greatest("left", "right").alias("high"), F.least("left", "right").alias("low")
    )
    edges = materialize(oriented.where(F.col("high") != F.col("low")))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest one. The join is salted for high-degree nodes."""
    joined = salted_left_join(
        edges,
        _min_neighbours(edges).withColumnRenamed("high", "low"),
        "low",
        spread_by="high",
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour, and reconnect its other smaller neighbours to that one."""
    joined = edges.join(_min_neighbours(edges), "high")
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees.where((F.col("is_high") == 1) & (F.col("edges") > 1)).count() == 0
