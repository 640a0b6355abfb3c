"""Exact k-nearest-neighbour search by Euclidean distance, without comparing all pairs.

The space is recursively partitioned into cells with a bounded number of points. Each query first searches its own cell.
The k-th distance found there is its search radius (``reach``), an upper bound on the distance to its true neighbours.
This resolves most queries. The rest are batched into query groups (``team``), and each task receives the candidate cells
within the radius of its queries. See Lu, Shen, Chen and Ooi, "Efficient Processing of k Nearest Neighbor Joins using
MapReduce" (VLDB 2012), for this bound-then-join scheme.

A task searches one cell at a time for a query group of bounded size. The resulting distances are many times larger than
the queries and never leave the task. The task count scales with cores rather than queries, which bounds how often a
cell is replicated. Points and queries are never broadcast or collected.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from seatgauge.functions.flights import serialize_key
from seatgauge.functions.measures import array_sum
from seatgauge.operators import neighbour_tasks as tasks
from seatgauge.operators.neighbour_tasks import SearchSpec
from seatgauge.operators.ranking import add_range_slices, add_running_totals
from seatgauge.runtime import materialize_lookup_table, materialize
from seatgauge.sources.schemas import to_ddl

log = logging.getLogger(__name__)

MAX_CHILDREN = 64
MAX_DEPTH = 12
SAMPLE_PER_CHILD = 256
# Target a child cell size below the limit, so that sampling error rarely forces another split.
PLANNED_FILL = 0.8
VISITORS_PER_TEAM = 4096
LEVEL_BANDS = 32
# Maximum number of queries and of stored distances (128 MB) per query group in a multi-cell search.
QUERIES_PER_TOUR = 16_384
DISTANCES_PER_TOUR = 2**24
# Queries with more candidate cells than this are grouped separately and weighted as multiple queries.
USUAL_CELLS = 16
TOUR_TASKS_PER_CORE = 2
# Each split is at most about 25 kB.
MAX_BROADCAST_SPLITS = 1000

SPLIT_SCHEMA = (
    "cell string, axes array<double>, lows array<double>, highs array<double>"
)
LEAF_SCHEMA = "cell string, vectors binary, ids binary"
ITINERARY_SCHEMA = "id bigint, group string, cells array<string>"


@dataclass(frozen=True)
class NeighbourIndex:
    """Spatial index of points partitioned into cells and packed into ``leaves``, with the ``splits`` for each level.

    Points and queries have a bigint ``id``, a ``vector`` and a string ``group``, such as a country, that scopes the
    search. Both should be materialized because they are read more than once.
    """

    points: DataFrame
    leaves: DataFrame
    splits: tuple[DataFrame, ...]

    @classmethod
    def build(cls, points: DataFrame, cell_size: int) -> NeighbourIndex:
        """Build the index, starting with one cell per group and splitting until none exceeds ``cell_size`` points.

        Identical vectors cannot be split, so limit duplicates of a vector to the largest ``k`` that will be queried.
        """
        points = points.select(F.col("group").alias("cell"), "id", "vector")
        splits = []
        for depth in range(MAX_DEPTH + 1):
            oversized_cells = (
                points.groupBy("cell").count().where(F.col("count") > cell_size)
            )
            if oversized_cells.isEmpty():
                break
            if depth == MAX_DEPTH:
                log.warning(
                    "%d cells cannot be cut down to %d points",
                    oversized_cells.count(),
                    cell_size,
                )
                break
            points_to_split = points.join(
                materialize_lookup_table(oversized_cells), "cell"
            )
            splits.append(materialize(_plan_splits(points_to_split, cell_size, depth)))
            points = _descend_one_level(points, splits[-1])
        leaves = _group_with_fixed_partitions(points, ["cell"]).applyInArrow(
            tasks.pack_cell, LEAF_SCHEMA
        )
        # Without splits, a search reads the leaves only once, so they need not be materialized.
        return cls(points, materialize(leaves) if splits else leaves, tuple(splits))

    def nearest(self, queries: DataFrame, search: SearchSpec) -> DataFrame:
        """Add the report columns for each query's ``k`` nearest points, or its whole ``group`` if that has fewer."""
        local_results = self.nearest_in_own_cell(queries, search)
        if not self.splits:
            return local_results.drop("reach")
        local_results = materialize(local_results)
        candidate_cells = self._itineraries(local_results, search).where(
            F.size("cells") > 1
        )
        merged = materialize(self._tour(local_results, candidate_cells, search))
        return (
            local_results.drop("reach")
            .join(merged, "id", "anti")
            .unionByName(queries.join(merged, "id"))
        )

    def nearest_in_own_cell(self, queries: DataFrame, search: SearchSpec) -> DataFrame:
        """Search only each query's own cell, adding its search radius (``reach``) and the report columns.

        Each distance is an upper bound on the true distance at the same rank.
        """
        routed = queries.drop("reach").withColumn("cell", F.col("group"))
        for split in self.splits:
            routed = _descend_one_level(routed, split)
        return self._search(routed.withColumn("reach", F.lit(math.inf)), search).drop(
            "cell"
        )

    def nearest_within_reach(self, queries: DataFrame, search: SearchSpec) -> DataFrame:
        """Search across all cells for queries with a known ``reach``, returning their ``id`` and the report columns."""
        queries = materialize(queries.select("group", "id", "vector", "reach"))
        return self._tour(queries, self._itineraries(queries, search), search)

    def _itineraries(self, queries: DataFrame, search: SearchSpec) -> DataFrame:
        """Find the candidate ``cells`` within each query's search radius."""
        routed = queries.select(
            F.col("group").alias("cell"), "group", "id", "vector", "reach"
        )
        if all(split.count() <= MAX_BROADCAST_SPLITS for split in self.splits):
            arrow_splits = [split.toArrow() for split in self.splits]
            find_cells = partial(
                tasks.plan_itineraries, splits=arrow_splits, tolerance=search.tolerance
            )
            return routed.mapInArrow(find_cells, ITINERARY_SCHEMA)
        for split in self.splits:
            routed = _descend_one_level(routed, split, search.tolerance)
        return routed.groupBy("id", "group").agg(
            F.sort_array(F.collect_list("cell")).alias("cells")
        )

    def _tour(
        self, queries: DataFrame, candidate_cells: DataFrame, search: SearchSpec
    ) -> DataFrame:
        """Run the multi-cell search. Each task receives one row per cell it needs, then one row per query group."""
        task_count = (
            TOUR_TASKS_PER_CORE * queries.sparkSession.sparkContext.defaultParallelism
        )
        assignments = materialize(
            _assign_query_groups(candidate_cells, search.k, task_count)
        )
        query_list = F.sort_array(
            F.collect_list(F.struct("id", "vector", "reach", "cells"))
        ).alias("queries")
        query_groups = (
            queries.select("id", "vector", "reach")
            .join(assignments, "id")
            .groupBy("task", "team")
            .agg(query_list)
        )
        task_cells = assignments.select(
            "task", F.explode("cells").alias("cell")
        ).distinct()
        cells = self.leaves.groupBy("cell").agg(
            F.collect_list(F.struct("vectors", "ids")).alias("leaves")
        )
        rows = query_groups.unionByName(
            task_cells.join(cells.hint("merge"), "cell"), allowMissingColumns=True
        )
        sorted_rows = rows.repartitionById(task_count, "task").sortWithinPartitions(
            F.asc_nulls_first("team")
        )
        return sorted_rows.mapInArrow(
            partial(tasks.search_tours, search=search), f"id bigint, {search.schema}"
        )

    def _search(self, routed_queries: DataFrame, search: SearchSpec) -> DataFrame:
        schema = f"{to_ddl(dict(routed_queries.drop('reach').dtypes))}, reach double, {search.schema}"
        return _cogroup_by_cell(
            routed_queries,
            self.leaves,
            partial(tasks.search_cell, search=search),
            schema,
        )


def _assign_query_groups(
    candidate_cells: DataFrame, k: int, task_count: int
) -> DataFrame:
    """Assign each query, with its ``cells``, to a query group (``team``) and a ``task``.

    Queries with similar candidate cells are co-located so that each cell is replicated to few tasks.
    """
    group_size = max(1, min(QUERIES_PER_TOUR, DISTANCES_PER_TOUR // k))
    weight = F.ceil(F.size("cells") / USUAL_CELLS)
    weighted = candidate_cells.withColumns(
        {"weight": weight, "is_far": weight > 1, "way": F.array_join("cells", " ")}
    )
    keys = ["group", "is_far"]
    order_by = ["way", "id"]
    with_totals = add_running_totals(
        add_range_slices(weighted, keys, order_by), keys, order_by, "weight"
    )
    numbered = with_totals.withColumn(
        "number", F.floor(F.col("weight_before") / group_size)
    )
    task_offset = F.floor(
        F.col("number") * task_count / F.ceil(F.col("weight_total") / group_size)
    )
    task = F.pmod(task_offset + F.hash(*keys), F.lit(task_count)).cast("int")
    return numbered.select(
        "id",
        "cells",
        serialize_key([*keys, "number"]).alias("team"),
        task.alias("task"),
    )


def _plan_splits(points_to_split: DataFrame, cell_size: int, depth: int) -> DataFrame:
    """Plan one split per oversized cell. The sample only sets the boundaries; all points are then routed by them."""
    num_children = F.least(
        F.ceil(F.col("count") / (PLANNED_FILL * cell_size)), F.lit(MAX_CHILDREN)
    )
    is_sampled = (
        F.pmod(F.xxhash64("id", F.lit(depth)), F.col("count"))
        < num_children * SAMPLE_PER_CHILD
    )
    sample = points_to_split.where(is_sampled).select(
        "cell", "id", "vector", num_children.alias("parts")
    )
    return sample.groupBy("cell").applyInArrow(tasks.plan_split, SPLIT_SCHEMA)


def _descend_one_level(
    rows: DataFrame, splits: DataFrame, tolerance: float = 0.0
) -> DataFrame:
    """Route rows to their child cells. Rows are shuffled only if the level has too many splits to broadcast."""
    route = partial(tasks.descend, tolerance=tolerance)
    schema = to_ddl(dict(rows.dtypes))
    if splits.count() > MAX_BROADCAST_SPLITS:
        return materialize(_cogroup_by_cell(rows, splits, route, schema))
    arrow_splits = splits.toArrow()

    def route_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from route(pa.table(batch), arrow_splits).to_batches()

    return materialize(rows.mapInArrow(route_batches, schema))


def _cogroup_by_cell(
    probe_rows: DataFrame,
    cell_data: DataFrame,
    work: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup ``probe_rows`` and ``cell_data`` by cell and apply ``work``, salting hot cells to limit skew.

    A cell's data is replicated once per salt (``team``). Probe rows are salted by the sum of their vector, so rows with
    the same salt are close together and need the same points. A small jitter spreads even identical vectors over salts.
    """
    jitter = F.pmod(F.xxhash64("id"), F.lit(2**32)) / 2**32
    vector_sum = array_sum("vector") * (1 + 1e-6 * jitter) + 1e-9 * jitter
    bounds = F.percentile_approx(
        vector_sum,
        [bucket / LEVEL_BANDS for bucket in range(1, LEVEL_BANDS)],
        10 * LEVEL_BANDS,
    )
    num_salts = F.ceil(F.count("*") / VISITORS_PER_TEAM)
    cell_stats = probe_rows.groupBy("cell").agg(
        num_salts.alias("teams"), bounds.alias("bounds")
    )
    # Materialize so that a retried task sees the same approximate bounds.
    salt_lookup = materialize_lookup_table(cell_stats)
    bucket = (
        F.array_position(F.sort_array(F.array_append("bounds", vector_sum)), vector_sum)
        - 1
    )
    salt = F.floor((bucket + jitter) / LEVEL_BANDS * F.col("teams"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("teams") - 1))
    left = probe_rows.join(salt_lookup, "cell").select(
        *probe_rows.columns, salt.alias("team")
    )
    right = cell_data.join(salt_lookup, "cell").select(
        *cell_data.columns, all_salts.alias("team")
    )
    num_groups = salt_lookup.agg(F.sum("teams")).first()[0] or 1
    left, right = (
        _group_with_fixed_partitions(side, ["cell", "team"], num_groups)
        for side in (left, right)
    )
    return left.cogroup(right).applyInArrow(
        lambda probes, cell: work(probes.drop_columns("team"), cell), schema
    )


def _group_with_fixed_partitions(
    rows: DataFrame, keys: Sequence[str], num_groups: float = math.inf
) -> GroupedData:
    """Group with a fixed partition count. Groups are small but compute-heavy, so Spark must not coalesce partitions."""
    spark = rows.sparkSession
    max_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        4 * spark.sparkContext.defaultParallelism,
    )
    # Both sides of a cogroup often share lineage; toDF re-aliases the columns to avoid ambiguous references.
    return (
        rows.toDF(*rows.columns)
        .repartition(min(max_partitions, 2 * num_groups), *keys)
        .groupBy(*keys)
    )
