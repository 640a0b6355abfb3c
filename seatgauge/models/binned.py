"""Histogram-based gradient boosting for datasets too large for MLlib to keep in memory.

MLlib caches four bytes per row and feature, including one-hot features, separately for every fit, and becomes many
times slower once the cache spills to disk. This module materializes the rows once, in blocks of about 55 bytes per
row, and streams them: each tree level is one job that aggregates residuals by node and bin. Nothing is cached, and
only the histograms reach the driver. Fits with different settings grow their trees in lockstep so they can share jobs.

The algorithm matches MLlib's bins, gains, step sizes and row and feature sampling rates. Only the random draws differ.
"""

from __future__ import annotations

import math
from collections.abc import Generator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatgauge.models import tree_tasks as tasks
from seatgauge.models.tree_tasks import MAX_BINS, SEED, Node, HistogramRequest, Tree
from seatgauge.runtime import materialize
from seatgauge.settings import TreeSettings

# Number of trees between checkpoints of the running predictions.
CHECKPOINT_INTERVAL = 20
# Same sample size as MLlib. The sample only determines the bin edges; all rows are then binned and used for training.
EDGE_SAMPLE_ROWS = MAX_BINS**2
ROWS_PER_TASK = 750_000
# These three limits bound the result size that a job sends to the driver. The leaf limit is per fit.
FITS_PER_JOB = 8
LEAVES_PER_JOB = 8
MAX_PARTIAL_SUMS = 32

BLOCK_SCHEMA = "number bigint, size bigint, bins binary, hot binary, residuals binary"
SUMS_SCHEMA = "sums binary"
ERRORS_SCHEMA = "size bigint, error double, baseline_error double"

LeafSums = dict[int, np.ndarray]
# Yields the leaves that need histograms next (empty once the tree is complete) and receives them via ``send``.
TreeGrowthGenerator = Generator[list[int], LeafSums, None]


@dataclass(frozen=True)
class BinnedExamples:
    """Encoded ``rows`` with a ``label``, and materialized ``blocks`` of their binned features, reusable across fits."""

    rows: DataFrame
    lags: int
    width: int
    edges: Sequence[np.ndarray]
    blocks: DataFrame
    task_count: int

    @classmethod
    def pack(
        cls, rows: DataFrame, lags: int, width: int, row_count: int
    ) -> BinnedExamples:
        """Bin and materialize ``row_count`` rows (at least one) with ``width`` features. Scans the input twice."""
        sample = sample_for_bin_edges(rows, row_count).toArrow()
        edges = [
            _edges(values)
            for values in tasks.to_feature_major(sample[0].combine_chunks())
        ]
        encoded_df = rows.select(
            F.col("label").cast("double"), "numeric_inputs", "hot_slots"
        )
        blocks = materialize(
            encoded_df.mapInArrow(
                partial(tasks.pack, edges=edges, width=width), BLOCK_SCHEMA
            )
        )
        return cls(
            rows, lags, width, edges, blocks, math.ceil(row_count / ROWS_PER_TASK)
        )

    def fit(self, settings: TreeSettings) -> list[Tree]:
        """Fit boosted trees with squared-error loss. The first tree is fitted to the labels and has weight 1."""
        return self.fit_together([settings])[0]

    def fit_together(self, variants: Sequence[TreeSettings]) -> list[list[Tree]]:
        """Return the result of ``fit`` for each settings variant, sharing passes over the blocks."""
        fits = [
            trees
            for batch in batched(variants, FITS_PER_JOB)
            for trees in self._boost(batch)
        ]
        return [
            [
                replace(tree, nodes=[*map(self._with_real_cut, tree.nodes)])
                for tree in trees
            ]
            for trees in fits
        ]

    def can_apply(self, trees: Sequence[Tree]) -> bool:
        """Return whether every numeric split threshold is a bin edge, so the trees can be evaluated on binned rows."""
        numeric_splits = (
            node for tree in trees for node in tree.nodes if self._cuts_numeric(node)
        )
        return all(node.cut in self.edges[node.slot] for node in numeric_splits)

    def mean_errors(
        self, trees: Sequence[Tree], baseline: float
    ) -> tuple[float, float]:
        """Return the MAE of the trees and of a constant baseline over all rows. The trees must pass ``can_apply``."""
        binned_trees = [
            replace(tree, nodes=[*map(self._with_bin_cut, tree.nodes)])
            for tree in trees
        ]
        compute_errors = partial(
            tasks.absolute_errors,
            trees=binned_trees,
            baseline=baseline,
            width=self.width,
        )
        mae_exprs = [
            F.sum(name) / F.sum("size") for name in ("error", "baseline_error")
        ]
        return tuple(
            self.blocks.mapInArrow(compute_errors, ERRORS_SCHEMA)
            .agg(*mae_exprs)
            .first()
        )

    def _boost(self, variants: Sequence[TreeSettings]) -> list[list[Tree]]:
        cores = self.blocks.sparkSession.sparkContext.defaultParallelism
        task_count = max(
            self.task_count,
            min(self.task_count * len(variants), cores, MAX_PARTIAL_SUMS),
        )
        blocks, fits, last_checkpoint = (
            self.blocks.coalesce(task_count),
            [[] for _ in variants],
            0,
        )
        for iteration in range(max(settings.rounds for settings in variants)):
            if iteration - last_checkpoint == CHECKPOINT_INTERVAL:
                subtract = partial(
                    tasks.subtract,
                    fits=[trees[last_checkpoint:] for trees in fits],
                    width=self.width,
                )
                blocks, last_checkpoint = (
                    materialize(blocks.mapInArrow(subtract, BLOCK_SCHEMA)),
                    iteration,
                )
            pending = {}
            for fit_idx, (settings, trees) in enumerate(zip(variants, fits)):
                if iteration < settings.rounds:
                    tree = Tree([Node()], settings.learning_rate if iteration else 1.0)
                    grower = self._grow(
                        tree.nodes, settings, np.random.default_rng([SEED, iteration])
                    )
                    # Until the first checkpoint, all fits share the labels as their stored residuals.
                    residual_idx = fit_idx if last_checkpoint else 0
                    pending[grower] = HistogramRequest(
                        residual_idx,
                        trees[last_checkpoint:],
                        tree.nodes,
                        settings.row_share,
                        next(grower),
                    )
                    trees.append(tree)
            while pending:
                histograms = self._histograms(blocks, list(pending.values()), iteration)
                next_leaves = {
                    grower: grower.send(sums)
                    for grower, sums in zip(pending, histograms)
                }
                pending = {
                    grower: replace(pending[grower], leaves=ids)
                    for grower, ids in next_leaves.items()
                    if ids
                }
        return fits

    def _histograms(
        self, blocks: DataFrame, probes: Sequence[HistogramRequest], draw: int
    ) -> list[LeafSums]:
        """Compute each request's histograms. Requests are deduplicated, since fits often start with the same trees."""
        unique_requests = [
            request for i, request in enumerate(probes) if request not in probes[:i]
        ]
        results = [{} for _ in unique_requests]
        for start in range(
            0, max(len(request.leaves) for request in unique_requests), LEAVES_PER_JOB
        ):
            batch = [
                replace(request, leaves=request.leaves[start : start + LEAVES_PER_JOB])
                for request in unique_requests
            ]
            active = [request for request in batch if request.leaves]
            sums_df = blocks.mapInArrow(
                partial(tasks.histograms, probes=active, draw=draw, width=self.width),
                SUMS_SCHEMA,
            )
            if self.task_count > MAX_PARTIAL_SUMS:
                keyed_df = sums_df.withColumn(
                    "part", F.spark_partition_id() % MAX_PARTIAL_SUMS
                )
                sums_df = keyed_df.groupBy("part").applyInArrow(
                    tasks.add_up, SUMS_SCHEMA
                )
            total = np.frombuffer(tasks.add_up(sums_df.toArrow())["sums"][0].as_py())
            leaf_histograms = iter(
                total.reshape(sum(len(request.leaves) for request in active), 2, -1)
            )
            for result, request in zip(results, batch):
                result.update({leaf: next(leaf_histograms) for leaf in request.leaves})
        return [results[unique_requests.index(request)] for request in probes]

    def _grow(
        self, nodes: list[Node], settings: TreeSettings, rng: np.random.Generator
    ) -> TreeGrowthGenerator:
        """Grow a tree level by level from its root, using histogram subtraction for the larger child of each split."""
        level_sums = yield [0]
        nodes[0] = _make_leaf(*level_sums[0][:, :MAX_BINS].sum(axis=1))
        for depth in range(1, settings.max_depth + 1):
            splits = []
            for node_idx, sums in level_sums.items():
                feature_mask = rng.permutation(self.width) < math.ceil(
                    settings.column_share * self.width
                )
                self._split(nodes, node_idx, sums, feature_mask)
                if nodes[node_idx].children and depth < settings.max_depth:
                    splits.append(
                        (
                            sums,
                            *sorted(
                                nodes[node_idx].children,
                                key=lambda child: nodes[child].rows,
                            ),
                        )
                    )
            smaller_sums = yield [smaller for _, smaller, _ in splits]
            level_sums = smaller_sums | {
                larger: sums - smaller_sums[smaller] for sums, smaller, larger in splits
            }
        yield []

    def _split(
        self, nodes: list[Node], place: int, sums: np.ndarray, allowed: np.ndarray
    ) -> None:
        """Split the leaf at index ``place`` on the allowed feature and bin that most reduce squared error, if any."""
        n_numeric = len(self.edges)
        cumulative = (
            sums[:, : n_numeric * MAX_BINS]
            .reshape(2, n_numeric, MAX_BINS)
            .cumsum(axis=2)
        )
        totals = cumulative[:, 0, -1:]
        left = np.hstack(
            [cumulative.reshape(2, -1), totals - sums[:, n_numeric * MAX_BINS :]]
        )
        right = totals - left
        slots = np.append(
            np.repeat(np.arange(n_numeric), MAX_BINS), np.arange(n_numeric, self.width)
        )
        mean_diff = left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(
            right[0], 1
        )
        gains = (
            allowed[slots]
            * left[0]
            * right[0]
            * (mean_diff / max(nodes[place].rows, 1)) ** 2
        )
        best = int(gains.argmax())
        if gains[best] > 0:
            slot = int(slots[best])
            children = (len(nodes), len(nodes) + 1)
            split_bin = best % MAX_BINS if slot < n_numeric else 0
            nodes[place] = replace(
                nodes[place],
                slot=slot,
                cut=split_bin,
                children=children,
                gain=float(gains[best]),
            )
            nodes += [_make_leaf(*left[:, best]), _make_leaf(*right[:, best])]

    def _with_real_cut(self, node: Node) -> Node:
        """Convert a node's split threshold from a bin index to a feature value."""
        if not node.children:
            return node
        return replace(
            node,
            cut=(
                float(self.edges[node.slot][node.cut])
                if node.slot < len(self.edges)
                else 0.5
            ),
        )

    def _with_bin_cut(self, node: Node) -> Node:
        """Convert a numeric split threshold back to a bin index, reversing ``_with_real_cut``."""
        if not self._cuts_numeric(node):
            return node
        return replace(node, cut=int(np.searchsorted(self.edges[node.slot], node.cut)))

    def _cuts_numeric(self, node: Node) -> bool:
        return bool(node.children) and node.slot < len(self.edges)


def sample_for_bin_edges(rows: DataFrame, row_count: int) -> DataFrame:
    """Sample numeric features for the bin edges. Unlike ``sample``, a filter runs before the features are computed."""
    return rows.where(F.rand(SEED) < EDGE_SAMPLE_ROWS / row_count).select(
        "numeric_inputs"
    )


def _make_leaf(rows: float, total: float) -> Node:
    return Node(float(total / max(rows, 1)), int(rows))


def _edges(sample: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values as bin edges, reduced to quantiles if there are too many."""
    values, counts = np.unique(sample, return_counts=True)
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(midpoints) < MAX_BINS:
        return midpoints
    indices = (
        np.searchsorted(
            counts.cumsum() - counts / 2,
            np.arange(1, MAX_BINS) * len(sample) / MAX_BINS,
        )
        - 1
    )
    return midpoints[np.unique(indices.clip(0, len(midpoints) - 1))]
