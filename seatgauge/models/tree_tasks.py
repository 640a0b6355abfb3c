"""Executor-side NumPy routines for fitting and applying trees on bounded blocks of encoded rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from seatgauge.runtime import register_module_by_value

register_module_by_value(__name__)

SEED = 7
MAX_BINS = 128
BATCHES_PER_BLOCK = 6
# Residuals are quantized to multiples of this so that sums are exact and trees do not depend on task order.
RESIDUAL_UNIT = 2.0**-24


@dataclass
class Node:
    """A tree node, with the number of sampled ``rows`` that reached it and their mean ``value``.

    A split sends a row to the first of its ``children`` if the feature at index ``slot`` is at most ``cut``.
    """

    value: float = 0.0
    rows: int = 0
    slot: int = -1
    cut: float = 0
    children: tuple[int, ...] = ()
    gain: float = -1.0


@dataclass(frozen=True)
class Tree:
    """A regression tree: its ``nodes``, root first, and its ``weight`` in the ensemble's prediction."""

    nodes: list[Node]
    weight: float

    def leaves(
        self, get_feature: Callable[[int], np.ndarray], node_index: int = 0
    ) -> np.ndarray:
        """Return each row's leaf index, or a scalar if the tree has no splits."""
        node = self.nodes[node_index]
        if not node.children:
            return np.min_scalar_type(-len(self.nodes)).type(node_index)
        left, right = (self.leaves(get_feature, child) for child in node.children)
        return right + (get_feature(node.slot) <= node.cut) * (left - right)


@dataclass(frozen=True)
class HistogramRequest:
    """A request for histograms of selected ``leaves`` among a partial tree's ``nodes``, at sampling rate ``share``.

    The tree is fitted to the stored residuals at index ``source``, minus the predictions of the ``earlier`` trees.
    """

    source: int
    earlier: Sequence[Tree]
    nodes: list[Node]
    share: float
    leaves: Sequence[int] = ()


def predict_batch(
    models: Sequence[Sequence[Tree]],
    model_ids: pa.Array,
    numeric: pa.Array,
    hot_slots: pa.Array,
) -> pa.Array:
    """Score each encoded row, using its entry in ``model_ids`` as an index into ``models``."""
    model_ids = model_ids.to_numpy()
    features = to_feature_major(numeric)
    hot_matrix = _pad_hot_slots(hot_slots)
    predictions = np.zeros(len(model_ids))
    for model_id in np.unique(model_ids):
        rows = np.flatnonzero(model_ids == model_id)
        predictions[rows] = _predict_trees(
            models[model_id], _columns(features, hot_matrix, rows)
        )
    return pa.array(predictions)


def to_feature_major(numeric: pa.Array) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix of shape (features, rows)."""
    return numeric.flatten().to_numpy().reshape(len(numeric), -1).T


def pack(
    batches: Iterable[pa.RecordBatch], edges: Sequence[np.ndarray], width: int
) -> Iterator[pa.RecordBatch]:
    """Pack labelled rows into blocks. Each numeric value becomes a one-byte bin index: the count of ``edges`` below it."""
    batches = (batch for batch in batches if len(batch))
    for block_id in count(TaskContext.get().partitionId() << 32):
        if not (chunk := list(islice(batches, BATCHES_PER_BLOCK))):
            return
        labels, numeric, hot_slots = (
            column.combine_chunks() for column in pa.Table.from_batches(chunk).columns
        )
        bins = [
            np.searchsorted(bin_edges, values).astype(np.uint8)
            for bin_edges, values in zip(edges, to_feature_major(numeric))
        ]
        hot_matrix = _pad_hot_slots(hot_slots).astype(np.min_scalar_type(width))
        yield _pack_block(block_id, np.array(bins), hot_matrix, labels.to_numpy())


def subtract(
    batches: Iterable[pa.RecordBatch], fits: Sequence[Sequence[Tree]], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield blocks with one residual vector per fit, after subtracting the predictions of the trees given for it."""
    for block_id, bins, hot_matrix, residuals in _unpack_blocks(batches, width):
        get_feature, targets = _columns(bins, hot_matrix), np.broadcast_to(
            residuals, (len(fits), bins.shape[1])
        )
        yield _pack_block(
            block_id,
            bins,
            hot_matrix,
            np.array(
                [
                    target - _predict_trees(trees, get_feature)
                    for target, trees in zip(targets, fits)
                ]
            ),
        )


def histograms(
    batches: Iterable[pa.RecordBatch],
    probes: Sequence[HistogramRequest],
    draw: int,
    width: int,
) -> Iterator[pa.RecordBatch]:
    """Compute sampled row counts and residual sums per bin and indicator for every requested leaf."""
    totals = None
    for block_id, bins, hot_matrix, residuals in _unpack_blocks(batches, width):
        random_values = np.random.default_rng([SEED, draw, block_id]).random(
            bins.shape[1], np.float32
        )
        samples = {
            rate: np.flatnonzero(random_values < rate)
            for rate in {request.share for request in probes}
        }
        num_bins = len(bins) * MAX_BINS
        totals = totals or [
            np.zeros((len(request.leaves), num_bins + width), complex)
            for request in probes
        ]
        for request, sums in zip(probes, totals):
            _accumulate_histograms(
                sums,
                bins,
                hot_matrix,
                residuals[request.source],
                samples[request.share],
                request,
            )
    if totals:
        sums = np.delete(
            np.vstack(totals), slice(num_bins, num_bins + len(bins)), axis=1
        )
        yield pa.record_batch({"sums": [np.hstack([sums.real, sums.imag]).tobytes()]})


def absolute_errors(
    batches: Iterable[pa.RecordBatch],
    trees: Sequence[Tree],
    baseline: float,
    width: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each labelled block's row count and the total absolute errors of ``trees`` and a constant ``baseline``."""
    for _, bins, hot_matrix, (labels,) in _unpack_blocks(batches, width):
        predictions = {
            "error": _predict_trees(trees, _columns(bins, hot_matrix)),
            "baseline_error": baseline,
        }
        sums = {
            name: [np.abs(prediction - labels).sum()]
            for name, prediction in predictions.items()
        }
        yield pa.record_batch({"size": [len(labels)], **sums})


def add_up(parts: pa.Table) -> pa.Table:
    """Merge the partial ``histograms`` from several tasks by summing them."""
    return pa.table(
        {
            "sums": [
                sum(np.frombuffer(part.as_buffer()) for part in parts["sums"]).tobytes()
            ]
        }
    )


def _accumulate_histograms(
    sums: np.ndarray,
    bins: np.ndarray,
    hot_matrix: np.ndarray,
    residuals: np.ndarray,
    sampled_rows: np.ndarray,
    request: HistogramRequest,
) -> None:
    """Add sampled rows to their leaf histograms. Complex weights accumulate the count and residual in one operation."""
    offsets = np.full(len(request.nodes), -1)
    offsets[list(request.leaves)] = np.arange(len(sums)) * sums.shape[1]
    leaf_indices = np.broadcast_to(
        Tree(request.nodes, 1.0).leaves(_columns(bins, hot_matrix)), residuals.shape
    )
    offsets = offsets.take(leaf_indices.take(sampled_rows))
    selected = np.flatnonzero(offsets >= 0)
    rows = sampled_rows.take(selected)
    offsets = offsets.take(selected)
    bins = bins.take(rows, axis=1)
    hot_matrix = hot_matrix.take(rows, axis=1)
    current_residuals = residuals.take(rows) - _predict_trees(
        request.earlier, _columns(bins, hot_matrix)
    )
    weights = 1 + 1j * (np.rint(current_residuals / RESIDUAL_UNIT) * RESIDUAL_UNIT)
    flat_sums = sums.reshape(-1)
    for slot, values in enumerate([*bins, *hot_matrix]):
        np.add.at(
            flat_sums[min(slot, len(bins)) * MAX_BINS :], offsets + values, weights
        )


def _predict_trees(
    trees: Sequence[Tree], get_feature: Callable[[int], np.ndarray]
) -> np.ndarray:
    return sum(
        np.take(
            [tree.weight * node.value for node in tree.nodes], tree.leaves(get_feature)
        )
        for tree in trees
    )


def _columns(
    numeric: np.ndarray, hot_matrix: np.ndarray, rows: np.ndarray | slice = slice(None)
) -> Callable[[int], np.ndarray]:
    """Return a cached lookup from a numeric or indicator slot to that feature's values for ``rows``."""
    hot_matrix = hot_matrix[:, rows]
    return cache(
        lambda slot: (
            numeric[slot][rows]
            if slot < len(numeric)
            else (hot_matrix == slot).any(axis=0).view(np.uint8)
        )
    )


def _pad_hot_slots(hot_slots: pa.Array) -> np.ndarray:
    """Build a matrix with one column of active slots per row, padded with slot 0, which is never an indicator."""
    lengths = hot_slots.value_lengths().to_numpy()
    slots = np.zeros((len(lengths), lengths.max()), np.int32)
    slots[np.arange(slots.shape[1]) < lengths[:, None]] = hot_slots.flatten().to_numpy()
    return slots.T.copy()


def _pack_block(
    block_id: int, bins: np.ndarray, hot_matrix: np.ndarray, residuals: np.ndarray
) -> pa.RecordBatch:
    buffers = {
        "bins": [bins.tobytes()],
        "hot": [hot_matrix.tobytes()],
        "residuals": [residuals.tobytes()],
    }
    return pa.record_batch({"number": [block_id], "size": [bins.shape[1]], **buffers})


def _unpack_blocks(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    dtypes = np.uint8, np.min_scalar_type(width), float
    for batch in batches:
        for block_id, size, *buffers in zip(*batch.columns):
            arrays = (
                np.frombuffer(buffer.as_buffer(), dtype)
                for buffer, dtype in zip(buffers, dtypes)
            )
            yield block_id.as_py(), *(
                array.reshape(-1, size.as_py()) for array in arrays
            )
