"""NumPy and Arrow routines that each neighbour search task runs on a bounded subset of the points."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seatgauge.runtime import register_module_by_value

register_module_by_value(__name__)

# Relative tolerance for floating-point error when pruning a bounding box or a point.
ROUNDING_SLACK = 1e-9
# Squared distances below this fraction of a query's squared norm lose too much precision in a matrix product.
CANCELLATION_SHARE = 1e-4

# Batch and block sizes. These affect performance only, never results.
POINTS_PER_LEAF = 1024
LEAVES_PER_STEP = 6
QUERIES_PER_BLOCK = 32
LEAF_AXES = 4
ROWS_PER_MOVE = 1024
# After an approximate search, this fraction of queries (largest radius first) gets an exact search of their cell.
REFINED_SHARE = 0.05
# An approximate search allows one query in a block per this many neighbours, so most neighbours are still shared.
NEIGHBOURS_PER_ROUGH_QUERY = 8

# Leaves are replicated to several tasks, so compress them once, at a better ratio than shuffle compression.
LEAF_CODEC = "zstd"
# A task spills its leaves to a temporary file once they exceed this size.
LEAF_BYTES_IN_MEMORY = 2**25


@dataclass(frozen=True)
class SearchSpec:
    """Search settings: the neighbour count ``k`` and a ``report`` callback that builds the columns in ``schema``.

    ``report`` runs on the executors. It receives two matrices with one row per query: the ``k`` ascending distances,
    padded with infinity if there are too few points, and the neighbour ids if ``with_ids`` is set. A non-zero
    ``tolerance`` searches fewer cells, and each distance may exceed the true one at its rank by that fraction.

    ``rough`` makes a single-cell search approximate: nearby queries share the ``k`` points nearest to their centroid.
    This gives cheap upper bounds on the distances, which are tight only for the most isolated queries.
    """

    k: int
    schema: str
    report: Callable[[np.ndarray, np.ndarray], Mapping[str, Sequence]]
    with_ids: bool = False
    tolerance: float = 0.0
    rough: bool = False


def as_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def plan_split(sample: pa.Table) -> pa.Table:
    """Partition a cell into ``parts`` boxes with similar point counts, along the principal axes of a sample."""
    points = as_matrix(sample.sort_by("id")["vector"])
    axes = _principal_axes(points)
    unbounded = np.full(points.shape[1], np.inf)
    lows, highs = zip(
        *_split_into_boxes(
            points @ axes, -unbounded, unbounded, sample["parts"][0].as_py()
        )
    )
    split = {"axes": axes, "lows": lows, "highs": highs}
    return pa.table(
        {
            "cell": sample["cell"][:1],
            **{name: [np.ravel(value)] for name, value in split.items()},
        }
    )


def descend(rows: pa.Table, splits: pa.Table, tolerance: float) -> pa.Table:
    """Route each row of a split cell to the child containing it and to any others within its radius (``reach``)."""
    routed = []
    for cell in rows["cell"].unique():
        cell_rows, split = (
            table.filter(pc.equal(table["cell"], cell)) for table in (rows, splits)
        )
        routed += [
            _route_to_child_cells(pa.table(batch), split, tolerance)
            for batch in cell_rows.to_batches(ROWS_PER_MOVE)
        ]
    return pa.concat_tables(routed).combine_chunks()


def plan_itineraries(
    batches: Iterable[pa.RecordBatch], splits: Sequence[pa.Table], tolerance: float
) -> Iterator[pa.RecordBatch]:
    """Route queries through all split levels and yield their ``id``, ``group`` and sorted candidate ``cells``."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_MOVE):
            routed = pa.table(batch.slice(start, ROWS_PER_MOVE))
            for level in splits:
                routed = descend(routed, level, tolerance)
            ordered = routed.select(["id", "group", "cell"]).sort_by("cell")
            grouped = ordered.group_by(["id", "group"], use_threads=False).aggregate(
                [("cell", "list")]
            )
            yield from grouped.select(["id", "group"]).append_column(
                "cells", grouped["cell_list"]
            ).to_batches()


def _route_to_child_cells(
    cell_rows: pa.Table, split: pa.Table, tolerance: float
) -> pa.Table:
    if not split.num_rows:
        return cell_rows
    vectors = as_matrix(cell_rows["vector"])
    axes, lows, highs = (
        as_matrix(split[name]).reshape(-1, vectors.shape[1])
        for name in ("axes", "lows", "highs")
    )
    coords = vectors @ axes
    if "reach" in cell_rows.column_names:
        intersects = _box_distance_lower_bounds(coords, lows, highs) <= cell_rows[
            "reach"
        ].to_numpy()[:, None] / (1 + tolerance)
    else:
        intersects = ((lows <= coords[:, None]) & (coords[:, None] < highs)).all(axis=2)
    rows, children = np.nonzero(intersects)
    parent = split["cell"][0].as_py()
    child_names = pa.array(
        [f"{parent}/{child}" for child in range(len(lows))], cell_rows["cell"].type
    )
    return cell_rows.take(rows).set_column(
        cell_rows.column_names.index("cell"), "cell", child_names.take(children)
    )


def pack_cell(points: pa.Table) -> pa.Table:
    """Pack a cell's points into compressed leaves, one row per group of a few hundred nearby points."""
    vectors = as_matrix(points["vector"])
    ids = points["id"].to_numpy()
    leaves = _group_nearby_points(
        _project_onto_axes(
            vectors - np.median(vectors, axis=0), _principal_axes(vectors)
        ),
        POINTS_PER_LEAF,
    )
    packed = {
        "vectors": [
            pa.compress(vectors[leaf].tobytes(), LEAF_CODEC, asbytes=True)
            for leaf in leaves
        ],
        "ids": [ids[leaf].tobytes() for leaf in leaves],
    }
    return pa.table({"cell": points["cell"][: len(leaves)], **packed})


def search_cell(queries: pa.Table, leaves: pa.Table, search: SearchSpec) -> pa.Table:
    """Search one cell, adding the report columns and tightening each query's ``reach`` to its k-th distance."""
    cell = _Cell(leaves, as_matrix(queries["vector"]))
    if not search.rough or len(cell.ids) <= search.k:
        return _search_cell(queries, cell, cell.nearest, search)
    block_size = max(QUERIES_PER_BLOCK, search.k // NEIGHBOURS_PER_ROUGH_QUERY)
    approximate = _search_cell(queries, cell, cell.near_centre, search, block_size)
    approximate = approximate.sort_by([("reach", "descending"), ("id", "ascending")])
    num_refined = math.ceil(REFINED_SHARE * len(approximate))
    refined = _search_cell(
        approximate[:num_refined].select(queries.column_names),
        cell,
        cell.nearest,
        search,
    )
    return pa.concat_tables([refined, approximate[num_refined:]]).combine_chunks()


def _search_cell(
    queries: pa.Table,
    cell: _Cell,
    search_fn: Callable,
    search: SearchSpec,
    block_size: int | None = None,
) -> pa.Table:
    vectors = as_matrix(queries["vector"])
    reach = queries["reach"].to_numpy()
    blocks = _group_nearby_points(cell.places(vectors), block_size or QUERIES_PER_BLOCK)
    reports = []
    for block in blocks:
        distances, ids = search_fn(vectors[block], reach[block, None], search)
        reports.append(
            pa.table(
                {"reach": distances[:, -1].copy(), **search.report(distances, ids)}
            )
        )
    query_rows = queries.drop_columns("reach").take(np.concatenate(blocks))
    results = pa.concat_tables(reports)
    return pa.table(
        query_rows.columns + results.columns,
        query_rows.column_names + results.column_names,
    ).combine_chunks()


def search_tours(
    batches: Iterable[pa.RecordBatch], search: SearchSpec
) -> Iterator[pa.RecordBatch]:
    """Search multiple cells and yield the report columns for each query.

    The input must start with one row of ``leaves`` per ``cell``; these stay compressed until a query group needs them.
    Each remaining row holds one group's ``queries`` and their candidate cells.
    """
    with SpooledTemporaryFile(LEAF_BYTES_IN_MEMORY) as leaf_buffer:
        cell_offsets = {}

        def load_leaves(cell: str) -> pa.Table:
            if cell not in cell_offsets:
                return pa.table({"vectors": [], "ids": []})
            leaf_buffer.seek(cell_offsets[cell])
            return pa.Table.from_pylist(pickle.load(leaf_buffer))

        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            if row["cell"][0].is_valid:
                cell_offsets[row["cell"][0].as_py()] = leaf_buffer.tell()
                pickle.dump(row["leaves"][0].as_py(), leaf_buffer)
            else:
                yield from _search_query_group(
                    row["queries"].flatten(), load_leaves, search
                )


def _search_query_group(
    query_group: pa.Array, load_leaves: Callable[[str], pa.Table], search: SearchSpec
) -> Iterator[pa.RecordBatch]:
    query_ids, vectors, reach, cells = map(
        query_group.field, ("id", "vector", "reach", "cells")
    )
    query_ids = query_ids.to_numpy()
    vectors = as_matrix(vectors)
    reach = reach.to_numpy()
    encoded_cells = cells.flatten().dictionary_encode()
    query_indices = np.repeat(np.arange(len(query_ids)), cells.value_lengths())
    distances, ids = _init_neighbours(len(query_ids), search)
    for cell_index, cell_name in enumerate(encoded_cells.dictionary.to_pylist()):
        cell_query_indices = query_indices[
            encoded_cells.indices.to_numpy() == cell_index
        ]
        cell = _Cell(load_leaves(cell_name), vectors[cell_query_indices[:1]])
        for block in _group_nearby_points(
            cell.places(vectors[cell_query_indices]), QUERIES_PER_BLOCK
        ):
            rows = cell_query_indices[block]
            distances[rows], ids[rows] = cell.improve(
                vectors[rows], reach[rows, None], distances[rows], ids[rows]
            )
    for start in range(0, len(query_ids), ROWS_PER_MOVE):
        chunk = slice(start, start + ROWS_PER_MOVE)
        yield pa.record_batch(
            {
                "id": query_ids[chunk],
                **search.report(*_sort_neighbours(distances[chunk], ids[chunk])),
            }
        )


def _count_leaf_points(leaf: Mapping[str, bytes], width: int) -> np.ndarray:
    """Decompress a leaf's vectors into a matrix.

    An id has the same byte size as a vector element, so the uncompressed size can be derived from the ids.
    """
    return np.frombuffer(
        pa.decompress(leaf["vectors"], len(leaf["ids"]) * width, LEAF_CODEC)
    ).reshape(-1, width)


class _Cell:
    """In-memory index of one cell's leaves and their bounding boxes. ``queries`` determines the vector dimension."""

    def __init__(self, leaves: pa.Table, queries: np.ndarray) -> None:
        points = [
            _count_leaf_points(leaf, queries.shape[1]) for leaf in leaves.to_pylist()
        ]
        self.points = np.concatenate([queries[:0], *points])
        self.ids = np.frombuffer(b"".join(leaves["ids"].to_pylist()), np.int64)
        self.members = np.split(
            np.arange(len(self.ids)),
            np.cumsum([len(leaf) for leaf in points], dtype=int),
        )

        sample = np.concatenate([queries[:1], self.points[::16]])
        self.centre = np.median(sample, axis=0)
        self.axes = _principal_axes(sample)
        offsets = self.points - self.centre
        coords = _project_onto_axes(offsets, self.axes).T.copy()
        leaf_starts = np.array([indices[0] for indices in self.members[:-1]], int)
        self.lows, self.highs = (
            ufunc.reduceat(coords, leaf_starts, axis=1).T
            for ufunc in (np.minimum, np.maximum)
        )

        # Append squared norms and ones so that a single matrix product yields squared distances.
        self.factors = np.column_stack(
            [offsets, _squared_norms(offsets), np.ones(len(offsets))]
        )

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Project vectors into the coordinate space of the bounding boxes."""
        return _project_onto_axes(vectors - self.centre, self.axes)

    def nearest(
        self, queries: np.ndarray, reach: np.ndarray, search: SearchSpec
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and ids of each query's nearest neighbours within ``reach``, nearest first."""
        return _sort_neighbours(
            *self.improve(queries, reach, *_init_neighbours(len(queries), search))
        )

    def improve(
        self,
        queries: np.ndarray,
        reach: np.ndarray,
        distances: np.ndarray,
        ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Update the top-k neighbours, scanning leaves nearest first until none can improve on ``distances``."""
        coords = self.places(queries)
        lower_bounds = _box_distance_lower_bounds(coords, self.lows, self.highs)
        limit = np.minimum(reach, distances[:, -1:])
        pending = np.argsort(
            _squared_norms((self.lows + self.highs) / 2 - coords.mean(axis=0))
        )
        while len(pending := pending[(lower_bounds[:, pending] <= limit).any(axis=0)]):
            # Every point matches an infinite limit, so scan only enough leaves to establish a finite one.
            step = (
                self._leaves_holding(pending, distances.shape[1])
                if np.isinf(limit).any()
                else LEAVES_PER_STEP
            )
            candidates = np.concatenate([self.members[leaf] for leaf in pending[:step]])
            new_distances, new_ids = self._within(
                queries, limit, candidates, ids.size > 0
            )
            if new_distances.size:
                distances, ids = _merge_top_k(distances, ids, new_distances, new_ids)
            limit, pending = np.minimum(reach, distances[:, -1:]), pending[step:]
        return distances, ids

    def near_centre(
        self, queries: np.ndarray, _: np.ndarray, search: SearchSpec
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return approximate neighbours: the ``k`` points closest to the queries' centroid in the nearest leaves."""
        centroid = queries.mean(axis=0, keepdims=True)
        leaves = np.argsort(
            _squared_norms((self.lows + self.highs) / 2 - self.places(centroid))
        )
        min_leaves = self._leaves_holding(leaves, search.k)
        candidates = np.concatenate(
            [self.members[leaf] for leaf in leaves[: min_leaves + LEAVES_PER_STEP]]
        )
        scores = self.factors.take(candidates, axis=0) @ np.append(
            -2 * (centroid - self.centre), [1, 0]
        )
        top_k = candidates[np.argpartition(scores, search.k - 1)[: search.k]]
        return _sort_neighbours(
            *self._within(
                queries, np.full((len(queries), 1), np.inf), top_k, search.with_ids
            )
        )

    def _leaves_holding(self, leaves: np.ndarray, points: int) -> int:
        """Return how many of ``leaves``, taken in order, are needed to cover the given number of points."""
        return (
            np.searchsorted(
                np.cumsum([len(self.members[leaf]) for leaf in leaves]), points
            )
            + 1
        )

    def _within(
        self,
        queries: np.ndarray,
        limit: np.ndarray,
        candidates: np.ndarray,
        with_ids: bool,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and ids of candidates within each query's ``limit``, padded to equal-length rows."""
        offsets = queries - self.centre
        sq_norms = _squared_norms(offsets)[:, None]
        sq_distances = (
            np.column_stack([-2 * offsets, np.ones(len(offsets)), sq_norms])
            @ self.factors.take(candidates, axis=0).T
        )
        if np.isinf(limit).all():
            rows, columns = np.divmod(
                np.flatnonzero(sq_distances <= CANCELLATION_SHARE * sq_norms.max()),
                len(candidates),
            )
            sq_distances[rows, columns] = _squared_norms(
                queries[rows] - self.points[candidates[columns]]
            )
            ids = (
                np.broadcast_to(self.ids[candidates], sq_distances.shape)
                if with_ids
                else np.zeros(0, np.int64)
            )
            return np.sqrt(sq_distances, out=sq_distances), ids

        hits = np.flatnonzero(
            sq_distances <= limit**2 + ROUNDING_SLACK * (limit**2 + sq_norms)
        )
        counts = np.diff(
            np.searchsorted(hits, np.arange(len(queries) + 1) * len(candidates))
        )
        hit_sq_distances = sq_distances.take(hits)

        imprecise = np.flatnonzero(
            hit_sq_distances <= CANCELLATION_SHARE * sq_norms.max()
        )
        rows, columns = np.divmod(hits[imprecise], len(candidates))
        hit_sq_distances[imprecise] = _squared_norms(
            queries[rows] - self.points[candidates[columns]]
        )

        is_hit = np.arange(counts.max()) < counts[:, None]
        distances = np.full(is_hit.shape, np.inf)
        ids = np.zeros(is_hit.shape if with_ids else 0, np.int64)
        distances[is_hit] = np.sqrt(hit_sq_distances)
        if with_ids:
            ids[is_hit] = self.ids[candidates[hits % len(candidates)]]
        return distances, ids


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i", vectors, vectors)


def _project_onto_axes(offsets: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Project onto the leading axes and append the residual norm. This never increases pairwise distances.

    The residual norm separates a noisy vector from the many smooth ones with the same leading coordinates.
    """
    rotated = offsets @ axes
    return np.column_stack(
        [rotated[:, :LEAF_AXES], np.sqrt(_squared_norms(rotated[:, LEAF_AXES:]))]
    )


def _init_neighbours(queries: int, search: SearchSpec) -> tuple[np.ndarray, np.ndarray]:
    return np.full((queries, search.k), np.inf), np.zeros(
        (queries, search.k if search.with_ids else 0), np.int64
    )


def _merge_top_k(
    distances: np.ndarray,
    ids: np.ndarray,
    new_distances: np.ndarray,
    new_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge in new neighbours, keeping each row's k smallest distances with the largest of them last."""
    k = distances.shape[1]
    merged = np.hstack([distances, new_distances])
    if not ids.size:
        merged.partition(k - 1)
        return merged[:, :k], ids
    top_k = np.argpartition(merged, k - 1)[:, :k]
    merged_ids = np.hstack([ids, new_ids])
    return np.take_along_axis(merged, top_k, 1), np.take_along_axis(
        merged_ids, top_k, 1
    )


def _sort_neighbours(
    distances: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.sort(distances), (
        np.take_along_axis(ids, np.argsort(distances), 1) if ids.size else ids
    )


def _box_distance_lower_bounds(
    coords: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the distance from each row of ``coords`` to any point in each box."""
    distances = np.sqrt(
        _squared_norms(coords[:, None] - np.clip(coords[:, None], lows, highs))
    )
    return distances - ROUNDING_SLACK * (
        distances + np.linalg.norm(coords, axis=1, keepdims=True)
    )


def _has_extreme_norm(points: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(points - np.median(points, axis=0), axis=1)
    return norms > 3 * np.quantile(norms, 0.9)


def _principal_axes(points: np.ndarray) -> np.ndarray:
    """Return orthonormal principal axes as columns, ordered by decreasing variance and ignoring outliers."""
    sample = points[:: len(points) // 8192 + 1]
    inliers = sample[~_has_extreme_norm(sample)] - np.median(sample, axis=0)
    return np.linalg.eigh(inliers.T @ inliers)[1][:, ::-1].copy()


def _widest_axis(coords: np.ndarray) -> int:
    ordered = np.sort(coords[:: len(coords) // 256 + 1], axis=0)
    spread = ordered[-1 - len(ordered) // 10] - ordered[len(ordered) // 10]
    return (spread if spread.any() else np.ptp(coords, axis=0)).argmax()


def _group_nearby_points(coords: np.ndarray, size: int) -> list[np.ndarray]:
    """Return the row indices of nearby points in groups of at most ``size``.

    Outliers are grouped separately because they would inflate every bounding box.
    """

    def bisect(indices: np.ndarray) -> list[np.ndarray]:
        if len(indices) <= size:
            return [indices] if len(indices) else []
        subset = coords[indices]
        lower, upper = np.array_split(
            indices[np.argsort(subset[:, _widest_axis(subset)])], 2
        )
        return bisect(lower) + bisect(upper)

    is_outlier = _has_extreme_norm(coords)
    return bisect(np.flatnonzero(~is_outlier)) + bisect(np.flatnonzero(is_outlier))


def _split_into_boxes(
    coords: np.ndarray, low: np.ndarray, high: np.ndarray, num_boxes: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    if num_boxes == 1 or len(coords) < 2:
        return [(low, high)]
    axis = _widest_axis(coords)
    values = coords[:, axis]
    threshold = np.quantile(values, num_boxes // 2 / num_boxes)
    if threshold <= values.min():
        threshold = values.mean()
    axis_mask = np.arange(len(low)) == axis
    lower_boxes = _split_into_boxes(
        coords[values < threshold],
        low,
        np.where(axis_mask, threshold, high),
        num_boxes // 2,
    )
    return lower_boxes + _split_into_boxes(
        coords[values >= threshold],
        np.where(axis_mask, threshold, low),
        high,
        num_boxes - num_boxes // 2,
    )
