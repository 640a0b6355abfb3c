"""Bloom filters for duplicate detection and membership tests on digests.

Each digest maps to a few cells in one segment of a counting filter, which scales with the corpus and is only held in
tasks, one segment at a time. Few cells are hit twice, so those are folded into a much smaller filter for broadcast. A
digest is a possible duplicate if all its bits are set there. There are no false negatives at any filter size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatgauge.llm.text import join_utf8

NUM_HASHES = 3
COUNTING_CELLS_PER_ROW = 64
MIN_SEGMENTS = 256
MAX_SEGMENT_CELLS = 1 << 25
MAX_FILTER_BYTES = 256 << 20
BYTES_PER_MEMBER = 2


def build_duplicate_filter(
    digests: DataFrame, num_rows: int, max_bytes: int = MAX_FILTER_BYTES
) -> Callable[[Column], Column]:
    """Build a predicate for possible duplicates from a single column of about ``num_rows`` SHA-256 digests.

    The broadcast uses one byte per row, capped at ``max_bytes``. If one text in 30 is duplicated, the false positive
    rate is under 0.1% at that size, 1% at one byte per 8 rows, and 13% at one byte per 32 rows.
    """
    return _broadcast_filter(digests, num_rows, min(num_rows, max_bytes), min_hits=2)


def build_membership_filter(
    digests: DataFrame, num_rows: int, max_bytes: int = MAX_FILTER_BYTES
) -> Callable[[Column], Column]:
    """Build an approximate membership predicate from a single column of about ``num_rows`` SHA-256 digests.

    The broadcast uses two bytes per row, capped at ``max_bytes``. The false positive rate is 0.5% at that size,
    3% at one byte per row, and 15% at one byte per two rows.
    """
    return _broadcast_filter(
        digests, num_rows, min(BYTES_PER_MEMBER * num_rows, max_bytes), min_hits=1
    )


def _broadcast_filter(
    digests: DataFrame, num_rows: int, size: int, min_hits: int
) -> Callable[[Column], Column]:
    """Broadcast a ``size``-byte filter and return a UDF testing that all of a digest's cells have ``min_hits`` (1 or 2)."""
    num_cells = COUNTING_CELLS_PER_ROW * max(num_rows, 1)
    num_segments = max(math.ceil(num_cells / MAX_SEGMENT_CELLS), MIN_SEGMENTS)
    width = math.ceil(num_cells / num_segments)
    segment_bytes = max(size // num_segments, 1)
    bits = np.zeros((num_segments, segment_bytes), np.uint8)
    for row in _fold_segment_bits(
        _hits_by_segment(digests, num_segments, width), width, segment_bytes, min_hits
    ).collect():
        bits[row.segment] = np.frombuffer(row.bits, np.uint8)
    broadcast_bits = digests.sparkSession.sparkContext.broadcast(bits)

    def might_contain(values: pa.Array) -> pa.Array:
        segment, cell = np.divmod(_cell_indices(values, num_segments, width), width)
        return pa.array(
            (
                broadcast_bits.value[segment, cell // 8 % segment_bytes] >> cell % 8 & 1
            ).all(axis=1)
        )

    return F.arrow_udf(might_contain, "boolean")


def _cell_indices(digests: pa.Array, num_segments: int, width: int) -> np.ndarray:
    """Return each digest's cell indices in a counting filter of ``num_segments`` segments with ``width`` cells each."""
    hashes = np.frombuffer(join_utf8(digests), "<i8").reshape(-1, 1 + NUM_HASHES)
    return hashes[:, :1] % num_segments * width + hashes[:, 1:] % width


def _hits_by_segment(digests: DataFrame, num_segments: int, width: int) -> DataFrame:
    """List cell hits by segment. A batch emits each cell at most twice, so duplicates do not inflate the shuffle."""

    def list_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, hits = np.unique(
                _cell_indices(batch.column(0), num_segments, width), return_counts=True
            )
            segment, cell = np.divmod(np.repeat(cells, np.minimum(hits, 2)), width)
            segment_ids, starts = np.unique(segment, return_index=True)
            cell_lists = pa.ListArray.from_arrays(
                np.append(starts, len(cell)), cell.astype(np.int32)
            )
            yield pa.record_batch({"segment": segment_ids, "cells": cell_lists})

    return digests.mapInArrow(list_hits, "segment long, cells array<int>")


def _fold_segment_bits(
    hits: DataFrame, width: int, segment_bytes: int, min_hits: int
) -> DataFrame:
    """Fold each segment's cells with at least ``min_hits`` hits into a ``bits`` bitmap of ``segment_bytes`` bytes."""

    def fold_segment(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        was_hit = np.zeros(width, bool)
        bitmap = np.zeros(8 * segment_bytes, bool)
        for batch in batches:
            cells, counts = np.unique(
                batch.column("cells").flatten().to_numpy(), return_counts=True
            )
            bitmap[cells[was_hit[cells] + counts >= min_hits] % len(bitmap)] = True
            was_hit[cells] = True
        yield pa.record_batch(
            {
                "segment": [key[0].as_py()],
                "bits": [np.packbits(bitmap, bitorder="little").tobytes()],
            }
        )

    return hits.groupBy("segment").applyInArrow(
        fold_segment, "segment long, bits binary"
    )
