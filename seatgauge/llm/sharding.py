"""Split a corpus into shards of near-equal byte size using histogram sort.

Documents are ordered by a sort key that randomizes the corpus but keeps identical texts adjacent. Each round computes
the exact byte count between probe keys across all partitions, and adds probes where the histogram is too coarse. Once
the splitters are within tolerance, the documents are shuffled once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatgauge.llm.frames import unique_column_name
from seatgauge.llm.text import lengths_to_offsets, record
from seatgauge.runtime import materialize, create_local_df

# A sort key is a hash of the text followed by TIE_BITS bits of a hash of the document ID.
TIE_BITS = 22
KEY_BITS = 62
PROBES_PER_SPLITTER = 64
# The shuffle partitions by key ranges much smaller than a shard, so no task has to hold a whole shard.
RANGE_BYTES = 128 << 20
MIN_RANGES, MAX_RANGES = 1 << 10, 1 << 19


def document_size() -> Column:
    """Return the document size in bytes: the UTF-8 length of its text plus one terminator byte."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def assign_shards(
    documents: DataFrame, num_shards: int, tolerance: float = 0.001
) -> DataFrame:
    """Add each document's ``size``, zero-based ``shard`` and zero-based, contiguous ``slot`` within that shard.

    Each shard boundary deviates from its ideal position by at most ``tolerance`` of a shard's bytes or half the
    largest document, whichever is greater. Identical texts share a shard unless that would violate this bound, as do
    duplicate rows and identical texts with null IDs. Some shards stay empty if there are too few documents.

    The result is independent of input order and partitioning, except for positions among the copies of a text whose
    duplicate rows had to be salted. The input is read twice (four times with salting) and must be deterministic.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    temp_col = unique_column_name(documents, "_place")
    keyed_df = documents.withColumn(temp_col, _sort_key(F.col("doc_id")))
    histogram = _refine_ranges(keyed_df, temp_col, num_shards, tolerance)
    if len(hot_keys := histogram.crowded_keys(num_shards, tolerance)):
        keyed_df = _salt_hot_keys(keyed_df, temp_col, hot_keys)
        histogram = _refine_ranges(keyed_df, temp_col, num_shards, tolerance)

    boundaries = histogram.cuts(num_shards, tolerance)
    first_keys = histogram.first
    shard_ids = np.searchsorted(boundaries, np.arange(len(histogram.first)), "right")
    row_offsets = lengths_to_offsets(histogram.rows)
    first_slot = row_offsets[:-1] - row_offsets[np.append(0, boundaries)[shard_ids]]

    def lookup_range(key: pa.Array) -> pa.Array:
        range_ids = np.searchsorted(first_keys, key.to_numpy(), "right") - 1
        return record(
            range=range_ids,
            shard=shard_ids[range_ids].astype(np.int32),
            first_slot=first_slot[range_ids],
            key=key,
        )

    location = F.col(temp_col)
    range_lookup = F.arrow_udf(
        lookup_range, "range long, shard int, first_slot long, key long"
    )(temp_col)
    slot = (
        location.first_slot
        + F.row_number().over(
            Window.partitionBy(location.range).orderBy(location.key, "doc_id")
        )
        - 1
    )
    sized_df = keyed_df.withColumns({temp_col: range_lookup, "size": document_size()})
    return sized_df.withColumns({"shard": location.shard, "slot": slot}).drop(temp_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet, with a new directory per shard and each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _sort_key(tie_breaker: Column) -> Column:
    text_hash = F.shiftrightunsigned(
        F.xxhash64(F.coalesce("text", F.lit(""))), 64 - KEY_BITS + TIE_BITS
    )
    return F.shiftleft(text_hash, TIE_BITS) + F.pmod(
        F.xxhash64(tie_breaker), F.lit(1 << TIE_BITS)
    )


def _refine_ranges(
    keyed_df: DataFrame, key_col: str, num_shards: int, tolerance: float
) -> _Histogram:
    """Add probes until every range is fine enough or unsplittable. Texts are read once, for their keys and sizes."""
    keys_df = materialize(
        keyed_df.select(F.col(key_col).alias("key"), document_size().alias("size"))
    )
    histogram = _Histogram.count(keys_df, np.zeros(0, np.int64))
    while len(probes := histogram.further_probes(num_shards, tolerance)):
        histogram = _Histogram.count(keys_df, np.union1d(histogram.first, probes))
    return histogram


def _salt_hot_keys(
    keyed_df: DataFrame, key_col: str, hot_keys: np.ndarray
) -> DataFrame:
    """Salt the rows that have hot keys, and materialize them so that a retried task sees the same keys."""
    hot_keys_df = F.broadcast(
        create_local_df(
            keyed_df.sparkSession, zip(hot_keys.tolist()), f"{key_col} long"
        )
    )
    salted_df = keyed_df.join(hot_keys_df, key_col, "semi").withColumn(
        key_col, _sort_key(F.monotonically_increasing_id())
    )
    return keyed_df.join(hot_keys_df, key_col, "anti").union(materialize(salted_df))


@dataclass(frozen=True)
class _Histogram:
    """Sorted non-empty ranges between probes: min and max key, row count, total bytes and largest document size."""

    first: np.ndarray
    last: np.ndarray
    rows: np.ndarray
    size: np.ndarray
    largest: np.ndarray

    @classmethod
    def count(cls, keys_df: DataFrame, probes: np.ndarray) -> _Histogram:
        """Build the histogram in one pass over the keys, collecting at most ``len(probes) + 1`` rows."""

        def bucketize(key: pa.Array) -> pa.Array:
            return pa.array(np.searchsorted(probes, key.to_numpy(), "right"))

        by_range = keys_df.groupBy(F.arrow_udf(bucketize, "long")("key").alias("range"))
        table = by_range.agg(
            F.min("key"), F.max("key"), F.count("*"), F.sum("size"), F.max("size")
        ).toArrow()
        return cls(
            *(column.to_numpy() for column in table.sort_by("range").columns[1:])
        )

    def cuts(self, num_shards: int, tolerance: float) -> np.ndarray:
        """Return the index of the starting range of every shard except the first."""
        text_edges, errors = self._nearest_edges(num_shards, whole_texts=True)
        range_edges, _ = self._nearest_edges(num_shards, whole_texts=False)
        max_error = max(
            tolerance * self.size.sum() / num_shards, self.largest.max(initial=0) / 2
        )
        return np.sort(np.where(errors <= max_error, text_edges, range_edges))

    def further_probes(self, num_shards: int, tolerance: float) -> np.ndarray:
        """Return new probe keys inside the ranges that need splitting, or an empty array once converged."""
        split_counts = self._parts(num_shards, tolerance)
        ignored_bits = np.where(self._holds_one_text(), 0, TIE_BITS).tolist()
        ranges_to_split = np.flatnonzero((split_counts > 1) & (self.first < self.last))
        probes = [
            self._probes_in(i, split_counts[i], ignored_bits[i])
            for i in ranges_to_split
        ]
        return np.concatenate([self.first[:0], *probes])

    def crowded_keys(self, num_shards: int, tolerance: float) -> np.ndarray:
        """Return hot keys whose rows need a split no probe can make: at most ``MAX_RANGES`` plus one per boundary."""
        return self.first[
            (self._parts(num_shards, tolerance) > 1)
            & (self.first == self.last)
            & (self.rows > 1)
        ]

    def _parts(self, num_shards: int, tolerance: float) -> np.ndarray:
        """Return each range's split count, above 1 if it has an unconverged splitter or is too large for one task."""
        if not len(self.first):
            return self.first
        total_bytes = self.size.sum()
        target_ranges = np.clip(total_bytes // RANGE_BYTES, MIN_RANGES, MAX_RANGES)
        load = target_ranges * np.maximum(
            self.size / total_bytes, self.rows / self.rows.sum()
        )
        split_counts = np.where(load > 2, np.ceil(load), 1).astype(np.int64)

        range_ids = (
            np.searchsorted(
                lengths_to_offsets(self.size), self._ideal_cuts(num_shards), "right"
            )
            - 1
        )
        is_single_text = self._holds_one_text()
        max_error = tolerance * total_bytes / num_shards
        (_, text_errors), (_, range_errors) = (
            self._nearest_edges(num_shards, whole_texts)
            for whole_texts in (True, False)
        )
        converged = (text_errors <= max_error) | is_single_text[range_ids] & (
            (text_errors <= self.largest.max() / 2) | (range_errors <= max_error)
        )
        split_counts[range_ids[~converged]] += PROBES_PER_SPLITTER
        return split_counts

    def _holds_one_text(self) -> np.ndarray:
        return self.first >> TIE_BITS == self.last >> TIE_BITS

    def _ideal_cuts(self, num_shards: int) -> np.ndarray:
        return self.size.sum() / num_shards * np.arange(1, num_shards)

    def _nearest_edges(
        self, num_shards: int, whole_texts: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range edge nearest to each ideal shard boundary, and its error in bytes."""
        is_candidate = np.ones(len(self.first) + 1, bool)
        if whole_texts:
            is_candidate[1:-1] = (
                self.last[:-1] >> TIE_BITS != self.first[1:] >> TIE_BITS
            )
        edges = np.flatnonzero(is_candidate)
        ideal_offsets = self._ideal_cuts(num_shards)
        byte_offsets = lengths_to_offsets(self.size)[edges]
        nearest = np.searchsorted(
            (byte_offsets[:-1] + byte_offsets[1:]) / 2, ideal_offsets
        )
        return edges[nearest], np.abs(byte_offsets[nearest] - ideal_offsets)

    def _probes_in(
        self, range_id: int, num_splits: int, ignored_bits: int
    ) -> np.ndarray:
        """Return evenly spaced probes in one range, never separating keys differing only in the low ``ignored_bits``."""
        low = int(self.first[range_id]) >> ignored_bits
        high = int(self.last[range_id]) >> ignored_bits
        step = math.ceil((high - low + 1) / num_splits)
        return np.arange(low + step, high + 1, step) << ignored_bits
