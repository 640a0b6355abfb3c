"""SimHash near-duplicate removal, using meet-in-the-middle Hamming ball hashing to find neighbours.

Two fingerprints are within a given Hamming distance if and only if some variant is within half that distance of both.
Each distinct fingerprint therefore emits the variants in its Hamming ball, and shuffling by variant co-locates
neighbours. A variant is only emitted by fingerprints in its own ball, so heavily duplicated texts cause no hot keys.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatgauge.llm.bloom import MAX_FILTER_BYTES
from seatgauge.llm.components import find_connected_components
from seatgauge.llm.frames import filter_kept_documents, salted_left_join
from seatgauge.llm.text import (
    join_utf8,
    lengths_to_offsets,
    offsets_to_segment_ids,
    map_text_chunks,
    places,
    split_words,
)
from seatgauge.runtime import materialize

HASH_SEED = 42
# Each fingerprint emits 65 variants for distances 1 and 2, 2,081 for 3 and 4, and at least 43,745 beyond that.
MAX_DISTANCE = 4


def fingerprint(shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of ``text``: a bit is set if more than half of the shingles' XXH64 hashes set it.

    ASCII letters are lowercased, and a shingle is ``shingle_words`` words joined by spaces. Every occurrence of a
    shingle counts. A shorter text forms a single shingle, and a text that is null or has no words gets fingerprint 0.
    Even a very long text is processed in one piece, using about 15 times its size in memory.
    """
    return map_text_chunks(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return ``left``, ``right`` edges between distinct ``fingerprint`` values at most ``max_distance`` bits apart.

    Fingerprints that share a variant are each paired with the one nearest to that variant. This yields the same
    connected components as emitting all pairs.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {MAX_DISTANCE}")
    masks_df = fingerprints.select(
        "fingerprint",
        F.explode(F.lit(_hamming_ball_masks((max_distance + 1) // 2))).alias("flips"),
    )
    variants_df = masks_df.select(
        F.col("fingerprint").bitwiseXOR(F.col("flips")).alias("variant"), "flips"
    )
    distance_window = Window.partitionBy("variant").orderBy(
        F.bit_count("flips"), "flips"
    )
    nearest_df = variants_df.withColumn(
        "nearest",
        F.first("flips").over(
            distance_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    endpoints = [
        F.col("variant").bitwiseXOR(F.col(mask_col))
        for mask_col in ("flips", "nearest")
    ]
    pairs_df = nearest_df.where(F.col("flips") != F.col("nearest")).select(
        F.least(*endpoints).alias("left"), F.greatest(*endpoints).alias("right")
    )
    return pairs_df.distinct().where(
        F.bit_count(F.col("left").bitwiseXOR(F.col("right"))) <= max_distance
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``group_size`` and ``kept`` for each input row.

    A group is a connected component of the fingerprint graph, and ``component_id`` is its smallest document ID, with
    nulls ordered last. Texts without words have fingerprint 0 and are linked like any other. Exactly one row per group
    is marked ``kept``, even if the input has duplicate rows.
    """
    fingerprints_df = materialize(
        documents.select(
            "doc_id",
            fingerprint(shingle_words).alias("fingerprint"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("copies")
        )
    )
    roots_df = find_connected_components(
        fingerprint_links(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")

    components_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    groups_df = components_df.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("copies").alias("group_size")
    )
    members_df = salted_left_join(
        components_df.select("fingerprint", "root"),
        groups_df.where("group_size > 1"),
        "root",
        "fingerprint",
    )
    return salted_left_join(
        fingerprints_df,
        members_df.where("group_size > 1"),
        "fingerprint",
        spread_by="row",
    ).select(
        "doc_id",
        "fingerprint",
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.coalesce("first.row", "row") == F.col("row")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return the row that ``near_duplicate_groups`` keeps from each group, with all its columns.

    Retained texts are not shuffled, except for false positives from the Bloom filter of dropped IDs.
    """
    groups_df = near_duplicate_groups(
        documents, shingle_words, max_distance
    ).withColumnRenamed("fingerprint", "mark")
    return filter_kept_documents(
        documents, materialize(groups_df), fingerprint(shingle_words), max_filter_bytes
    )


def _hamming_ball_masks(radius: int) -> np.ndarray:
    """Return every 64-bit mask with at most ``radius`` bits set."""
    masks = [
        sum(1 << bit for bit in bits)
        for num_bits in range(radius + 1)
        for bits in combinations(range(64), num_bits)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, word_offsets = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingle_offsets = lengths_to_offsets(shingle_counts)
    text_ids = offsets_to_segment_ids(shingle_offsets)
    starts = word_offsets[text_ids] + places(shingle_offsets)
    ends = np.minimum(starts + shingle_words, word_offsets[text_ids + 1])

    buffer = join_utf8(words, " ")
    byte_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
    shingles = map(
        buffer.__getitem__,
        map(slice, byte_offsets[starts].data, (byte_offsets[ends] - 1).data),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(starts)
    )

    # Counting byte values takes eight passes over the hashes, whereas counting individual bits would take 64.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bin_offsets = text_ids * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )
