"""Pack tokenised documents into sequences using the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so bins are planned from the length histogram, whose size is bounded by
the sequence capacity. Spark then numbers the pieces within each length and joins them to the plan.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seatgauge.llm.frames import get_shuffle_partitions, stored, unique_column_name
from seatgauge.llm.text import map_text_chunks
from seatgauge.llm.token_ids import ID_BYTES, TokenEncoder
from seatgauge.runtime import collect_summary, create_local_df

SALT_BUCKETS_PER_PARTITION = 4
# A salt bucket is skewed if it exceeds twice its target size by more than this many rows, which chance cannot explain.
SALT_BUCKET_SLACK_ROWS = 100

_RUNS_SCHEMA = "length long, first long, pieces long, per_sequence long, sequence_id long, offset long"


def split_into_pieces(
    documents: DataFrame, tokenizer: Tokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Return one row per piece: ``doc_id``, zero-based ``piece``, ``start`` in the document, ``length`` and ``ids``.

    Each document is encoded as its token ids followed by ``end_id``, so null or empty text gives one piece of length 1.
    Only documents longer than ``capacity`` are split, into full pieces and a remainder. ``ids`` holds unsigned 32-bit
    little-endian integers. Duplicate rows produce duplicate pieces.
    """
    encoder = TokenEncoder(documents.sparkSession, tokenizer)
    end_token = end_id.to_bytes(ID_BYTES, "little")
    bytes_per_piece = capacity * ID_BYTES

    def encode_and_split(texts: pa.Array) -> pa.Array:
        encoded_docs = (ids + end_token for ids in encoder.encode(texts))
        doc_pieces = [
            [
                ids[start : start + bytes_per_piece]
                for start in range(0, len(ids), bytes_per_piece)
            ]
            for ids in encoded_docs
        ]
        return pa.array(doc_pieces, pa.list_(pa.binary()))

    pieces = documents.select(
        "doc_id", map_text_chunks(encode_and_split, "array<binary>").alias("pieces")
    )
    return pieces.select("doc_id", F.posexplode("pieces").alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length("ids") / ID_BYTES).cast("long").alias("length"),
        "ids",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in that sequence. Sequences have no gaps.

    Duplicates and null ids are assigned too. Raises ``ValueError`` if a ``length`` is null or not in 1..``capacity``.
    Planning reads only ``doc_id``, ``piece`` and ``length``. Other columns, such as ``ids``, are shuffled once.
    """
    pieces = stored(pieces, "pieces")
    length_counts = dict(collect_summary(pieces.groupBy("length").count(), capacity))
    if not all(
        length is not None and 1 <= length <= capacity for length in length_counts
    ):
        raise ValueError(f"pieces must hold 1 to {capacity} tokens")

    row_number_col = unique_column_name(pieces, "_place")
    run_col = unique_column_name(pieces, "_run")
    runs = create_local_df(
        pieces.sparkSession, _plan_runs(length_counts, capacity), _RUNS_SCHEMA
    ).select(F.struct("*").alias(run_col))
    run, length = F.col(run_col), F.col("length")
    index_in_run = F.col(row_number_col) - run.first
    is_in_run = (length == run.length) & index_in_run.between(0, run.pieces - 1)
    with_runs = _add_row_numbers_by_length(pieces, length_counts, row_number_col).join(
        F.broadcast(runs), is_in_run, "left"
    )
    sequence_id = run.sequence_id + F.call_function(
        "div", index_in_run, run.per_sequence
    )
    offset = run.offset + index_in_run % run.per_sequence * length
    return with_runs.withColumns({"sequence_id": sequence_id, "offset": offset}).drop(
        row_number_col, run_col
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def plan_bins(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield each packing pattern (the piece lengths in one bin) and its number of bins, given a length histogram.

    A bin takes the longest remaining piece plus the combination that best fills the remaining capacity. That pattern
    stays optimal until its pieces run out, so it is computed once for all those bins.
    """
    remaining = Counter(length_counts)
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = [longest, *_solve_subset_sum(lengths, remaining, capacity - longest)]
        remaining[longest] += 1
        pattern_counts = Counter(pattern)
        num_bins = min(
            remaining[length] // count for length, count in pattern_counts.items()
        )
        for length, count in pattern_counts.items():
            remaining[length] -= num_bins * count
            if not remaining[length]:
                lengths.remove(length)
        yield pattern, num_bins


def _solve_subset_sum(
    lengths: list[int], length_counts: Mapping[int, int], capacity: int
) -> list[int]:
    """Return the piece lengths that best fill ``capacity``, using a bitset where bit n means that sum n is reachable.

    Longer pieces are tried first and the search stops at an exact fit, which saves shorter pieces for later bins.
    """
    reachable_sums = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for index in reversed(range(bisect_right(lengths, capacity))):
        length = lengths[index]
        for _ in range(min(length_counts[length], capacity // length)):
            history.append((length, reachable_sums))
            reachable_sums |= reachable_sums << length & capacity_mask
        if reachable_sums >> capacity:
            break
    total = reachable_sums.bit_length() - 1
    selected = []
    for length, previous_sums in reversed(history):
        if not previous_sums >> total & 1:
            selected.append(length)
            total -= length
    return selected[::-1]


def _plan_runs(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the packing plan as ``_RUNS_SCHEMA`` rows. The row count depends on the capacity, not the corpus size.

    A run assigns ``pieces`` pieces of one length, starting at row number ``first``, to consecutive sequences.
    """
    assigned_counts, next_sequence_id = Counter(), 0
    for pattern, num_bins in plan_bins(length_counts, capacity):
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            yield length, assigned_counts[
                length
            ], num_bins * per_sequence, per_sequence, next_sequence_id, offset
            assigned_counts[length] += num_bins * per_sequence
            offset += length * per_sequence
        next_sequence_id += num_bins


def _add_row_numbers_by_length(
    pieces: DataFrame, length_counts: Mapping[int, int], output_col: str
) -> DataFrame:
    """Add zero-based row numbers within each length. Frequent lengths are salted into separately numbered buckets.

    There is one bucket per length, plus at most ``SALT_BUCKETS_PER_PARTITION`` per shuffle partition. The salt is a
    hash of the piece's id, or of its file name and row index if duplicate or null ids would skew a bucket.
    """
    bucket_col = unique_column_name(pieces, "_lane")
    offset_col = unique_column_name(pieces, "_first")
    target_bucket_rows = (
        sum(length_counts.values())
        // (SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(pieces))
        + 1
    )
    buckets_per_length = [
        1 + length_counts.get(length, 0) // target_bucket_rows
        for length in range(max(length_counts, default=0) + 1)
    ]
    num_buckets = F.get(
        F.from_json(F.lit(json.dumps(buckets_per_length)), "array<long>"),
        F.col("length").cast("int"),
    )
    file_metadata = pieces.metadataColumn("_metadata")
    for salt in (
        F.xxhash64("doc_id", "piece"),
        F.xxhash64(file_metadata.file_name, file_metadata.row_index),
    ):
        salted = pieces.withColumn(bucket_col, F.pmod(salt, num_buckets))
        bucket_counts = sorted(
            collect_summary(
                salted.groupBy("length", bucket_col).count(), sum(buckets_per_length)
            )
        )
        if all(
            row_count <= 2 * target_bucket_rows + SALT_BUCKET_SLACK_ROWS
            for _, _, row_count in bucket_counts
        ):
            break

    bucket_offsets = create_local_df(
        pieces.sparkSession,
        _salt_bucket_offsets(bucket_counts),
        "length long, lane long, first long",
    )
    join_condition = (F.col("length") == F.col(offset_col).length) & (
        F.col(bucket_col) == F.col(offset_col).lane
    )
    bucket_row_number = F.row_number().over(
        Window.partitionBy("length", bucket_col).orderBy("doc_id", "piece")
    )
    with_offsets = salted.join(
        F.broadcast(bucket_offsets.select(F.struct("*").alias(offset_col))),
        join_condition,
        "left",
    )
    return with_offsets.withColumn(
        output_col, F.col(offset_col).first + bucket_row_number - 1
    ).drop(bucket_col, offset_col)


def _salt_bucket_offsets(
    bucket_counts: Iterable[tuple[int, int, int]],
) -> Iterator[tuple[int, int, int]]:
    """Yield each salt bucket's starting offset: the total row count of preceding buckets with the same length."""
    offsets = Counter()
    for length, bucket, row_count in bucket_counts:
        yield length, bucket, offsets[length]
        offsets[length] += row_count
