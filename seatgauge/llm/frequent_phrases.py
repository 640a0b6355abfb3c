"""Exact counts of all frequent phrases, without keeping a counter for every phrase in memory.

Phrases are hash-partitioned into *buckets*, whose number grows with the corpus. Before the shuffle, counts are
pre-aggregated per chunk of texts and packed into compressed blocks. Each bucket's blocks are then read twice. The first
pass merges them into a Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012). With more counters than the
bucket's mass (the sum of its capped counts) divided by the threshold, the summary cannot miss a frequent phrase. The
second pass counts the candidates exactly. Nothing is broadcast, and skew is limited: a phrase that makes up a third of
the corpus still produces only one entry per chunk.

Partitioning a chunk directly into a million buckets would leave only a phrase or two per block. A large corpus is
therefore shuffled in stages, or *hops*. Each hop determines one digit of the bucket ID and sums the counts of identical
phrases that the shuffle has co-located.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatgauge.llm.frames import get_shuffle_partitions
from seatgauge.llm.text import (
    EncodedWords,
    join_utf8,
    limit_arrow_batch_bytes,
    places,
    split_lines,
    sanitized_text,
)

# Bucket size grows with the corpus until a summary takes a few hundred megabytes. Beyond that, more buckets are added.
USUAL_BUCKETS = 256
MIN_BUCKET_BYTES = 512 << 10
MAX_BUCKET_BYTES = 64 << 20
TASK_BYTES = 16 << 20
# Maximum number of blocks a chunk is split into per hop. One hop handles 64 GB per language, and two handle 64 TB.
MAX_FANOUT = 1024
# Minimum number of entries to unpack at a time when summarising and when repartitioning, respectively.
MIN_MERGE_ENTRIES = 200_000
RELAY_ENTRIES = 1_000_000

# Delimiters that a phrase never spans.
PIECE_BREAKS = ".,;:!?\n\x0b\x0c\r"

_FOLDING = bytes.maketrans(
    f"{string.ascii_uppercase}{PIECE_BREAKS}".encode(),
    (string.ascii_lowercase + "\n" * len(PIECE_BREAKS)).encode(),
)
_MIXER = np.uint64(0x9E3779B97F4A7C15)
_BLOCKS = (
    "lang string, bucket long, lane long, mass long, phrases binary, counts binary"
)


@dataclass(frozen=True)
class PhraseCounts:
    """Parallel arrays of UTF-8 ``phrases`` and their ``counts``."""

    phrases: pa.Array
    counts: np.ndarray

    def where(self, mask: np.ndarray) -> PhraseCounts:
        """Filter the entries by a boolean mask."""
        return PhraseCounts(self.phrases.filter(mask), self.counts[mask])

    def summed(self) -> PhraseCounts:
        """Group by phrase and sum the counts."""
        encoded = self.phrases.dictionary_encode()
        counts = np.zeros(len(encoded.dictionary), np.int64)
        np.add.at(counts, encoded.indices.to_numpy(), self.counts)
        return PhraseCounts(encoded.dictionary, counts)


@dataclass(frozen=True)
class MisraGriesSummary:
    """A Misra-Gries summary. Any phrase, tracked or not, is undercounted by at most ``error``."""

    counters: PhraseCounts
    error: int = 0

    def merge(self, other: MisraGriesSummary, capacity: int) -> MisraGriesSummary:
        """Sum the counters of both summaries, then decrement them equally until at most ``capacity`` remain."""
        left, right = self.counters, other.counters
        merged = PhraseCounts(
            pa.concat_arrays([left.phrases, right.phrases]),
            np.append(left.counts, right.counts),
        ).summed()
        cutoff = (
            int(np.sort(merged.counts)[-capacity - 1])
            if len(merged.counts) > capacity
            else 0
        )
        return MisraGriesSummary(
            PhraseCounts(merged.phrases, merged.counts - cutoff).where(
                merged.counts > cutoff
            ),
            self.error + other.error + cutoff,
        )

    def survivors(self, threshold: int) -> pa.Array:
        """Return the tracked phrases whose true count may reach ``threshold``."""
        return self.counters.where(
            self.counters.counts + self.error >= threshold
        ).phrases


@dataclass(frozen=True)
class ShufflePlan:
    """A plan for shuffling phrases into buckets: the number of ``hops`` and the per-language ``fanouts`` of a hop."""

    hops: int
    fanouts: Mapping[str, int]
    threshold: int

    @classmethod
    def into(cls, buckets: Mapping[str, int], threshold: int) -> ShufflePlan:
        """Plan the fewest hops that give each language at least its bucket count. Unlisted languages get one bucket."""
        hops = 1
        while MAX_FANOUT**hops < max(buckets.values(), default=1):
            hops += 1
        return cls(
            hops,
            {lang: math.ceil(count ** (1 / hops)) for lang, count in buckets.items()},
            threshold,
        )

    def blocks(
        self,
        hop: int,
        lang: str,
        parent: int,
        phrase_counts: PhraseCounts,
        hashes: np.ndarray,
    ) -> pa.RecordBatch:
        """Hash-partition a ``parent`` bucket into blocks. Each count adds at most the threshold to a block's mass.

        An intermediate bucket is salted with ``lane``, which has one value per final bucket under it. The salt depends
        only on the source partition ID, so a retried task routes the same counts the same way regardless of row order.
        """
        fanout = self.fanouts.get(lang, 1)
        compress = zstandard.ZstdCompressor(level=1).compress
        bucket_digits = ((hashes >> np.uint64(32)) % np.uint64(fanout)).astype(np.int64)
        bucket_digits, order = np.divmod(
            np.sort(bucket_digits << 32 | np.arange(len(bucket_digits))), 1 << 32
        )
        phrases = phrase_counts.phrases.take(order)
        counts = phrase_counts.counts[order]
        starts = np.flatnonzero(np.diff(bucket_digits, prepend=-1))
        slices = [
            slice(start, end) for start, end in zip(starts, [*starts[1:], len(order)])
        ]
        return pa.record_batch(
            {
                "lang": pa.repeat(lang, len(slices)),
                "bucket": parent * fanout + bucket_digits[starts],
                "lane": pa.repeat(
                    TaskContext.get().partitionId() % fanout ** (self.hops - hop),
                    len(slices),
                ),
                "mass": np.add.reduceat(np.minimum(counts, self.threshold), starts),
                "phrases": [
                    compress(join_utf8(phrases[block_slice], "\n"))
                    for block_slice in slices
                ],
                "counts": [
                    compress(counts[block_slice].astype("<i8").tobytes())
                    for block_slice in slices
                ],
            }
        )


def frequent_phrases(documents: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """Return, per ``lang``, every ``phrase`` of up to ``max_words`` words with at least ``min_count`` ``occurrences``.

    Texts are lowercased (ASCII only) and split on ``PIECE_BREAKS``; a phrase is a run of consecutive words within one
    segment, joined by spaces. Overlapping occurrences and duplicate rows are counted. The empty phrase is counted once
    per word, giving each language's total word count. A null ``lang`` is treated as 'und', and null and empty texts are
    ignored. Processing a text takes about 40 times its size in memory.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("min_count and max_words must be at least 1")
    limit_arrow_batch_bytes(documents.sparkSession)
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    lang_sizes = texts.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("bytes"))
    large_lang_sizes = dict(
        lang_sizes.where(F.col("bytes") > MIN_BUCKET_BYTES).collect()
    )
    total_bytes = sum(large_lang_sizes.values())
    bucket_bytes = min(
        max(total_bytes / USUAL_BUCKETS, MIN_BUCKET_BYTES), MAX_BUCKET_BYTES
    )
    route = ShufflePlan.into(
        {
            lang: math.ceil(size / bucket_bytes)
            for lang, size in large_lang_sizes.items()
        },
        min_count,
    )
    num_partitions = max(
        math.ceil(total_bytes / max(bucket_bytes, TASK_BYTES)),
        get_shuffle_partitions(documents),
    )

    pack_blocks = partial(_pack_blocks, route=route, max_words=max_words)
    blocks = texts.withColumn("text", sanitized_text()).mapInArrow(pack_blocks, _BLOCKS)
    for hop in range(2, route.hops + 1):
        shuffled = blocks.repartition(
            num_partitions, "lang", "bucket", "lane"
        ).sortWithinPartitions("bucket", "lang")
        blocks = shuffled.mapInArrow(
            partial(_repartition_blocks, route=route, hop=hop), _BLOCKS
        )
    # Replicate and sort after the shuffle so each bucket streams three times: once for its masses, then once per pass.
    bucketed = blocks.drop("lane").repartition(num_partitions, "lang", "bucket")
    replicated = bucketed.withColumn("reading", F.explode(F.lit([0, 1, 2])))
    payload_columns = {
        name: F.when(F.col("reading") > 0, F.col(name))
        for name in ("phrases", "counts")
    }
    sorted_blocks = replicated.withColumns(payload_columns).sortWithinPartitions(
        "bucket", "lang", "reading"
    )
    count_buckets = partial(_count_buckets, threshold=min_count)
    return sorted_blocks.mapInArrow(
        count_buckets, "lang string, phrase string, occurrences long"
    )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], route: ShufflePlan, max_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        by_language = (
            pa.table(batch)
            .group_by("lang", use_threads=False)
            .aggregate([("text", "list")])
        )
        for lang, texts in zip(
            by_language["lang"].to_pylist(), by_language["text_list"]
        ):
            yield route.blocks(1, lang, 0, *_count_chunk(texts.values, max_words))


def _repartition_blocks(
    batches: Iterator[pa.RecordBatch], route: ShufflePlan, hop: int
) -> Iterator[pa.RecordBatch]:
    hash_phrase = partial(xxhash.xxh64_intdigest, seed=hop)
    for (bucket, lang), blocks in _group_by_bucket(batches):
        for phrase_counts in map(
            PhraseCounts.summed, _unpack_blocks(blocks, RELAY_ENTRIES)
        ):
            hashes = np.fromiter(
                map(hash_phrase, phrase_counts.phrases.to_numpy(zero_copy_only=False)),
                np.uint64,
            )
            yield route.blocks(hop, lang, bucket, phrase_counts, hashes)


def _group_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, str], Iterator[Mapping]]]:
    return groupby(
        (block for batch in batches for block in batch.to_pylist()),
        itemgetter("bucket", "lang"),
    )


def _count_chunk(texts: pa.Array, max_words: int) -> tuple[PhraseCounts, np.ndarray]:
    """Count and hash the distinct phrases in ``texts``. Each n-gram is encoded as its prefix plus its last word."""
    normalized = pa.array(
        [join_utf8(texts, "\n").translate(_FOLDING)], pa.large_binary()
    ).view(pa.large_string())
    words = EncodedWords.of(split_lines(normalized)[0])
    vocabulary = words.distinct.view(pa.large_binary())
    word_bytes = vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )

    phrases = [pa.array([b""], vocabulary.type), vocabulary]
    hashes = [np.zeros(1, np.uint64), word_hashes]
    counts = [
        np.array([len(words.codes)]),
        np.bincount(words.codes, minlength=len(vocabulary)),
    ]
    positions = places(words.offsets)
    ngram_ids = words.codes.astype(np.int64)
    space = pa.scalar(b" ", vocabulary.type)
    for length in range(2, max_words + 1):
        ends = np.flatnonzero(positions >= length - 1)
        encoded = pa.array(
            ngram_ids[ends - 1] * len(vocabulary) + words.codes[ends]
        ).dictionary_encode()
        prefix_ids, last_word_ids = np.divmod(
            encoded.dictionary.to_numpy(), len(vocabulary)
        )
        ngram_ids[ends] = encoded.indices.to_numpy()
        phrases.append(
            pc.binary_join_element_wise(
                phrases[-1].take(prefix_ids), vocabulary.take(last_word_ids), space
            )
        )
        hashes.append(hashes[-1][prefix_ids] * _MIXER + word_hashes[last_word_ids])
        counts.append(np.bincount(ngram_ids[ends]))
    return PhraseCounts(
        pa.concat_arrays(phrases), np.concatenate(counts)
    ), np.concatenate(hashes)


def _count_buckets(
    batches: Iterator[pa.RecordBatch], threshold: int
) -> Iterator[pa.RecordBatch]:
    for (_, lang), blocks in _group_by_bucket(batches):
        scans = (scan for _, scan in groupby(blocks, itemgetter("reading")))
        capacity = sum(block["mass"] for block in next(scans)) // threshold + 1
        candidates = _summarise(next(scans), capacity, threshold).survivors(threshold)
        exact_counts = _count_exactly(next(scans), candidates)
        frequent = exact_counts.where(exact_counts.counts >= threshold)
        phrases = frequent.phrases.cast(pa.string())
        yield pa.record_batch(
            dict(
                lang=pa.repeat(lang, len(phrases)),
                phrase=phrases,
                occurrences=frequent.counts,
            )
        )


def _summarise(
    blocks: Iterable[Mapping], capacity: int, threshold: int
) -> MisraGriesSummary:
    summary = MisraGriesSummary(
        PhraseCounts(pa.array([], pa.large_binary()), np.zeros(0, np.int64))
    )
    for batch in _unpack_blocks(blocks, capacity):
        summary = summary.merge(
            MisraGriesSummary(
                PhraseCounts(batch.phrases, np.minimum(batch.counts, threshold))
            ),
            capacity,
        )
    return summary


def _count_exactly(blocks: Iterable[Mapping], candidates: pa.Array) -> PhraseCounts:
    counts = np.zeros(len(candidates) + 1, np.int64)
    for batch in _unpack_blocks(blocks, len(candidates)):
        np.add.at(
            counts,
            pc.index_in(batch.phrases, candidates).fill_null(-1).to_numpy(),
            batch.counts,
        )
    return PhraseCounts(candidates, counts[:-1])


def _unpack_blocks(blocks: Iterable[Mapping], entries: int) -> Iterator[PhraseCounts]:
    """Decompress blocks into batches of at least ``entries`` entries. The last batch may be smaller.

    Batching amortises the cost of rebuilding a hash table of that size.
    """
    decompress = zstandard.ZstdDecompressor().decompress
    block_iter = iter(blocks)
    while True:
        phrases, counts = [], bytearray()
        for block in block_iter:
            phrases.append(decompress(block["phrases"]))
            counts += decompress(block["counts"])
            if len(counts) // 8 >= max(entries, MIN_MERGE_ENTRIES):
                break
        if not phrases:
            return
        lines = split_lines(pa.array([b"\n".join(phrases)], pa.large_binary()))[0]
        yield PhraseCounts(lines, np.frombuffer(counts, "<i8"))
