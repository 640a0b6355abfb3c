"""Unsupervised topic modelling: cluster TF-IDF vectors with spherical k-means and name clusters by their top terms.

Languages share few words, so clustering a multilingual corpus would only separate its languages. Each language
therefore has its own vocabulary and topics, stored as column blocks of one matrix so all are fitted in the same passes.

Each text is read once to compute hashed term counts. Document frequencies and centres are aggregated from the stored
counts of all documents. Sampling is only used to initialize the centres and to map hashes back to words in topic names.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatgauge.llm.frames import uniform
from seatgauge.llm.samples import draw, sampling_threshold
from seatgauge.llm.text import (
    EncodedWords,
    chunks,
    join_utf8,
    extract_normalized_words,
    lengths_to_offsets,
    offsets_to_segment_ids,
    release_memory,
)
from seatgauge.runtime import materialize_lookup_table

# A word's hash and its saturating count are packed into 32 bits.
WORD_BITS, COUNT_BITS = 18, 14
# Must match the seed of Spark's xxhash64, which is used to look up the words for topic names.
HASH_SEED = 42
# Vectors are quantized to multiples of this value so that sums are independent of order.
RESOLUTION = 2.0**-20
RESTARTS, SEED_STEPS = 4, 10
TERMS_PER_TOPIC_NAME = 3
VOCABULARY_BUCKETS = 128
# Packed counts expand to about 25 times their size when converted to vectors.
CHUNK_BYTES = 512 << 10

_MATRIX_ENTRY_SCHEMA = "topic long, dimension long, value double"


@dataclass(frozen=True)
class TermSpace:
    """Sorted ``terms``, one per dimension, and their ``idf`` weights. A term combines a language and a word hash."""

    terms: np.ndarray
    idf: np.ndarray

    @property
    def blocks(self) -> dict[int, slice]:
        """The slice of dimensions for each language hash."""
        languages, sizes = np.unique(
            self.terms >> WORD_BITS << WORD_BITS, return_counts=True
        )
        return dict(
            zip(
                languages.tolist(),
                map(slice, lengths_to_offsets(sizes), lengths_to_offsets(sizes)[1:]),
            )
        )

    def vectors(
        self, languages: pa.Array, term_counts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Convert ``count_terms`` output to L2-normalized TF-IDF vectors in sparse (row, dimension, value) format."""
        row, word_hash, count = _unpack_term_counts(term_counts)
        dimension = (
            pc.index_in(languages.to_numpy()[row] | word_hash, pa.array(self.terms))
            .fill_null(-1)
            .to_numpy()
        )
        in_vocab = np.flatnonzero(dimension >= 0)
        row = row[in_vocab]
        value = (1 + np.log(count[in_vocab])) * self.idf[dimension[in_vocab]]
        return (
            row,
            dimension[in_vocab],
            value / np.sqrt(np.bincount(row, value**2))[row],
        )

    def centres(self, entries_df: DataFrame, num_topics: int) -> np.ndarray:
        """Sum sparse entries into a matrix of centres, L2-normalizing each row within each language block."""
        sums = entries_df.groupBy("topic", "dimension").sum("value").toArrow()
        centres = np.zeros((num_topics, len(self.terms)), np.float32)
        centres[sums["topic"].to_numpy(), sums["dimension"].to_numpy()] = sums[
            2
        ].to_numpy()
        for block in self.blocks.values():
            centres[:, block] = _normalize_rows(centres[:, block])
        return centres


@dataclass(frozen=True)
class TopicModel:
    """Fitted topic ``centres`` in a term ``space``, with ``names`` keyed by language hash and topic ID."""

    space: TermSpace
    centres: np.ndarray
    names: dict[tuple[int, int], str]

    def topic(self) -> Column:
        """Return the nearest topic's name, e.g. 'en/2 orbit comet moon', or null if the text has no known term.

        Ties are broken by the lowest topic ID.
        """

        def predict_topic_names(languages: pa.Array, term_counts: pa.Array) -> pa.Array:
            topic_ids = np.empty(len(term_counts), int)
            for indices in chunks(term_counts, CHUNK_BYTES):
                vectors = self.space.vectors(
                    languages.take(indices), term_counts.take(indices)
                )
                topic_ids[indices] = _find_nearest_centres(
                    self.centres, *vectors, len(indices)
                )
            return pa.array(
                map(self.names.get, zip(languages.to_pylist(), topic_ids.tolist())),
                pa.string(),
            )

        name = F.arrow_udf(predict_topic_names, "string")(_language_hash(), "terms")
        return F.concat(F.coalesce("lang", F.lit("")), F.lit("/"), name)


def count_terms(words: EncodedWords) -> pa.Array:
    """Return each text's distinct word hashes and their counts as packed bytes, ignoring words without a letter."""
    words = words.lettered()
    word_bytes = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, word_bytes, repeat(HASH_SEED)),
        np.uint64,
        len(word_bytes),
    )
    term_ids = (hashes % (1 << WORD_BITS)).astype(np.int64)[words.codes]
    doc_term_keys, counts = np.unique(
        offsets_to_segment_ids(words.offsets) << WORD_BITS | term_ids,
        return_counts=True,
    )
    packed = (
        doc_term_keys << COUNT_BITS | np.minimum(counts, (1 << COUNT_BITS) - 1)
    ).astype("<u4")
    offsets = np.searchsorted(doc_term_keys >> WORD_BITS, np.arange(len(words.offsets)))
    return pa.array(
        [packed[start:end].tobytes() for start, end in zip(offsets, offsets[1:])],
        pa.binary(),
    )


def fit_topic_model(
    term_counts_df: DataFrame,
    documents: DataFrame,
    num_topics: int,
    vocab_size: int = 4096,
    sample_size: int = 500,
    num_passes: int = 2,
) -> TopicModel:
    """Fit up to ``num_topics`` topics per ``lang`` from the documents' ``count_terms`` output, stored as ``terms``.

    Each language's vocabulary holds about ``vocab_size`` of the most frequent terms that occur in at least two, but not
    all, of its texts. Centres are initialized by clustering about ``sample_size`` distinct texts, then refined in
    ``num_passes`` passes over all texts. Null is treated as its own language, and a language with an empty vocabulary
    has no topics. With the defaults, the model takes 200 kB per language.
    """
    term_counts_df = term_counts_df.select(
        _language_hash(), "terms", uniform("terms").alias("lot")
    )
    count_exprs = F.count("*").alias("texts"), F.approx_count_distinct("lot").alias(
        "different"
    )
    doc_counts_df = materialize_lookup_table(
        term_counts_df.groupBy("language").agg(*count_exprs)
    )
    threshold = sampling_threshold(sample_size, 1)
    space = _build_term_space(term_counts_df.drop("lot"), doc_counts_df, vocab_size)

    sample_df = term_counts_df.join(doc_counts_df, "language").where(
        F.col("lot") * F.col("different") < threshold
    )
    centres = space.centres(
        _init_centres(
            sample_df.select(*term_counts_df.columns).distinct(), space, num_topics
        ),
        num_topics,
    )
    for _ in range(num_passes):
        centres = space.centres(
            _compute_cluster_sums(term_counts_df.drop("lot"), space, centres),
            num_topics,
        )

    texts_df = documents.select(
        _language_hash(), draw("text").alias("lot"), "text"
    ).join(doc_counts_df, "language")
    return TopicModel(
        space,
        centres,
        _build_topic_names(
            texts_df.where(F.col("lot") * F.col("texts") < threshold), space, centres
        ),
    )


def _language_hash() -> Column:
    return F.shiftleft(F.xxhash64("lang"), WORD_BITS).alias("language")


def _unpack_term_counts(
    term_counts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    packed = np.frombuffer(join_utf8(term_counts), "<u4")
    lengths = pc.binary_length(term_counts).to_numpy() // 4
    return (
        offsets_to_segment_ids(lengths_to_offsets(lengths)),
        packed >> COUNT_BITS,
        packed & (1 << COUNT_BITS) - 1,
    )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from map(batch.take, chunks(batch["terms"], CHUNK_BYTES))
    release_memory()


def _build_term_space(
    term_counts_df: DataFrame, doc_counts_df: DataFrame, vocab_size: int
) -> TermSpace:
    """Build the vocabulary from the top terms of each hash bucket, so that no task has to rank a whole language."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequencies = defaultdict(lambda: np.zeros(1 << WORD_BITS, np.int32))
        for batch in _iter_chunks(batches):
            for language in batch["language"].unique():
                word_hashes = _unpack_term_counts(
                    batch["terms"].filter(pc.equal(batch["language"], language))
                )[1]
                np.add.at(frequencies[language.as_py()], word_hashes, np.int32(1))
        for language, counts in frequencies.items():
            yield pa.record_batch(
                {"term": language | np.flatnonzero(counts), "count": counts[counts > 0]}
            )

    language = F.shiftleft(F.shiftright("term", WORD_BITS), WORD_BITS)
    frequencies_df = (
        term_counts_df.mapInArrow(count_doc_frequencies, "term long, count int")
        .groupBy("term")
        .agg(F.sum("count").alias("count"))
    )
    candidates_df = (
        frequencies_df.withColumn("language", language)
        .join(doc_counts_df, "language")
        .where("count BETWEEN 2 AND texts - 1")
    )
    bucket = F.pmod("term", F.lit(VOCABULARY_BUCKETS))
    rank = F.row_number().over(
        Window.partitionBy("language", bucket).orderBy(F.desc("count"), "term")
    )
    top_terms_df = candidates_df.withColumn("rank", rank).where(
        F.col("rank") <= math.ceil(vocab_size / VOCABULARY_BUCKETS)
    )
    vocabulary = (
        top_terms_df.selectExpr("term", "ln(texts / count) AS idf")
        .toArrow()
        .sort_by("term")
    )
    return TermSpace(vocabulary["term"].to_numpy(), vocabulary["idf"].to_numpy())


def _find_nearest_centres(
    centres: np.ndarray,
    row: np.ndarray,
    dimension: np.ndarray,
    value: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    """Return the index of each row's nearest centre, or ``len(centres)`` if it shares no term with any centre."""
    similarities = [
        np.bincount(row, centre[dimension] * value, num_rows) for centre in centres
    ]
    return np.argmax([*similarities, np.full(num_rows, np.finfo(float).tiny)], axis=0)


def _to_sparse_batch(matrix: np.ndarray, dimension_offset: int = 0) -> pa.RecordBatch:
    topic, dimension = np.nonzero(matrix)
    value = matrix[topic, dimension].astype(float)
    return pa.record_batch(
        {"topic": topic, "dimension": dimension_offset + dimension, "value": value}
    )


def _compute_cluster_sums(
    term_counts_df: DataFrame, space: TermSpace, centres: np.ndarray
) -> DataFrame:
    """Assign each vector to its nearest centre and return per-partition sums for each cluster."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centres.size)
        for batch in _iter_chunks(batches):
            row, dimension, value = space.vectors(batch["language"], batch["terms"])
            flat_index = (
                _find_nearest_centres(centres, row, dimension, value, len(batch))[row]
                * len(space.terms)
                + dimension
            )
            sums += np.bincount(flat_index, np.rint(value / RESOLUTION), centres.size)[
                : centres.size
            ]
        yield _to_sparse_batch(sums.reshape(centres.shape))

    return term_counts_df.mapInArrow(sum_partition, _MATRIX_ENTRY_SCHEMA)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _init_centres(sample_df: DataFrame, space: TermSpace, num_topics: int) -> DataFrame:
    def cluster_language(table: pa.Table) -> pa.Table:
        (batch,) = table.sort_by("lot").combine_chunks().to_batches()
        block = space.blocks.get(batch["language"][0].as_py(), slice(0, 0))
        row, dimension, value = space.vectors(batch["language"], batch["terms"])
        vectors = np.zeros((len(batch), block.stop - block.start), np.float32)
        vectors[row, dimension - block.start] = value
        return pa.table(
            _to_sparse_batch(
                _fit_k_means(vectors[np.unique(row)], num_topics), block.start
            )
        )

    return sample_df.groupBy("language").applyInArrow(
        cluster_language, _MATRIX_ENTRY_SCHEMA
    )


def _fit_k_means(vectors: np.ndarray, num_topics: int) -> np.ndarray:
    """Return the centres from the best of ``RESTARTS`` runs, each with k-means++-style initialization."""

    def fit_once(seed: int) -> np.ndarray:
        rng = np.random.default_rng(seed)
        distances = np.ones(len(vectors))
        centre_indices = []
        while len(centre_indices) < num_topics and distances.max() > 1e-4:
            centre_indices.append(
                rng.choice(len(vectors), p=distances / distances.sum())
            )
            distances = np.minimum(
                distances, (1 - vectors @ vectors[centre_indices[-1]]) ** 2
            )
        centres = vectors[centre_indices]
        for _ in range(SEED_STEPS):
            assignments = np.eye(len(centres), dtype=np.float32)[
                (vectors @ centres.T).argmax(axis=1)
            ]
            centres = _normalize_rows(assignments.T @ vectors)
        return centres

    if not len(vectors):
        return vectors
    return max(
        map(fit_once, range(RESTARTS)),
        key=lambda centres: (vectors @ centres.T).max(axis=1).sum(),
    )


def _build_topic_names(
    sample_df: DataFrame, space: TermSpace, centres: np.ndarray
) -> dict[tuple[int, int], str]:
    """Name each topic by its ID and the words whose weights most exceed those of its language's mean centre."""
    top_terms = {
        (language, topic_id): space.terms[block][
            np.argsort(-scores, kind="stable")[:TERMS_PER_TOPIC_NAME]
        ].tolist()
        for language, block in space.blocks.items()
        for topic_id, scores in enumerate(
            centres[:, block] - centres[:, block].mean(axis=0)
        )
    }
    words_df = sample_df.withColumn("words", extract_normalized_words()).select(
        "language", F.explode("words").alias("word")
    )
    hashed_df = words_df.withColumn(
        "term", F.col("language") + F.pmod(F.xxhash64("word"), F.lit(1 << WORD_BITS))
    )
    matched_df = hashed_df.where(
        F.col("term").isin([term for terms in top_terms.values() for term in terms])
    )
    term_to_word = dict(
        matched_df.groupBy("term").agg(F.mode("word", deterministic=True)).collect()
    )
    return {
        key: " ".join([str(key[1]), *filter(None, map(term_to_word.get, terms))])
        for key, terms in top_terms.items()
    }
