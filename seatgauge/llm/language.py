"""Word-level language identification for text that may switch languages.

A conditional random field scores each word by its affixes, its character n-grams and a lexicon of common words.
The forward-backward algorithm combines these scores with the learned transitions into per-word language probabilities.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatgauge.llm.crf import ChainModel, SparseFeatures, fit_chain_model
from seatgauge.llm.frames import (
    get_shuffle_partitions,
    unique_column_name,
    expand_struct,
)
from seatgauge.llm.samples import draw, sampling_threshold
from seatgauge.llm.text import (
    CHUNK_BYTES,
    EncodedWords,
    decode_code_points,
    join_utf8,
    extract_normalized_words,
    lengths_to_offsets,
    offsets_to_segment_ids,
    map_text_chunks,
    record,
    segments,
)
from seatgauge.runtime import broadcast_if_small, materialize

UNDETERMINED = "und"
HASH_BITS = 18
NGRAM_SIZES = (1, 2, 3)
AFFIX_SIZES = (3, 4)
LEXICON_WORDS_PER_LANGUAGE = 1000
# Mean length of the monolingual runs that are concatenated into training sequences.
RUN_WORDS = 10
CHAIN_WORDS = 64
# Sampled texts are split into passages, which are hash-partitioned into shards small enough to train in one task.
PASSAGE_BYTES = 400
SHARD_BYTES = 400_000
# Texts longer than this are labelled individually, one segment at a time.
LONG_TEXT_BYTES = 32_000

_BASE = 0x100000001B3
_MIXER = np.uint64(0x9E3779B97F4A7C15)
_IDENTIFIED = "lang_pred string, score double, spans array<struct<lang string, first_word long, words long>>"
# One weight per language for each feature. Negative feature IDs hold the rows of the transition matrix.
_WEIGHTS = "feature long, weights array<float>"


@dataclass(frozen=True)
class LanguageModel:
    """The learned ``languages``, a ``lexicon`` of their most frequent words, and weights for observed ``features``."""

    languages: tuple[str, ...]
    lexicon: tuple[str, ...]
    features: np.ndarray
    chain: ChainModel

    def describe(self, texts: pa.Array) -> pa.Array:
        """Compute the fields that ``identify_languages`` adds for a chunk of texts."""
        texts = texts if self.languages else pa.array([""] * len(texts), texts.type)
        is_long = pc.binary_length(texts).to_numpy() > LONG_TEXT_BYTES
        words = EncodedWords.of(texts.filter(~is_long)).lettered()
        probs = self.chain.marginals(
            self._known_features(words), words.codes, words.offsets
        )
        short_results = self._verdicts(
            probs.argmax(axis=1), words.offsets, _expected_letters(words, probs)
        )
        long_results = [
            self._describe_long(texts[index].as_buffer().to_pybytes())
            for index in np.flatnonzero(is_long)
        ]
        return pa.concat_arrays([short_results, *long_results]).take(
            np.argsort(np.argsort(is_long, kind="stable"))
        )

    def _describe_long(self, text: bytes) -> pa.Array:
        """Run exact forward-backward in bounded memory. The backward pass stores only one message per segment."""

        def tokenize(segment: bytes) -> EncodedWords:
            return EncodedWords.of(pa.array([segment], pa.string())).lettered()

        text_segments = segments(text, _chunk_bytes(self) // 2)
        forward_msg = np.ones(len(self.languages), np.float32)
        backward_msgs = [forward_msg]
        for words in map(tokenize, reversed(text_segments[1:])):
            backward_msgs.append(
                self.chain.message_before(
                    self._known_features(words), words.codes, backward_msgs[-1]
                )
            )
        labels, letter_counts = [], 0
        for words in map(tokenize, text_segments):
            features = self._known_features(words)
            probs, forward_msg = self.chain.segment_marginals(
                features, words.codes, forward_msg, backward_msgs.pop()
            )
            labels.append(probs.argmax(axis=1).astype(np.int32))
            letter_counts += _expected_letters(words, probs)
        return self._verdicts(
            np.concatenate(labels), np.array([0, sum(map(len, labels))]), letter_counts
        )

    def _known_features(self, words: EncodedWords) -> SparseFeatures:
        features = word_features(words.distinct, self.lexicon)
        column_lookup = np.full((1 << HASH_BITS) + len(self.lexicon), -1)
        column_lookup[self.features] = np.arange(len(self.features))
        columns = column_lookup[features.feature]
        return SparseFeatures(
            features.word[columns >= 0], columns[columns >= 0], features.words
        )

    def _verdicts(
        self, best: np.ndarray, offsets: np.ndarray, letter_counts: np.ndarray
    ) -> pa.Array:
        """Build predictions from each word's most likely language and each text's expected letters per language."""
        names = pa.array([*self.languages, UNDETERMINED])
        has_words = np.diff(offsets) > 0
        starts = np.union1d(offsets[:-1][has_words], np.flatnonzero(np.diff(best)) + 1)
        first_word = starts - offsets[np.searchsorted(offsets, starts, "right") - 1]
        spans = record(
            lang=names.take(best[starts]),
            first_word=first_word,
            words=np.diff(starts, append=len(best)),
        )
        return record(
            lang_pred=names.take(
                np.where(has_words, letter_counts.argmax(axis=1), len(self.languages))
            ),
            score=letter_counts.max(axis=1)
            / np.where(has_words, letter_counts.sum(axis=1), 1),
            spans=pa.ListArray.from_arrays(np.searchsorted(starts, offsets), spans),
        )


def fit_language_model(
    documents: DataFrame, max_documents: int = 2000, epochs: int = 20
) -> LanguageModel:
    """Train a language identifier on a bounded sample of full texts, using the ``lang`` column as the label.

    ``max_documents`` is split evenly across languages, with at least one document each. Labels are document-level only,
    so texts are spliced into sequences that switch languages. Each task trains on a shard of bounded size, and a
    feature's weights are averaged over the shards that contain it (Mann et al., NIPS 2009). The model takes up to a
    megabyte per language.

    Rows with a null ``lang`` or no letters are ignored. If no rows remain, the model has no languages. Duplicate rows
    are used once, and rows without an ID are sampled by their text.
    """
    passages = materialize(
        _extract_passages(_sample_by_language(documents, max_documents))
    )
    lang_sizes = dict(
        passages.groupBy("lang").agg(F.sum(F.octet_length("text"))).collect()
    )
    if not lang_sizes:
        return LanguageModel(
            (), (), np.zeros(0, int), ChainModel(np.zeros((1, 0)), np.zeros((1, 1)))
        )
    languages = tuple(sorted(lang_sizes))
    lexicon = _most_frequent_words(passages)
    num_shards = math.ceil(
        sum(lang_sizes.values()) * max(len(languages) / 128, 1) / SHARD_BYTES
    )

    def fit_shard(shard: pa.Table) -> pa.Table:
        return _fit_shard(shard, languages, lexicon, epochs)

    sharded = passages.withColumn(
        "shard", F.pmod("lot", F.lit(num_shards))
    ).repartitionByRange(num_shards, "shard")
    shard_weights = sharded.groupBy("shard").applyInArrow(fit_shard, _WEIGHTS)
    mean_weights = shard_weights.groupBy(
        F.col("feature") % (16 * num_shards)
    ).applyInArrow(_average_weights, _WEIGHTS)
    features, weights = _as_matrix(mean_weights.toArrow().sort_by("feature"))
    chain = ChainModel(weights[features >= 0].T.copy(), weights[features < 0])
    return LanguageModel(languages, lexicon, features[features >= 0], chain)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` (the language with the most expected letters), ``score`` (its share of them) and ``spans``.

    Spans are runs of consecutive words in one language. Only words containing a letter are counted and indexed. Texts
    with no such words, including null and empty texts, get 'und', score 0 and no spans, as do all texts if the model
    has no languages. Ties go to the language that sorts first. Each row is classified independently and in full, with
    no shuffle. A very long text takes about five times its size in memory, and a word of hundreds of kilobytes may be
    counted as several words.
    """
    return expand_struct(
        documents, map_text_chunks(model.describe, _IDENTIFIED, _chunk_bytes(model))
    )


def keep_identified(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep documents whose predicted language scores at least ``min_score``, and fill a null ``lang`` with it.

    The default threshold keeps a text that is evenly split between two languages. When filling nulls, ties go to the
    language that sorts first. Texts with no letters are dropped. If the model has no languages, all others are kept.
    """
    if not model.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    prediction_col = unique_column_name(documents, "_found")
    identified = documents.withColumn(
        prediction_col,
        map_text_chunks(model.describe, _IDENTIFIED, _chunk_bytes(model)),
    )
    accepted = identified.where(
        (F.size(f"{prediction_col}.spans") > 0)
        & (F.col(prediction_col).score >= min_score)
    )
    return accepted.withColumn(
        "lang", F.coalesce("lang", F.col(prediction_col).lang_pred)
    ).drop(prediction_col)


def word_features(words: pa.Array, lexicon: tuple[str, ...]) -> SparseFeatures:
    """Extract hashed n-gram, prefix and suffix features for each word, plus an identity feature for lexicon words.

    The words are joined with spaces so that n-grams capture word boundaries. A polynomial rolling hash gives the hash
    of any substring from two prefix sums.
    """
    code_points = decode_code_points(b" " + join_utf8(words, " ") + b" ").astype(
        np.uint64
    )
    offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
    powers, inverses = (
        np.cumprod(np.full(len(code_points), base, np.uint64))
        for base in (_BASE, pow(_BASE, -1, 1 << 64))
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(code_points * powers))

    def hash_substrings(kind: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (prefix_sums[end] - prefix_sums[start]) * inverses[start] + np.uint64(
            kind << 32
        )
        return (value * _MIXER >> np.uint64(64 - HASH_BITS)).astype(np.int32)

    char_to_word = offsets_to_segment_ids(offsets)
    word_ids = np.arange(len(words))
    features = []
    remaining_chars = offsets[char_to_word + 1] + 1 - np.arange(len(char_to_word))
    for size in NGRAM_SIZES:
        start = np.flatnonzero(remaining_chars >= size)
        features.append((char_to_word[start], hash_substrings(0, start, start + size)))
    for size in AFFIX_SIZES:
        features.append(
            (
                word_ids,
                hash_substrings(
                    size, offsets[:-1], np.minimum(offsets[:-1] + size + 1, offsets[1:])
                ),
            )
        )
        features.append(
            (
                word_ids,
                hash_substrings(
                    size,
                    np.maximum(offsets[1:] - size, offsets[:-1] + 1),
                    offsets[1:] + 1,
                ),
            )
        )
    lexicon_ids = (
        pc.index_in(words, pa.array(lexicon, words.type)).fill_null(-1).to_numpy()
    )
    features.append(
        (word_ids[lexicon_ids >= 0], (1 << HASH_BITS) + lexicon_ids[lexicon_ids >= 0])
    )
    return SparseFeatures(*map(np.concatenate, zip(*features)), len(words))


def _chunk_bytes(model: LanguageModel) -> int:
    """Return the chunk size, which shrinks as languages are added because each word needs a score per language."""
    return CHUNK_BYTES * 2 // max(len(model.languages), 4)


def _expected_letters(words: EncodedWords, probs: np.ndarray) -> np.ndarray:
    """Return the probability-weighted sum of word lengths for each text and language."""
    text_ids = offsets_to_segment_ids(words.offsets)
    lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    return np.stack(
        [
            np.bincount(text_ids, column * lengths, len(words.counts))
            for column in probs.T
        ],
        1,
    ).astype(float)


def _sample_by_language(documents: DataFrame, max_documents: int) -> DataFrame:
    labelled = documents.select("doc_id", "lang", "text").where(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    )
    lang_counts = materialize(labelled.groupBy("lang").count())
    quota = max(max_documents // max(lang_counts.count(), 1), 1)
    with_counts = labelled.withColumn("draw", draw("text")).join(
        broadcast_if_small(lang_counts), "lang"
    )
    sampled = with_counts.where(
        F.col("draw") * F.col("count") < sampling_threshold(quota, 1)
    ).select("lang", "draw", "text")
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    return (
        sampled.distinct()
        .withColumn("place", row_number)
        .where(F.col("place") <= quota)
    )


def _extract_passages(sample: DataFrame) -> DataFrame:
    """Return each passage that contains a letter as ``text``, with a pseudorandom sharding key in ``lot``."""

    def split_passages(texts: pa.Array) -> pa.Array:
        text_segments = map(
            partial(segments, size=PASSAGE_BYTES),
            texts.cast(pa.large_binary()).to_pylist(),
        )
        return pa.array(text_segments, pa.list_(pa.string()))

    repartitioned = sample.repartition(get_shuffle_partitions(sample), "draw")
    exploded = repartitioned.withColumn(
        "parts", map_text_chunks(split_passages, "array<string>")
    ).select("lang", "draw", F.posexplode("parts"))
    passages = exploded.select(
        "lang",
        F.xxhash64("draw", "pos", "col").alias("lot"),
        F.col("col").alias("text"),
    )
    return passages.where(F.col("text").rlike(r"\p{L}"))


def _most_frequent_words(passages: DataFrame) -> tuple[str, ...]:
    words = passages.withColumn("words", extract_normalized_words()).select(
        "lang", F.explode("words")
    )
    repeated_words = (
        words.groupBy("lang", F.col("col").alias("word")).count().where("count > 1")
    )
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words = repeated_words.withColumn("place", row_number).where(
        F.col("place") <= LEXICON_WORDS_PER_LANGUAGE
    )
    return tuple(sorted(set(top_words.select("word").toArrow()["word"].to_pylist())))


def _fit_shard(
    passages: pa.Table,
    languages: tuple[str, ...],
    lexicon: tuple[str, ...],
    epochs: int,
) -> pa.Table:
    passages = passages.sort_by([("lot", "ascending"), ("lang", "ascending")])
    words = EncodedWords.of(passages["text"].combine_chunks()).lettered()
    labels = pc.index_in(passages["lang"], pa.array(languages)).to_numpy()[
        offsets_to_segment_ids(words.offsets)
    ]
    rng = np.random.default_rng(0)
    run_ids = np.cumsum(rng.random(len(labels)) < 1 / RUN_WORDS)
    order = np.argsort(
        rng.permutation(run_ids.max(initial=0) + 1)[run_ids], kind="stable"
    )
    chain_offsets = np.append(np.arange(0, len(labels), CHAIN_WORDS), len(labels))
    features = word_features(words.distinct, lexicon)
    feature_ids, chain = fit_chain_model(
        features,
        words.codes[order],
        labels[order],
        chain_offsets,
        len(languages),
        epochs,
    )
    return _as_table(
        np.append(np.arange(-len(languages), 0), feature_ids),
        np.vstack([chain.transitions, chain.weights.T]),
    )


def _average_weights(fitted: pa.Table) -> pa.Table:
    features, weights = _as_matrix(fitted.sort_by("feature"))
    unique_features, starts, counts = np.unique(
        features, return_index=True, return_counts=True
    )
    return _as_table(
        unique_features, np.add.reduceat(weights, starts, dtype=float) / counts[:, None]
    )


def _as_table(features: np.ndarray, weights: np.ndarray) -> pa.Table:
    rows = pa.ListArray.from_arrays(
        np.arange(len(weights) + 1) * weights.shape[1],
        weights.astype(np.float32).ravel(),
    )
    return pa.table({"feature": features.astype(np.int64), "weights": rows})


def _as_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["feature"].to_numpy(), pc.list_flatten(
        table["weights"]
    ).to_numpy().reshape(table.num_rows, -1)
