"""Quality filtering using two heuristic rules and boosted trees over document-level text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatgauge.llm.boosted_trees import Forest, fit_forest
from seatgauge.llm.frames import expand_struct
from seatgauge.llm.samples import labelled_sample
from seatgauge.llm.text import (
    EncodedWords,
    decode_code_points,
    join_utf8,
    lengths_to_offsets,
    offsets_to_segment_ids,
    map_text_chunks,
    record,
    sum_segments,
    split_lines,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW_WORDS = 3

_CHARACTER_COUNTS = {
    "n_symbols": "#*$%&|<>".__contains__,
    "n_letters": str.isalpha,
    "n_capitals": str.isupper,
    "n_digits": str.isdigit,
    "n_exclamations": "!?".__contains__,
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *_CHARACTER_COUNTS,
)

# Each feature is (numerator, optional denominator, monotonic constraint: -1 decreasing, 1 increasing, 0 none).
# The constraints stop a text from scoring higher by being worse than anything in the training data.
FEATURES = (
    ("n_symbols", "n_words", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_exclamations", "n_words", -1),
    ("n_capitals", "n_letters", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_letters", "word_chars", 1),
    ("n_digits", "word_chars", 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_words", None, 0),
)


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add a column for each count in ``STATISTICS``. All are 0 for a null or blank text.

    ``word_chars`` counts the characters in words. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that
    duplicate an earlier line. ``n_repeat_words`` counts the words covered by a repeated word trigram, including its
    first occurrence. Counts are exact and computed per row, with no shuffle. A very long text uses about 15x its size
    in memory.
    """
    return expand_struct(
        documents,
        map_text_chunks(
            _compute_statistics, ", ".join(f"{name} long" for name in STATISTICS)
        ),
    )


def fit_quality_model(
    statistics: DataFrame, labels: DataFrame, max_documents: int = 20_000
) -> Forest:
    """Train a model to predict ``labels.quality`` from the statistics of at most ``max_documents`` labelled documents.

    With no labels, the model scores every document 0.5.
    """
    features = statistics.select("doc_id", _feature_array().alias("features"))
    sample = (
        labelled_sample(features, labels, "quality", max_documents)
        .toArrow()
        .sort_by("doc_id")
    )
    directions = [direction for _, _, direction in FEATURES]
    return fit_forest(
        _to_feature_matrix(sample["features"].combine_chunks()),
        sample["label"].to_numpy(),
        directions,
    )


def score_quality(
    statistics: DataFrame, model: Forest, min_score: float = 0.5
) -> DataFrame:
    """Add ``base_failed``, the model's ``quality_score`` (0 to 1), and ``kept``.

    A text fails the base rules if it has fewer than 50 words (including null and empty texts), or if more than half of
    its words are in repeated trigrams. Any other text is kept if it scores at least ``min_score``.
    """

    def score(features: pa.Array) -> pa.Array:
        return pa.array(model.probability(_to_feature_matrix(features)))

    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    scored = statistics.withColumns(
        {
            "base_failed": base_failed,
            "quality_score": F.arrow_udf(score, "double")(_feature_array()),
        }
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality_score") >= min_score)
    )


def _feature_array() -> Column:
    return F.array(
        *[
            F.col(numerator) / (F.greatest(denominator, F.lit(1)) if denominator else 1)
            for numerator, denominator, _ in FEATURES
        ]
    )


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))


def _compute_statistics(texts: pa.Array) -> pa.Array:
    lines, line_offsets = split_lines(texts)
    line_words = EncodedWords.of(lines)
    words = EncodedWords(
        line_words.distinct, line_words.codes, line_words.offsets[line_offsets]
    )
    is_nonblank = line_words.counts > 0
    text_line_keys = (
        offsets_to_segment_ids(line_offsets) << 32
        | lines.dictionary_encode().indices.to_numpy()
    )
    n_lines = sum_segments(is_nonblank, line_offsets)

    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    code_points = decode_code_points(join_utf8(words.distinct))
    char_offsets = lengths_to_offsets(word_lengths)
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    char_counts = {}
    for name, predicate in _CHARACTER_COUNTS.items():
        lookup_table = np.zeros(distinct_code_points.max(initial=0) + 1, bool)
        lookup_table[distinct_code_points] = [
            predicate(chr(code_point)) for code_point in distinct_code_points
        ]
        char_counts[name] = words.totals(
            sum_segments(lookup_table[code_points], char_offsets)
        )
    return record(
        n_words=words.counts,
        word_chars=words.totals(word_lengths),
        n_lines=n_lines,
        n_dup_lines=n_lines
        - np.bincount(
            np.unique(text_line_keys[is_nonblank]) >> 32, minlength=len(texts)
        ),
        n_repeat_words=sum_segments(_in_repeated_window(words), words.offsets),
        **char_counts,
    )


def _in_repeated_window(words: EncodedWords) -> np.ndarray:
    """Flag words in n-grams repeated within a text. N-grams grow one word at a time, pruning unique prefixes."""
    text_ids = offsets_to_segment_ids(words.offsets)
    starts = np.flatnonzero(
        np.arange(len(text_ids)) + WINDOW_WORDS <= words.offsets[text_ids + 1]
    )
    prefix_ids = text_ids[starts]
    for step in range(WINDOW_WORDS):
        _, prefix_ids, counts = np.unique(
            prefix_ids << 32 | words.codes[starts + step],
            return_inverse=True,
            return_counts=True,
        )
        is_repeated = counts[prefix_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = prefix_ids[is_repeated]
    mask = np.zeros(len(text_ids), bool)
    mask[starts[:, None] + np.arange(WINDOW_WORDS)] = True
    return mask
