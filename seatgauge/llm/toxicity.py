"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

Clauses are split at line breaks and sentence-ending punctuation. A text's evidence is the sum of its clause weights,
and logistic calibration maps the evidence and its density to a probability.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatgauge.llm.abuse_lexicon import Lexicon, learn_lexicon
from seatgauge.llm.boosted_trees import fit_logistic
from seatgauge.llm.frames import expand_struct
from seatgauge.llm.samples import labelled_sample
from seatgauge.llm.text import (
    EncodedWords,
    map_text_chunks,
    record,
    split_lines,
    sanitized_text,
)
from seatgauge.llm.transducers import (
    ABUSIVE_ROLES,
    PAUSE,
    GrammarWeights,
    Transducer,
    build_clause_grammar,
)
from seatgauge.runtime import materialize

SENTENCE_END = r"[.!?;][^\pL\pN]*$"
PAUSE_MARK = r"([,:–—]|^-)[^\pL\pN]*$"
# Smoothing term added to the word count to keep the density stable for very short texts.
DENSITY_PADDING = 50
# Coefficients before fitting on labels: intercept (log-odds with no evidence), evidence weight and density weight.
DEFAULT_CALIBRATION = (-4.0, 3.0, 2.0)

_MATCH_SCHEMA = "n_words long, evidence double, clauses array<struct<first_word long, words long, weight double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A ``lexicon``, a ``grammar`` over its word roles, and a calibration ``curve``. The defaults need no labels."""

    lexicon: Lexicon = Lexicon()
    grammar: Transducer = field(
        default_factory=lambda: build_clause_grammar(GrammarWeights()), repr=False
    )
    curve: tuple[float, ...] = DEFAULT_CALIBRATION

    def match(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``n_words``, matched ``clauses`` and ``evidence`` (the sum of the clause weights)."""
        lines, line_offsets = split_lines(texts)
        words = EncodedWords.of(lines)
        text_offsets = words.offsets[line_offsets]
        roles = self.lexicon.roles(words.distinct)[words.codes]
        ends_sentence = pc.match_substring_regex(words.distinct, SENTENCE_END).to_numpy(
            zero_copy_only=False
        )
        is_boundary = np.append(True, ends_sentence[words.codes])
        is_boundary[words.offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        # Only run the grammar on clauses that contain an abusive word; all others have weight 0.
        abusive_idx = np.unique(
            np.searchsorted(
                boundaries, np.flatnonzero(np.isin(roles, ABUSIVE_ROLES)), "right"
            )
        )
        starts, ends = boundaries[abusive_idx - 1], boundaries[abusive_idx]
        has_pause = pc.match_substring_regex(words.distinct, PAUSE_MARK).to_numpy(
            zero_copy_only=False
        )
        symbols = (
            np.insert(
                roles[clause], np.flatnonzero(has_pause[words.codes[clause]]) + 1, PAUSE
            ).tobytes()
            for clause in map(slice, starts, ends)
        )
        weights = np.array([*map(self.grammar.weigh, symbols)], float)
        starts, ends, weights = (
            values[weights > 0] for values in (starts, ends, weights)
        )

        text_idx = np.searchsorted(text_offsets, starts, "right") - 1
        clauses = record(
            first_word=starts - text_offsets[text_idx],
            words=ends - starts,
            weight=weights,
        )
        return record(
            n_words=np.diff(text_offsets),
            evidence=np.bincount(text_idx, weights, len(texts)).astype(float),
            clauses=pa.ListArray.from_arrays(
                np.searchsorted(starts, text_offsets), clauses
            ),
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 30_000,
    weights: GrammarWeights = GrammarWeights(),
) -> ToxicityModel:
    """Learn additional insults and fit the calibration on ``labels.toxic`` for up to ``max_documents`` documents.

    Returns the default model if there are no labels.
    """
    texts_df = documents.select("doc_id", sanitized_text().alias("text"))
    sample_df = materialize(labelled_sample(texts_df, labels, "toxic", max_documents))
    model = ToxicityModel(learn_lexicon(sample_df), build_clause_grammar(weights))
    matched_df = expand_struct(sample_df, map_text_chunks(model.match, _MATCH_SCHEMA))
    table = (
        matched_df.select(
            "doc_id", "label", F.array(*_calibration_features()).alias("inputs")
        )
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        table["inputs"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(DEFAULT_CALIBRATION))
    )
    return replace(
        model,
        curve=fit_logistic(features, table["label"].to_numpy(), DEFAULT_CALIBRATION),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``n_words``, the matched ``clauses``, their total ``evidence``, and a ``score`` between 0 and 1.

    Null and empty texts get the same score as any text with no matches. Rows are scored independently, with no
    truncation or shuffle, and each needs about 40 times its size in memory.
    """
    logit = sum(
        weight * feature
        for weight, feature in zip(model.curve, _calibration_features())
    )
    return expand_struct(
        documents, map_text_chunks(model.match, _MATCH_SCHEMA)
    ).withColumn("score", 1 / (1 + F.exp(-logit)))


def _calibration_features() -> list[Column]:
    density = 100 * F.col("evidence") / (F.col("n_words") + DENSITY_PADDING)
    return [F.lit(1.0), F.log1p("evidence"), F.log1p(density)]
