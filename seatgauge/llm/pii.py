"""PII detection and redaction using only native DataFrame functions.

Base spans are identified by format alone. For everything else, high-recall generators produce overlapping candidates,
boosted trees score each one on format and context, and a per-kind threshold is applied to the calibrated probability.
The trees are compiled to a SQL expression, so inference runs in the JVM without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatgauge.llm.boosted_trees import Forest, fit_forest, fit_logistic, logistic
from seatgauge.llm.frames import get_shuffle_partitions, unique_column_name
from seatgauge.llm.pii_candidates import (
    KINDS,
    base_spans,
    candidate_spans,
    feature_directions,
)
from seatgauge.llm.spans import bind_once, running_max_end, replace_spans
from seatgauge.llm.text import sanitized_text

TREES, DEPTH = 50, 4
# One fold of the labelled texts is held out from tree training and used for calibration.
CALIBRATION_FOLDS = 3
# Candidate thresholds, ordered so that ties go to the one closest to 0.5.
THRESHOLDS = sorted(np.arange(1, 20) / 20, key=lambda threshold: abs(threshold - 0.5))


@dataclass(frozen=True)
class PiiModel:
    """A fitted ``forest``, its log-odds ``calibration`` (intercept, slope), and per-kind decision thresholds."""

    forest: Forest
    calibration: tuple[float, ...]
    thresholds: Mapping[str, float]

    def probability_sql(self, features: str) -> str:
        """Return a SQL expression for a candidate's calibrated PII probability, given its feature array."""
        intercept, slope = self.calibration
        return f"1 / (1 + exp(-({intercept!r}D + {slope!r}D * ({self.forest.margin_sql(features)}))))"


def fit_pii_model(
    labelled_texts: DataFrame,
    max_candidates: int = 200_000,
    false_negative_cost: float = 2.0,
) -> PiiModel:
    """Train on at most ``max_candidates`` candidates from texts labelled with ground-truth ``spans``.

    Each span has a ``kind``, ``start`` and ``end``. ``pii_examples`` generates such texts, to use alone or with your
    own. A candidate is positive if both its offsets are within one character of a labelled span of the same kind.
    Held-out texts are used to calibrate the scores and select the minimum-cost threshold per kind, with a false
    negative costing ``false_negative_cost`` false positives. Null ``spans`` are treated as empty. A kind with no
    positive candidates is never accepted.
    """

    def matches_candidate(span: Column) -> Column:
        within_tolerance = [
            F.abs(span[boundary] - F.col(boundary)) <= 1
            for boundary in ("start", "end")
        ]
        return (
            (span["kind"] == F.col("kind")) & within_tolerance[0] & within_tolerance[1]
        )

    texts = labelled_texts.select(sanitized_text().alias("text"), "spans").repartition(
        get_shuffle_partitions(labelled_texts)
    )
    candidates = texts.select(
        "spans",
        F.xxhash64("text").alias("lot"),
        F.inline_outer(candidate_spans(F.col("text"))),
    )
    label = F.coalesce(F.exists("spans", matches_candidate), F.lit(False)).alias(
        "label"
    )
    sample = candidates.where("kind IS NOT NULL").select(
        "lot", "start", "end", "kind", "features", label
    )
    rows = sample.orderBy("lot", "start", "end", "kind").take(max_candidates)

    directions = feature_directions()
    features = np.array([row.features for row in rows]).reshape(-1, len(directions))
    labels = np.array([row.label for row in rows], bool)
    kinds = np.array([row.kind for row in rows], str)
    holdout_mask = np.array([row.lot % CALIBRATION_FOLDS == 0 for row in rows], bool)
    forest = fit_forest(
        features[~holdout_mask], labels[~holdout_mask], directions, TREES, DEPTH
    )

    design_matrix = np.column_stack([np.ones(len(rows)), forest.margin(features)])
    calibration = fit_logistic(
        design_matrix[holdout_mask], labels[holdout_mask], default=(0.0, 1.0)
    )
    probabilities = logistic(design_matrix @ calibration)
    thresholds = {}
    for kind in sorted(set(kinds[labels].tolist())):
        kind_mask = holdout_mask & (kinds == kind)
        thresholds[kind] = _min_cost_threshold(
            probabilities[kind_mask], labels[kind_mask], false_negative_cost
        )
    return PiiModel(forest, calibration, thresholds)


def find_personal_data(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Add a ``spans`` column of detected PII, with ``kind``, ``start``, ``end``, ``probability`` and ``is_base``.

    Offsets are zero-based code points, and the end is exclusive. Spans are sorted by start, then in ``KINDS`` order.
    Base spans are always kept, with probability 1. An accepted candidate is dropped if another span contains it; among
    candidates with the same offsets, the most probable is kept. Null and empty texts have no spans. Each row is
    processed independently and in full, using about 10x its size in memory plus 500 bytes per candidate.
    """
    matches_col = unique_column_name(documents, "_found")
    scored_candidates = F.expr(
        f"""transform({matches_col}.doubtful, span -> named_struct(
        'kind', span.kind, 'start', span.start, 'end', span.end,
        'probability', {model.probability_sql("span.features")}, 'is_base', false
    ))"""
    )

    def find_matches(text: Column) -> Column:
        return F.struct(
            base_spans(text).alias("base"), candidate_spans(text).alias("doubtful")
        )

    def meets_threshold(span: Column) -> Column:
        checks = [
            F.when(span["kind"] == kind, span["probability"] >= threshold)
            for kind, threshold in model.thresholds.items()
        ]
        return F.coalesce(*checks, F.lit(False))

    def score_base_span(span: Column) -> Column:
        fields = [span[name].alias(name) for name in ("kind", "start", "end")]
        return F.struct(
            *fields, F.lit(1.0).alias("probability"), F.lit(True).alias("is_base")
        )

    accepted_spans = F.concat(
        F.transform(F.col(matches_col)["base"], score_base_span),
        F.filter(scored_candidates, meets_threshold),
    )
    return (
        documents.withColumn(matches_col, bind_once(sanitized_text(), find_matches))
        .withColumn("spans", _drop_nested_spans(accepted_spans))
        .drop(matches_col)
    )


def redact_personal_data(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Run ``find_personal_data`` and replace each span in ``text`` with a placeholder for its kind, e.g. '[EMAIL]'.

    ``spans`` still refers to the original text. Null text stays null, and invalid UTF-8 bytes become U+FFFD.
    """
    redacted = replace_spans(
        F.make_valid_utf8("text"),
        F.col("spans"),
        lambda span: F.format_string("[%s]", F.upper(span["kind"])),
    )
    return find_personal_data(documents, model).withColumn("text", redacted)


def _min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    def cost(threshold: float) -> float:
        return false_negative_cost * np.sum(
            labels & (probabilities < threshold)
        ) + np.sum(~labels & (probabilities >= threshold))

    return float(min(THRESHOLDS, key=cost))


def _sort_spans(spans: Column, key_fn: Callable[[Column], list[Column]]) -> Column:
    def with_sort_keys(span: Column) -> Column:
        return F.struct(
            *[key.alias(f"key{index}") for index, key in enumerate(key_fn(span))],
            span.alias("span"),
        )

    return F.sort_array(F.transform(spans, with_sort_keys))["span"]


def _drop_nested_spans(spans: Column) -> Column:
    """Drop non-base spans contained in another span, and sort the rest by start and kind."""

    def drop_contained(sorted_spans: Column) -> Column:
        def filter_by_max_end(max_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, index: span["is_base"] | (span["end"] > max_ends[index]),
            )

        return bind_once(running_max_end(sorted_spans), filter_by_max_end)

    longest_first = _sort_spans(
        spans,
        lambda span: [
            span["start"],
            -span["end"],
            ~span["is_base"],
            -span["probability"],
        ],
    )
    filtered_spans = bind_once(longest_first, drop_contained)
    return _sort_spans(
        filtered_spans,
        lambda span: [
            span["start"],
            F.array_position(F.lit(list(KINDS)), span["kind"]),
        ],
    )
