"""Tests for quality statistics and the boosted trees' monotonic constraints and held-out accuracy."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatgauge.llm import queries
from seatgauge.llm.boosted_trees import fit_forest, logistic
from seatgauge.llm.quality import fit_quality_model, score_quality, with_statistics
from tests.llm.made_up import (
    to_multiset,
    make_df,
    make_edge_case_rows,
    make_texts_df,
    split_into_words,
)

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
LABELS_SCHEMA = "doc_id long, quality int"


def reference_counts(doc_id, text):
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def forest():
    """Fit a forest on labels that are non-monotonic in the first feature, violating its constraint."""
    features = np.random.default_rng(0).random((3000, 3))
    labels = (
        np.cos(7 * features[:, 0]) + 2 * features[:, 1] + np.sin(9 * features[:, 2]) > 1
    )
    return fit_forest(features, labels, directions=[-1, 1, 0], depth=4)


@pytest.mark.parametrize(
    ("feature", "signs"), [(0, {-1, 0}), (1, {0, 1}), (2, {-1, 0, 1})]
)
def test_scores_respect_monotonic_constraints(forest, feature, signs):
    samples = np.repeat(np.random.default_rng(1).random((40, 1, 3)), 400, axis=1)
    samples[:, :, feature] = np.linspace(-0.1, 1.1, 400)
    score_deltas = np.diff(forest.probability(samples.reshape(-1, 3)).reshape(40, 400))
    assert set(np.sign(score_deltas.round(12)).ravel()) == signs


def test_vectorized_scoring_matches_tree_traversal(forest):
    def predict_tree(node, row):
        while forest.left[node] != node:
            node = forest.left[node] + (
                row[forest.feature[node]] > forest.threshold[node]
            )
        return forest.value[node]

    samples = np.random.default_rng(2).random((50, 3))
    margins = [
        forest.prior + sum(predict_tree(root, row) for root in forest.roots)
        for row in samples
    ]
    np.testing.assert_allclose(forest.probability(samples), logistic(np.array(margins)))


def test_statistics_and_scoring_handle_edge_case_rows_and_labels(spark, odd_documents):
    labels = [
        (1, 1),
        (1, 0),
        (7, 1),
        (None, 0),
        (2, None),
        (100, 0),
        (110, 0),
        (999, 1),
    ]
    stats_df = with_statistics(odd_documents)
    scored_df = score_quality(
        stats_df, fit_quality_model(stats_df, make_df(spark, labels, LABELS_SCHEMA))
    )
    rows = scored_df.select(
        *COUNT_COLUMNS, "base_failed", "kept", "quality_score"
    ).collect()
    assert to_multiset(row[:6] for row in rows) == to_multiset(
        reference_counts(*row[:2]) for row in make_edge_case_rows()
    )
    assert all(
        row.kept == (not row.base_failed and row.quality_score >= 0.5) for row in rows
    )


def test_only_base_rules_apply_without_labels(spark, no_documents):
    def make_text(n_distinct, n_repeats):
        return " ".join([f"w{i}" for i in range(n_distinct)] + ["again"] * n_repeats)

    model = fit_quality_model(
        with_statistics(no_documents), make_df(spark, [], LABELS_SCHEMA)
    )
    assert score_quality(with_statistics(no_documents), model).collect() == []
    documents_df = make_texts_df(
        spark,
        [
            make_text(49, 0),
            make_text(50, 0),
            make_text(30, 30),
            make_text(30, 31),
            None,
        ],
    )
    assert [
        row.kept
        for row in score_quality(with_statistics(documents_df), model).collect()
    ] == [0, 1, 1, 0, 0]


def test_query_matches_reference_counts_and_classifies_held_out_documents(
    spark, small_dir
):
    verdicts_df = queries.quality_verdicts(spark, small_dir)
    documents = queries.read_documents(spark, small_dir).collect()
    assert to_multiset(verdicts_df.select(COUNT_COLUMNS).collect()) == to_multiset(
        reference_counts(*row[:2]) for row in documents
    )
    labels_df = spark.read.parquet(f"{small_dir}/labels.parquet")
    held_out_df = verdicts_df.where("held_out AND NOT base_failed").join(
        labels_df, "doc_id"
    )
    keep_rate_by_label = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.97 and keep_rate_by_label[0] < 0.1
