"""Tests for raking: expected token counts match every target marginal, and sampling follows the probabilities."""

import logging
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatgauge.llm import queries
from seatgauge.llm.frames import filter_by_digest
from seatgauge.llm.mixing import (
    TemperedWeights,
    mix_documents,
    profile_digest,
    profile_documents,
)
from seatgauge.llm.word_pieces import WordPieceCounter, count_tokens
from tests.llm.made_up import to_multiset, make_df, make_edge_case_rows, generate_text

ROW_SCHEMA = "doc_id long, source string, lang string, tokens long"
CHAR_TOKEN_COUNTER = WordPieceCounter([b"k", b"a"], [b"k", b"a"])


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus where one source has two thirds of the rows, and language and topic depend on the source."""
    return spark.range(30_000).selectExpr(
        "id AS doc_id",
        "if(id % 3 > 0, 'web', if(id % 2 = 0, 'books', null)) AS source",
        "if(id % 7 < if(id % 3 > 0, 6, 3), 'en', 'de') AS lang",
        "int(id % 11 < 3) + int(id % 6 = 0) AS topic",
        "10 + id % 97 AS tokens",
    )


def compute_shares(mixed_df, column, weight_column="probability"):
    totals = dict(
        mixed_df.groupBy(column)
        .agg(F.sum(F.col("tokens") * F.col(weight_column).cast("double")))
        .collect()
    )
    return {level: total / sum(totals.values()) for level, total in totals.items()}


def test_marginals_match_targets_in_expectation_and_approximately_in_sample(corpus):
    targets = {
        "source": {"web": 0.4, "books": 0.35, None: 0.25},
        "lang": {"en": 0.55, "de": 0.45},
        "topic": {0: 0.4, 1: 0.48, 2: 0.12},
    }
    mixed_df = mix_documents(corpus, targets, budget_share=0.3)
    for column, target_shares in targets.items():
        assert compute_shares(mixed_df, column) == pytest.approx(
            target_shares, abs=1e-6
        )
        assert compute_shares(mixed_df, column, "kept") == pytest.approx(
            target_shares, abs=0.02
        )
    token_share, max_probability = mixed_df.selectExpr(
        "sum(tokens * probability) / sum(tokens)", "max(probability)"
    ).first()
    assert token_share == pytest.approx(0.3) and max_probability <= 1


def test_sampling_rates_factorize_by_dimension(corpus):
    mixed_df = mix_documents(
        corpus,
        {"source": TemperedWeights(0), "lang": TemperedWeights(0)},
        budget_share=0.1,
    )
    rates = {
        row[:2]: row[2]
        for row in mixed_df.select("source", "lang", "probability").distinct().collect()
    }
    assert rates["web", "de"] / rates["web", "en"] == pytest.approx(
        rates["books", "de"] / rates["books", "en"]
    )


def test_rare_level_is_fully_sampled_and_unlisted_level_is_excluded(spark):
    rows = [
        (1, "big", "en", 900),
        (2, "small", "en", 50),
        (3, "other", "en", 50),
        (4, "big", "en", None),
    ]
    mixed_df = mix_documents(
        make_df(spark, rows, ROW_SCHEMA),
        {"source": {"big": 1, "small": 1, "absent": 1}},
        0.5,
    )
    assert dict(mixed_df.select("doc_id", "probability").collect()) == pytest.approx(
        {1: 0.5, 2: 1, 3: 0, 4: 0}
    )


def test_conflicting_targets_log_warning(spark, caplog):
    df = make_df(spark, [(1, "a", "en", 100), (2, "b", "de", 100)], ROW_SCHEMA)
    with caplog.at_level(logging.WARNING):
        mixed_df = mix_documents(
            df, {"source": {"a": 3, "b": 1}, "lang": {"en": 1, "de": 3}}, 0.5
        )
    assert (
        "cannot all be met" in caplog.text
        and mixed_df.where("probability BETWEEN 0 AND 1").count() == 2
    )


def test_sample_depends_on_seed_but_not_partitioning(corpus):
    def collect_sample(df, seed):
        return set(
            mix_documents(df, {"source": TemperedWeights(0.5)}, 0.02, seed=seed)
            .where("kept")
            .collect()
        )

    assert (
        collect_sample(corpus, 1)
        == collect_sample(corpus.repartition(5), 1)
        != collect_sample(corpus, 2)
    )


def test_rows_with_null_ids_are_sampled_independently(corpus):
    null_id_df = corpus.withColumns(
        {
            "tags": F.create_map(F.lit("url"), "doc_id"),
            "doc_id": F.lit(None).cast("long"),
        }
    )
    mixed_df = mix_documents(null_id_df, {"lang": TemperedWeights(0)}, budget_share=0.3)
    assert compute_shares(mixed_df, "lang", "kept") == pytest.approx(
        {"en": 0.5, "de": 0.5}, abs=0.02
    )


def test_sampling_rates_match_reference_raking(corpus):
    exponents = {"source": 0.5, "lang": 0.7, "topic": 0.6}
    corpus_pdf = corpus.toPandas().fillna("none")
    weights = corpus_pdf.tokens.astype(float)
    for _ in range(100):
        for column, exponent in exponents.items():
            target_tokens = (
                corpus_pdf.tokens.groupby(corpus_pdf[column]).sum() ** exponent
            )
            target_tokens *= 0.1 * corpus_pdf.tokens.sum() / target_tokens.sum()
            weights *= corpus_pdf[column].map(
                target_tokens / weights.groupby(corpus_pdf[column]).sum()
            )
    mixed_df = mix_documents(
        corpus,
        {column: TemperedWeights(exponent) for column, exponent in exponents.items()},
        0.1,
    )
    np.testing.assert_allclose(
        mixed_df.orderBy("doc_id").toPandas().probability,
        weights / corpus_pdf.tokens,
        rtol=1e-6,
    )


def test_tempering_topics_within_languages_preserves_language_shares(spark, caplog):
    df = make_df(
        spark,
        [(1, "a", "en", 900), (2, "b", "en", 100), (3, "c", "de", 1000)],
        ROW_SCHEMA,
    )
    topics_df = df.withColumnRenamed("source", "topic")
    mixed_df = mix_documents(
        topics_df,
        {"lang": TemperedWeights(1), "topic": TemperedWeights(0, within="lang")},
        0.4,
    )
    assert dict(mixed_df.select("doc_id", "probability").collect()) == pytest.approx(
        {1: 1 / 3, 2: 1, 3: 0.4}
    )
    assert "cannot all be met" not in caplog.text


TOPIC_WORDS = {
    "cooking": "oven flour butter recipe dough simmer garlic onion pepper bake",
    "football": "goal striker referee penalty league keeper match season coach offside",
    "astronomy": "planet orbit galaxy comet telescope nebula eclipse moon solar gravity",
}


def test_recovers_three_topics_per_language_labeled_by_keywords(spark):
    rng, rows = random.Random(0), []
    for doc_id, true_topic in enumerate(
        rng.choices(list(TOPIC_WORDS), [6, 3, 1], k=300)
    ):
        words = rng.choices(TOPIC_WORDS[true_topic].split(), k=12) + rng.choices(
            "the of and with a is".split(), k=30
        )
        rows.append(
            (
                doc_id,
                f"{' '.join(words).title()}. {generate_text(doc_id, 15)}",
                "en",
                true_topic,
            )
        )
    rows += [
        (doc_id + 300, text[::-1], None, true_topic)
        for doc_id, text, _, true_topic in rows
    ]
    pairs = (
        profile_documents(make_df(spark, rows), CHAR_TOKEN_COUNTER, topics=3)
        .select("source", "topic")
        .distinct()
        .collect()
    )
    assert len(pairs) == len({topic for _, topic in pairs}) == 6
    for true_topic, topic in pairs:
        keywords = (
            TOPIC_WORDS[true_topic]
            if topic.startswith("en/")
            else TOPIC_WORDS[true_topic][::-1]
        )
        assert len(set(topic.split()) & set(keywords.split())) == 3


def test_reuses_existing_topic_and_token_columns(spark):
    documents_df = make_df(spark, [(1, "kaka ka", "ka", "site")])
    cases = [
        ({"TOPIC": 7}, (7, 6)),
        ({"tokens": 99}, (None, 99)),
        ({"topic": "x", "tokens": 9}, ("x", 9)),
    ]
    for existing_columns, expected in cases:
        labeled_df = documents_df.withColumns(
            {name: F.lit(value) for name, value in existing_columns.items()}
        )
        assert profile_documents(labeled_df, CHAR_TOKEN_COUNTER, 3).select(
            "topic", "tokens"
        ).collect() == [expected]


def test_mixing_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    targets = dict.fromkeys(["source", "lang", "topic"], TemperedWeights(0.5))
    mixed_df = mix_documents(
        profile_documents(odd_documents, CHAR_TOKEN_COUNTER, 3), targets, 0.5
    )
    rows = mixed_df.collect()
    token_counts = (
        count_tokens(odd_documents, CHAR_TOKEN_COUNTER)
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert to_multiset((row.doc_id, row.tokens) for row in rows) == to_multiset(
        token_counts
    ) and len(rows) == len(make_edge_case_rows())
    assert all(
        0 <= row.probability <= min(row.tokens, 1) and (row.tokens or not row.topic)
        for row in rows
    )
    sampled_df = filter_by_digest(
        odd_documents, profile_digest(odd_documents), mixed_df
    )
    assert sampled_df.columns == odd_documents.columns
    assert to_multiset(row[:1] for row in sampled_df.collect()) == to_multiset(
        row[:1] for row in rows if row.kept
    )

    conflicting_df = mix_documents(
        odd_documents.withColumns({"tokens": F.length("text"), "topic": F.lit(0)}),
        targets,
        0.5,
    )
    assert conflicting_df.columns == [
        *odd_documents.columns,
        "tokens",
        "topic",
        "probability",
        "kept",
    ]
    assert conflicting_df.count() == len(make_edge_case_rows())
    assert (
        mix_documents(
            profile_documents(no_documents, CHAR_TOKEN_COUNTER, 3), targets, 0.5
        ).count()
        == 0
    )


def test_digest_filter_resolves_false_positives_exactly(spark):
    df = spark.range(20_000)
    digest = F.unhex(F.sha2(F.col("id").cast("string"), 256))
    keep_flags_df = df.select(
        digest.alias("digest"), (F.col("id") % 2 == 0).alias("kept")
    )
    assert sorted(
        row.id for row in filter_by_digest(df, digest, keep_flags_df).collect()
    ) == list(range(0, 20_000, 2))


def test_source_mix_query_flattens_language_distribution(spark, small_dir):
    rows = queries.source_mix(spark, small_dir).collect()
    available_tokens = Counter()
    weighted_tokens = Counter()
    for row in rows:
        available_tokens[row.lang] += row.tokens
        weighted_tokens[row.lang] += row.tokens * row.probability
    scale = (
        available_tokens.total()
        / 2
        / sum(tokens**0.7 for tokens in available_tokens.values())
    )
    assert weighted_tokens == pytest.approx(
        {lang: scale * tokens**0.7 for lang, tokens in available_tokens.items()}
    )
