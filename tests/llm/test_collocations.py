"""Test frequent phrases and collocations against reference implementations, and check Misra-Gries error bounds."""

import re
from collections import Counter
from functools import reduce

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seatgauge.llm import frequent_phrases, queries, queries_sql
from seatgauge.llm.collocations import mine_collocations
from seatgauge.llm.frequent_phrases import ShufflePlan, MisraGriesSummary, PhraseCounts
from tests.compare import assert_same_rows
from tests.llm.made_up import to_multiset, make_df, make_edge_case_rows

TEXTS_SCHEMA = "text string, lang string"


def reference_ngram_counts(rows, max_words):
    counts = Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            counts[lang, ()] += len(words)
            for length in range(1, max_words + 1):
                counts.update(
                    (lang, tuple(words[i : i + length]))
                    for i in range(len(words) - length + 1)
                )
    return counts


def reference_collocations(rows, min_count=10, max_words=3, top=2000):
    counts = reference_ngram_counts(rows, max_words)
    scored_by_lang = {}
    candidates = {
        key: count
        for key, count in counts.items()
        if count >= min_count and len(key[1]) > 1
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + 1)
        if end - start < len(words)
        and 100 * count >= 50 * counts[lang, words[start:end]]
    }
    for lang, words in candidates.keys() - subsumed:
        count = counts[lang, words]
        splits = [
            (i, counts[lang, words[:i]], counts[lang, words[i:]])
            for i in range(1, len(words))
        ]
        score, _, left, right = min(
            (10**6 * count * count // (left * right), i, left, right)
            for i, left, right in splits
        )
        scored_by_lang.setdefault(lang, []).append(
            (" ".join(words), count, left, right, counts[lang, ()], score)
        )
    return [
        (lang, rank, *row)
        for lang, scored in scored_by_lang.items()
        for rank, row in enumerate(
            sorted(scored, key=lambda row: (-row[5], -row[1], row[0].encode()))[:top], 1
        )
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 5) | st.integers(0, 60)), min_size=2, max_size=6),
    st.integers(1, 8),
)
def test_merged_summaries_retain_all_frequent_items(partitions, threshold):
    counts = Counter(b"%d" % item for part in partitions for item in part)
    capacity = counts.total() // threshold + 1

    def merge_all(summaries):
        return reduce(lambda left, right: left.merge(right, capacity), summaries)

    partial_counts = [
        PhraseCounts(
            pa.array([b"%d" % item for item in part], pa.binary()),
            np.ones(len(part), int),
        )
        for part in partitions
    ]
    summary = merge_all(
        [
            merge_all(map(MisraGriesSummary, partial_counts[::2])),
            merge_all(map(MisraGriesSummary, partial_counts[1::2])),
        ]
    )
    counters = dict(zip(summary.counters.phrases.to_pylist(), summary.counters.counts))
    assert len(counters) <= capacity and summary.error < threshold
    assert all(
        0 <= count - counters.get(item, 0) <= summary.error
        for item, count in counts.items()
    )
    assert {item for item in counts if counts[item] >= threshold} <= set(
        summary.survivors(threshold).to_pylist()
    )


@pytest.mark.parametrize(
    ("buckets", "hops"), [(1, 1), (1024, 1), (1025, 2), (1024**2, 2), (1_600_000, 3)]
)
def test_shuffle_plan_covers_buckets_within_fanout_limit(buckets, hops):
    plan = ShufflePlan.into({"large": buckets, "small": 1}, threshold=10)
    assert (plan.hops, plan.fanouts["small"]) == (hops, 1)
    assert (
        plan.fanouts["large"] <= 1024
        and buckets <= plan.fanouts["large"] ** hops <= 1.1 * buckets
    )


@pytest.mark.parametrize("fanout", [1024, 2])
def test_counts_are_exact_across_chunks_buckets_and_merges(
    odd_documents, spark_conf, monkeypatch, fanout
):
    monkeypatch.setattr(frequent_phrases, "MAX_FANOUT", fanout)
    monkeypatch.setattr(frequent_phrases, "RELAY_ENTRIES", 500)
    monkeypatch.setattr(frequent_phrases, "MIN_BUCKET_BYTES", 20_000)
    monkeypatch.setattr(frequent_phrases, "MIN_MERGE_ENTRIES", 1)
    spark_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    counts = reference_ngram_counts([row[1:3] for row in make_edge_case_rows()], 3)
    expected = [
        (lang, " ".join(words), count)
        for (lang, words), count in counts.items()
        if count >= 4
    ]
    actual = frequent_phrases.frequent_phrases(odd_documents, 4, 3)
    assert to_multiset(actual.collect()) == to_multiset(expected)
    intermediate_stages = (
        actual._jdf.queryExecution().analyzed().toString().count("MapInArrow") - 2
    )
    assert intermediate_stages >= 2 if fanout == 2 else intermediate_stages == 0


@pytest.mark.parametrize("options", [{}, {"min_count": 1, "max_words": 4, "top": 60}])
def test_ranking_matches_reference_on_edge_cases(odd_documents, options):
    expected = reference_collocations(
        [row[1:3] for row in make_edge_case_rows()], **options
    )
    assert to_multiset(
        mine_collocations(odd_documents, **options).collect()
    ) == to_multiset(expected)


def test_phrase_is_subsumed_at_50_percent_and_ties_use_first_split(spark):
    rows = [
        ("New York City. " * 10 + "new york! " * 10 + "york city; " * 11, None),
        ("a b c. " * 10 + "b c. c", "x"),
    ]
    assert sorted(mine_collocations(make_df(spark, rows, TEXTS_SCHEMA)).collect()) == [
        ("und", 1, "york city", 21, 31, 21, 72, 677419),
        ("und", 2, "new york city", 10, 20, 21, 72, 238095),
        ("x", 1, "a b c", 10, 10, 12, 33, 833333),
    ]


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    documents = spark.range(0, 40, 1, 8).selectExpr(
        "concat(repeat('a b.', 100000), 'a') AS text", "'x' AS lang"
    )
    count, left = 4_000_000, 4_000_040
    assert mine_collocations(documents).collect() == [
        ("x", 1, "a b", count, left, count, count + left, 10**6 * count // left)
    ]


@pytest.mark.parametrize("rows", [[], [(None, None), ("", "ka"), (" .. ", "sv")]])
def test_tables_without_words_have_no_collocations(spark, rows):
    assert mine_collocations(make_df(spark, rows, TEXTS_SCHEMA)).collect() == []


def test_query_matches_reference_on_sample_corpus(spark, small_dir):
    expected = reference_collocations(
        queries.read_documents(spark, small_dir).select("text", "lang").collect()
    )
    assert len(expected) > 1000 and to_multiset(
        queries.top_collocations(spark, small_dir).collect()
    ) == to_multiset(expected)


def test_query_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries_sql.TOP_COLLOCATIONS).to_arrow_table()
    assert expected.num_rows > 100
    assert_same_rows(queries.top_collocations(spark, small_dir), expected)
