"""Tests for word tokenization, chunked text processing, and the join, filter and sampling helpers."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seatgauge.llm import frames
from seatgauge.llm.bloom import MAX_FILTER_BYTES, build_membership_filter
from seatgauge.llm.frames import build_id_splitter, salted_left_join
from seatgauge.llm.samples import labelled_sample
from seatgauge.llm.text import EncodedWords, map_text_chunks
from tests.llm.made_up import (
    to_multiset,
    make_df,
    make_edge_case_rows,
    split_into_words,
)


def _to_word_lists(words):
    decoded_words = words.distinct.take(words.codes).to_pylist()
    return [
        decoded_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x85 aÉ1.", max_size=12), max_size=6))
def test_words_are_split_on_ascii_whitespace_only(texts):
    assert _to_word_lists(EncodedWords.of(pa.array(texts, pa.string()))) == [
        split_into_words(text) for text in texts
    ]


def test_lettered_lowercases_words_and_strips_surrounding_non_letters():
    words = EncodedWords.of(
        pa.array(["«Été», 42 it's (A1b)!", "", "... ÉTÉ"])
    ).lettered()
    assert _to_word_lists(words) == [["été", "it's", "a1b"], [], ["été"]]


def test_chunked_mapping_preserves_row_alignment(odd_documents):
    lengths_df = odd_documents.select(
        "doc_id",
        map_text_chunks(lambda texts: pc.utf8_length(texts), "int", chunk_bytes=500),
    )
    assert to_multiset(lengths_df.collect()) == to_multiset(
        (row[0], len(row[1] or "")) for row in make_edge_case_rows()
    )


def test_invalid_utf8_bytes_are_replaced(spark):
    # The text is intentionally invalid UTF-8.
    malformed_df = spark.range(1).select(F.lit(b"ab\xff").cast("string").alias("text"))
    assert (
        malformed_df.select(
            map_text_chunks(lambda texts: pc.utf8_upper(texts), "string")
        ).first()[0]
        == "AB�"
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, spark_conf):
    spark_conf("spark.sql.adaptive.enabled", "false")
    spark_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(9000).withColumn(
        "key", F.when(F.col("id") < 8000, 0).otherwise(F.col("id"))
    )
    joined_df = salted_left_join(
        skewed_df,
        make_df(spark, [(0, "hot"), (8001, "cold")], "key long, value string"),
        "key",
        "id",
    )
    assert dict(joined_df.groupBy("value").count().collect()) == {
        "hot": 8000,
        "cold": 1,
        None: 999,
    }
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 3500
    )


@pytest.mark.parametrize(
    ("max_bytes", "false_alarms"),
    [(MAX_FILTER_BYTES, 0.005), (25_600, 0.03), (12_800, 0.15)],
)
def test_bloom_filter_has_no_false_negatives_and_expected_false_positive_rate(
    spark, max_bytes, false_alarms
):
    digests_df = spark.range(0, 128_000, 1, 4).selectExpr(
        "id % 5 = 0 AS listed", "unhex(sha2(string(id), 256)) AS digest"
    )
    might_contain = build_membership_filter(
        digests_df.where("listed").select("digest"), 25_600, max_bytes
    )
    counts = dict(
        digests_df.where(might_contain(F.col("digest")))
        .groupBy("listed")
        .count()
        .collect()
    )
    assert counts[True] == 25_600 and counts[False] / 102_400 == pytest.approx(
        false_alarms, rel=0.2
    )


@pytest.mark.parametrize(
    ("broadcast_limit", "max_bytes"), [(10_000, 1), (0, MAX_FILTER_BYTES), (0, 1)]
)
def test_id_split_is_exact_with_broadcast_bloom_filter_or_saturated_filter(
    spark, monkeypatch, broadcast_limit, max_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", broadcast_limit)
    lookup_ids = {None, *range(0, 9000, 3)}
    input_ids = [None, None, 3, 4, *range(6000)]
    split = build_id_splitter(make_df(spark, zip(lookup_ids), "doc_id long"), max_bytes)
    matched_df, unmatched_df = split(make_df(spark, zip(input_ids), "doc_id long"))
    assert to_multiset(matched_df.collect()) == to_multiset(
        [doc_id] for doc_id in input_ids if doc_id in lookup_ids
    )
    assert to_multiset(unmatched_df.collect()) == to_multiset(
        [doc_id] for doc_id in input_ids if doc_id not in lookup_ids
    )


def test_labelled_sample_is_bounded_and_deduplicated(spark):
    documents_df = spark.range(3000).select((F.col("id") % 1000).alias("doc_id"))
    labels_df = spark.range(2000).selectExpr(
        "id % 1000 AS doc_id", "if(id % 10 = 0, null, id div 1000) AS toxic"
    )
    sample = labelled_sample(documents_df, labels_df, "toxic", 200).collect()
    assert len({row.doc_id for row in sample}) == len(sample) == 200
    assert all(row.label and row.doc_id % 10 for row in sample)
