"""Tests for sequence packing: each bin is maximally filled, and unpacking restores every document's token IDs."""

import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seatgauge.llm import queries
from seatgauge.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_bins,
)
from seatgauge.llm.token_ids import SEPARATOR, TokenEncoder
from tests.llm.made_up import (
    to_multiset,
    make_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def word_encoder(spark, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.PACKING_TOKENIZER))
    return tokenizer, TokenEncoder(spark, tokenizer)


def reference_chunks(rows, tokenizer, capacity):
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(token_ids), capacity):
            chunk = token_ids[start : start + capacity]
            yield doc_id, start // capacity, start, len(chunk), np.array(
                chunk, "<u4"
            ).tobytes()


def validate_and_group_sequences(rows, capacity):
    """Group chunks by sequence in offset order, asserting that they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert (
            row.offset
            == sum(chunk.length for chunk in sequences[row.sequence_id])
            <= capacity - row.length
        )
        sequences[row.sequence_id].append(row)
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=11))
def test_each_bin_contains_longest_remaining_chunk_and_is_maximally_filled(lengths):
    remaining = sorted(lengths)
    for combination, num_bins in plan_bins(Counter(lengths), 20):
        for _ in range(num_bins):
            totals = (
                remaining[-1] + sum(subset)
                for size in range(len(remaining))
                for subset in combinations(remaining[:-1], size)
            )
            assert (combination[0], sum(combination)) == (
                remaining[-1],
                max(total for total in totals if total <= 20),
            )
            for length in combination:
                remaining.remove(length)
    assert not remaining


def test_bin_plan_for_billions_of_chunks_is_compact_with_low_padding():
    length_counts = {
        length: int(1e10 / length * np.exp(-np.log(length / 80) ** 2 / 2)) + 1
        for length in range(1, 513)
    }
    plan = list(plan_bins(length_counts, 512))
    assert len(plan) < 3 * 512
    assert sum(num_bins for _, num_bins in plan) * 512 < 1.001 * sum(
        length * count for length, count in length_counts.items()
    )


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_packing_round_trips_edge_case_rows(odd_documents, tokenizer_dir, name):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
    packed_df = pack_pieces(
        with_conflicting_columns(
            split_into_pieces(odd_documents, tokenizer, 300, end_id=1)
        ),
        300,
    )
    rows = packed_df.collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        reference_chunks(make_edge_case_rows(), tokenizer, 300)
    )
    expected = {
        sequence_id: b"".join(row.ids for row in chunks)
        for sequence_id, chunks in validate_and_group_sequences(rows, 300).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.text(f" \t\n\x85aJ\u030cΣ's.!1中{SEPARATOR}", max_size=15),
        min_size=1,
        max_size=5,
    )
)
def test_cached_and_uncached_words_match_full_text_tokenization(word_encoder, texts):
    tokenizer, encoder = word_encoder
    actual = [
        np.frombuffer(token_ids, "<u4").tolist()
        for token_ids in encoder.encode(pa.array(texts))
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_skewed_chunk_lengths_are_packed_without_padding(spark):
    chunks_df = spark.range(6000).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id % 3 = 0, 4L, 3L) AS length"
    )
    assert (
        len(validate_and_group_sequences(pack_pieces(chunks_df, 10).collect(), 10))
        == 2000
    )


def test_skewed_length_is_distributed_across_partitions_and_token_ids_are_read_once(
    spark, spark_conf
):
    spark_conf("spark.sql.adaptive.enabled", "false")
    length_expr = "if(id % 2 = 0, 1, 1 + id % 50) AS length"
    packed_df = pack_pieces(
        spark.range(8000).selectExpr(
            "id AS doc_id", "0 AS piece", length_expr, "X'00' AS ids"
        ),
        50,
    )
    rows = packed_df.withColumn("task", F.spark_partition_id()).collect()
    assert (
        len(validate_and_group_sequences(rows, 50))
        == sum(row.length for row in rows) / 50
    )
    assert max(to_multiset([row.task] for row in rows).values()) < len(rows) / 4
    plan = packed_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ids:binary") == 1 and "Python" not in plan


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_chunk_lengths(spark, length):
    with pytest.raises(ValueError, match="1 to 10 tokens"):
        pack_pieces(
            make_df(spark, [(1, 0, length)], "doc_id long, piece int, length long"), 10
        )


def test_empty_input_produces_no_sequences(no_documents):
    assert pack_pieces(queries.token_pieces(no_documents), 4096).collect() == []


def test_query_packs_sample_corpus_near_optimally(spark, tiny_dir, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.PACKING_TOKENIZER))
    chunks = reference_chunks(
        queries.read_documents(spark, tiny_dir).collect(), tokenizer, 4096
    )
    rows = queries.packed_sequences(spark, tiny_dir).collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks
    )
    assert (
        len(validate_and_group_sequences(rows, 4096))
        <= sum(row.length for row in rows) / 4096 + 2
    )


@pytest.mark.parametrize("hot_id", ["0L", "null"])
def test_heavily_duplicated_chunk_is_distributed_across_partitions(
    spark, spark_conf, hot_id
):
    spark_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    column_exprs = [
        f"if(id % 2 = 0, {hot_id}, id) AS doc_id",
        "0 AS piece",
        "if(id % 2 = 0, 30, 1 + id % 99) AS length",
    ]
    chunks_df = spark.range(20_000).selectExpr(*column_exprs, "'own' AS _metadata")
    rows = (
        pack_pieces(chunks_df, 100)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert to_multiset(row[:4] for row in rows) == to_multiset(chunks_df.collect())
    validate_and_group_sequences(rows, 100)
    assert max(to_multiset([row.task] for row in rows).values()) < len(rows) / 3
