"""Tests for histogram-sort sharding: byte-balanced boundaries, contiguous slots and no row loss."""

from collections import defaultdict
from itertools import accumulate

import pytest
import xxhash
from pyspark.sql import functions as F

from seatgauge.llm import queries
from seatgauge.llm.sharding import KEY_BITS, TIE_BITS, assign_shards, write_shards
from tests.llm.made_up import to_multiset, make_edge_case_rows, make_texts_df


def assert_balanced(rows, n_shards, max_row_size=None):
    rows_by_shard = [
        [row for row in rows if row.shard == shard] for shard in range(n_shards)
    ]
    assert sum(map(len, rows_by_shard)) == len(rows)
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard)))
        for shard in rows_by_shard
    )
    cumulative_bytes = list(
        accumulate(sum(row.size for row in shard) for shard in rows_by_shard)
    )
    target_bytes = cumulative_bytes[-1] / n_shards
    tolerance_bytes = max(
        0.001 * target_bytes, (max_row_size or max(row.size for row in rows)) / 2
    )
    assert all(
        abs(boundary - target_bytes * i) <= tolerance_bytes + 1e-6
        for i, boundary in enumerate(cumulative_bytes, 1)
    )


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a skewed corpus: a third of the rows share one text, and each other text appears up to three times."""
    text_expr = "if(id % 3 = 0, repeat('hot', 20), concat(id div 4, repeat('x', id div 4 % 100)))"
    return spark.range(30_000).selectExpr("id AS doc_id", f"{text_expr} AS text")


def test_skewed_text_is_distributed_across_shards_and_partitions(corpus, spark_conf):
    spark_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sharded_df = assign_shards(corpus, 16).withColumn("task", F.spark_partition_id())
    rows = sharded_df.collect()
    assert_balanced(rows, 16)
    assert max(to_multiset([row.task] for row in rows).values()) < len(rows) / 6
    plan = (
        sharded_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("hot_id", [0, None])
def test_heavily_duplicated_row_is_distributed_across_shards_and_partitions(
    corpus, spark_conf, hot_id
):
    spark_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = corpus.withColumn(
        "doc_id", F.when(F.col("doc_id") % 3 > 0, F.col("doc_id")).otherwise(hot_id)
    )
    rows = (
        assign_shards(skewed_df, 16)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert to_multiset(row[:2] for row in rows) == to_multiset(skewed_df.collect())
    assert_balanced(rows, 16)
    assert max(to_multiset([row.task] for row in rows).values()) < len(rows) / 6


def test_zero_tolerance_matches_global_sort_with_cumulative_sums(corpus):
    def sort_key(row):
        text_hash, id_hash = (
            xxhash.xxh64_intdigest(part, 42)
            for part in (row.text.encode(), row.doc_id.to_bytes(8, "little"))
        )
        return (
            text_hash >> 64 - KEY_BITS + TIE_BITS,
            id_hash % (1 << TIE_BITS),
            row.doc_id,
        )

    sorted_rows = sorted(corpus.where("doc_id < 4000").collect(), key=sort_key)
    cumulative_bytes = [
        0,
        *accumulate(len(row.text.encode()) + 1 for row in sorted_rows),
    ]
    text_boundaries = [
        i
        for i in range(1, len(sorted_rows))
        if sorted_rows[i - 1].text != sorted_rows[i].text
    ]

    def find_boundary(target_bytes):
        nearest_text, nearest_row = (
            min((abs(cumulative_bytes[i] - target_bytes), i) for i in candidates)
            for candidates in (text_boundaries, range(4000))
        )
        return (
            nearest_text[1]
            if nearest_text[0] <= max(len(row.text) + 1 for row in sorted_rows) / 2
            else nearest_row[1]
        )

    boundaries = [
        0,
        *(find_boundary(cumulative_bytes[-1] * shard / 7) for shard in range(1, 7)),
        len(sorted_rows),
    ]
    shards = [sorted_rows[start:end] for start, end in zip(boundaries, boundaries[1:])]
    expected = [
        (row.doc_id, shard, slot)
        for shard, rows in enumerate(shards)
        for slot, row in enumerate(rows)
    ]
    sharded_df = assign_shards(corpus.where("doc_id < 4000"), 7, tolerance=0)
    assert to_multiset(
        sharded_df.select("doc_id", "shard", "slot").collect()
    ) == to_multiset(expected)


def test_small_input_of_identical_rows_is_distributed_evenly(spark):
    rows = assign_shards(
        spark.range(48).selectExpr("7L AS doc_id", "'same' AS text"), 16
    ).collect()
    assert sorted((row.shard, row.slot) for row in rows) == [
        divmod(i, 3) for i in range(48)
    ]


def test_duplicate_texts_are_colocated_within_tolerance(corpus):
    sharded_df = assign_shards(corpus.where("doc_id % 3 > 0"), 7, tolerance=0.01)
    assert (
        sharded_df.select("text", "shard").distinct().count()
        == sharded_df.select("text").distinct().count()
    )


def test_assignment_is_independent_of_input_order(corpus):
    subset_df = corpus.where("doc_id < 3000")
    assert to_multiset(assign_shards(subset_df, 5).collect()) == to_multiset(
        assign_shards(subset_df.repartition(7), 5).collect()
    )


def test_edge_case_rows_round_trip_through_parquet(spark, odd_documents, tmp_path):
    write_shards(
        assign_shards(odd_documents.withColumn("shard", F.lit("old")), 3),
        str(tmp_path / "shards"),
    )
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert to_multiset(row[:4] for row in rows) == to_multiset(make_edge_case_rows())
    assert all(
        row.size == len((row.text or "").encode()) + 1 and row["_PLACE"] == "_PLACE"
        for row in rows
    )
    assert_balanced(rows, 3)


def test_too_few_documents_leave_shards_empty(spark, no_documents):
    assert assign_shards(no_documents, 16).collect() == []
    for texts, n_shards in ((["only"], 16), (["a", "bb", None], 16), (["a", "b"], 1)):
        assert_balanced(
            assign_shards(make_texts_df(spark, texts), n_shards).collect(), n_shards
        )


def test_query_balances_sample_corpus_and_colocates_duplicates(spark, small_dir):
    rows = queries.balanced_shards(spark, small_dir).collect()
    shards_by_checksum = defaultdict(set)
    assert_balanced(rows, 16)
    for row in rows:
        shards_by_checksum[row.text_crc32].add(row.shard)
    assert (
        len(rows)
        > len(shards_by_checksum)
        == sum(map(len, shards_by_checksum.values()))
    )
