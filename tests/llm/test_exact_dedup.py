"""Test exact deduplication against a reference implementation, with adequately sized and saturated Bloom filters."""

import hashlib

import duckdb
import pytest
from pyspark.sql import functions as F

from seatgauge.llm import queries, queries_sql
from seatgauge.llm.bloom import MAX_FILTER_BYTES, build_duplicate_filter
from seatgauge.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from tests.compare import assert_same_rows
from tests.llm.made_up import to_multiset, make_edge_case_rows, split_into_words


def reference_duplicate_groups(rows):
    groups = {}
    for row in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups.setdefault(
            hashlib.sha256("".join(split_into_words(row[1])).encode()).digest(), []
        ).append(row)
    return groups


def test_groups_edge_cases_by_text_ignoring_whitespace(odd_documents):
    expected = [
        (row[0], group[0][0], len(group), index == 0, digest)
        for digest, group in reference_duplicate_groups(make_edge_case_rows()).items()
        for index, row in enumerate(group)
    ]
    assert to_multiset(exact_duplicate_groups(odd_documents).collect()) == to_multiset(
        expected
    )


def test_keeps_one_complete_row_per_duplicate_group(odd_documents):
    deduplicated = drop_exact_duplicates(odd_documents)
    assert deduplicated.columns == odd_documents.columns
    assert to_multiset(row[:4] for row in deduplicated.collect()) == to_multiset(
        group[0] for group in reference_duplicate_groups(make_edge_case_rows()).values()
    )


@pytest.mark.parametrize(
    ("max_bytes", "fewest", "most"),
    [(MAX_FILTER_BYTES, 0, 18), (2560, 50, 360), (1, 11_000, 12_000)],
)
def test_bloom_filter_has_no_false_negatives_across_partitions(
    spark, max_bytes, fewest, most
):
    df = spark.range(0, 20_000, 1, 5).selectExpr(
        "id", "unhex(sha2(string(id % 19000), 256)) AS digest"
    )
    candidates = df.where(
        build_duplicate_filter(df.select("digest"), 20_000, max_bytes)(F.col("digest"))
    )
    counts = dict(candidates.groupBy(F.col("id") % 19_000 < 1000).count().collect())
    assert counts[True] == 2000 and fewest <= counts.get(False, 0) <= most


def test_false_positives_do_not_affect_deduplication(spark):
    documents = spark.range(9000).selectExpr(
        "id AS doc_id", "string(least(id, 7000) % 5000) AS text"
    )
    deduplicated = drop_exact_duplicates(documents, max_filter_bytes=1)
    assert sorted(row.doc_id for row in deduplicated.collect()) == list(range(5000))


def test_empty_table_has_no_groups(no_documents):
    assert (
        exact_duplicate_groups(no_documents).count()
        == drop_exact_duplicates(no_documents).count()
        == 0
    )


def test_query_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries_sql.EXACT_DUPLICATES).to_arrow_table()
    assert_same_rows(queries.exact_duplicates(spark, small_dir), expected)
