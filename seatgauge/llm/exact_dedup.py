"""Two-pass exact deduplication that shuffles only candidate duplicates.

Texts are duplicates if they match after removing ASCII whitespace; null, empty and blank texts all match. The
first pass builds a Bloom filter of duplicate digests. In the second, rows not in the filter skip the shuffle, and
the rest are grouped by their full digest, so false positives cost time but do not affect the result.

Each duplicate group keeps the row with the longest text, breaking ties by smallest id with nulls
last. If that row is itself duplicated, one copy is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatgauge.llm.bloom import MAX_FILTER_BYTES, build_duplicate_filter
from seatgauge.llm.frames import filter_kept_documents, salted_left_join
from seatgauge.llm.text import WHITESPACE
from seatgauge.runtime import materialize


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of ``text`` with whitespace removed."""
    normalized = F.coalesce("text", F.lit(""))
    for character in WHITESPACE:
        normalized = F.replace(normalized, F.lit(character))
    return F.unhex(F.sha2(normalized, 256))


def exact_duplicate_groups(
    documents: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return each input row's ``doc_id``, ``keep_id`` (its group's retained id), ``group_size``, ``kept`` and ``digest``."""
    return _group_by_digest(documents, max_filter_bytes).drop("shortness")


def drop_exact_duplicates(
    documents: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Keep one row per distinct text, with all its columns. Texts are hashed once, then duplicates are dropped by id."""
    fingerprint = F.struct(text_digest().alias("digest"), _negative_text_length())
    decisions = _group_by_digest(documents, max_filter_bytes).selectExpr(
        "doc_id", "struct(digest, shortness) AS mark", "kept"
    )
    return filter_kept_documents(
        documents, materialize(decisions), fingerprint, max_filter_bytes
    )


def _group_by_digest(documents: DataFrame, max_filter_bytes: int) -> DataFrame:
    sort_key = F.struct(
        _negative_text_length(),
        F.isnull("doc_id"),
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
    )
    hashed = materialize(
        documents.select(text_digest().alias("digest"), sort_key.alias("rank"))
    )
    maybe_duplicate = build_duplicate_filter(
        hashed.select("digest"), hashed.count(), max_filter_bytes
    )(F.col("digest"))

    candidates = materialize(hashed.where(maybe_duplicate))
    groups = candidates.groupBy("digest").agg(
        F.min("rank").alias("best"), F.count("*").alias("group_size")
    )
    singletons = hashed.where(~maybe_duplicate).withColumns(
        {"best": F.col("rank"), "group_size": F.lit(1).cast("long")}
    )
    return singletons.unionByName(
        salted_left_join(candidates, groups, "digest", spread_by="rank.row")
    ).select(
        "rank.doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("rank.row") == F.col("best.row")).alias("kept"),
        "digest",
        "rank.shortness",
    )


def _negative_text_length() -> Column:
    return (-F.coalesce(F.length("text"), F.lit(0))).alias("shortness")
