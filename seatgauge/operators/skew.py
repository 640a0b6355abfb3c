"""Hot key detection and a salted join for skewed data.

Spark only splits a skewed join automatically when a partition is large in compressed bytes, and millions of
duplicate rows compress to almost nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatgauge.operators.keyed import null_safe_join, shuffle_left_join

SAMPLE_SHARE = 0.002
# A key with more rows than this is hot, and is spread over several tasks.
ROWS_PER_SALT = 50_000
# Only the hottest keys get skew handling, which bounds the broadcast size. The rest are processed normally.
MAX_HOT_KEYS = 10_000
MAX_SALTS = 4096


def sample_keys(rows: DataFrame) -> DataFrame:
    """Sample rows for hot key detection. The sample affects how rows are processed, never the result."""
    return rows.sample(SAMPLE_SHARE, seed=0)


def in_key_sample() -> Column:
    """Return a predicate that samples rows like ``sample_keys``, for use in a scan that also does other work."""
    return F.rand(0) < SAMPLE_SHARE


def find_hot_keys(sample: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hot keys in a sample from ``sample_keys``, each with its count of ``sampled`` rows.

    The keys are collected eagerly, so every consumer sees the same set and Spark plans no work for an empty one.
    """
    key_counts = sample.groupBy(*keys).agg(F.count("*").alias("sampled"))
    hot_keys = key_counts.where(
        F.col("sampled") > ROWS_PER_SALT * SAMPLE_SHARE
    ).orderBy(F.desc("sampled"))
    return sample.sparkSession.createDataFrame(
        hot_keys.limit(MAX_HOT_KEYS).toArrow(), key_counts.schema
    )


def split_by_hot_keys(rows: DataFrame, hot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into regular-key and hot-key rows without a shuffle. ``hot`` comes from ``find_hot_keys``."""
    keys = hot.drop("sampled").columns
    return null_safe_join(rows, F.broadcast(hot), keys, "anti"), null_safe_join(
        rows, F.broadcast(hot), keys, "semi"
    )


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *conditions: Column,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Left-join two large tables on ``keys`` and additional ``conditions``, salting the hot keys.

    A hot key's left rows are salted by input partition id, which is stable across task retries, and its right
    rows are replicated for each salt. Pass the left side's ``find_hot_keys`` result as ``hot`` if it is already
    available; its key columns must match or overlap ``keys``.
    """
    hot = find_hot_keys(sample_keys(left), keys) if hot is None else hot
    if hot.isEmpty():
        return shuffle_left_join(left, right, keys, *conditions)
    shared_keys = [name for name in keys if name in hot.columns]
    required_salts = F.ceil(F.sum("sampled") / (ROWS_PER_SALT * SAMPLE_SHARE))
    salt_counts = F.broadcast(
        hot.groupBy(*shared_keys).agg(
            F.least(required_salts, F.lit(MAX_SALTS)).alias("_salts")
        )
    )
    left, right = (
        null_safe_join(side, salt_counts, shared_keys, "left").fillna(1, "_salts")
        for side in (left, right)
    )
    left = left.withColumn("_salt", F.spark_partition_id() % F.col("_salts")).drop(
        "_salts"
    )
    right = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    ).drop("_salts")
    return shuffle_left_join(left, right, [*keys, "_salt"], *conditions).drop("_salt")
