"""Key-based join, window and aggregation helpers.

Sorts by key use the key's hash as the leading column. Spark sorts fastest when the first column has high
cardinality, which columns such as country and route do not.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

MAX_COPIES_PER_ROW = 10_000
# Size of the duplicate-key Bloom filter in 64-bit words, and the number of bits each key sets in its word.
BLOOM_FILTER_WORDS = 2**20
BLOOM_FILTER_HASHES = 3


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *conditions: Column,
) -> DataFrame:
    """Run an inner, left, semi or anti join with null-safe key equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), [*key_conditions, *conditions], how
    ).drop(*right_aliases.values())


def shuffle_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], *conditions: Column
) -> DataFrame:
    """Left join on ``keys`` and any extra ``conditions``. Key types must be equal, and null keys never match.

    Both sides grow with the data, so a sort-merge join is forced even if the compressed files look broadcastable.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        F.col(key) == F.col(alias) for key, alias in right_aliases.items()
    ]
    on = [
        F.xxhash64(*right_aliases) == F.xxhash64(*right_aliases.values()),
        *key_conditions,
        *conditions,
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases).hint("merge"), on, "left"
    ).drop(*right_aliases.values())


def hashed_key_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by the hash of ``keys``, followed by the keys themselves."""
    return Window.partitionBy(F.xxhash64(*keys), *keys)


def group_window(keys: Sequence[str]) -> WindowSpec:
    """Like ``hashed_key_window`` but without the hash, so a subsequent aggregation on ``keys`` avoids a shuffle.

    Keys are listed from coarse to fine, so reversing them speeds up the sort.
    """
    return Window.partitionBy(*reversed(keys))


def nest_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    output_col: str,
    join_keys: Sequence[str] = (),
) -> DataFrame:
    """Collect each key's ``fields`` into the ascending struct array ``output_col``. Each key must have few rows.

    Rows are repartitioned first because map-side aggregation gains little: the larger the table, the more a key's rows
    are scattered across input tasks, so most partial lists would have one entry. A subsequent ``shuffle_left_join`` on
    the keys, or on the subset ``join_keys`` if given, needs no extra shuffle.
    """
    entries = F.sort_array(F.collect_list(F.struct(*fields))).alias(output_col)
    join_keys = join_keys or keys
    shuffled = rows.select(*keys, *fields).repartition(
        F.xxhash64(*join_keys), *join_keys
    )
    return (
        shuffled.groupBy(F.xxhash64(*join_keys), *keys)
        .agg(entries)
        .select(*keys, output_col)
    )


def get_max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return one row per key: the one with the greatest ``order_by`` values, ranking nulls lowest.

    Spark keeps only one row per key in each map task before the shuffle, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(
        hashed_key_window(keys).orderBy(*[F.desc_nulls_last(name) for name in order_by])
    )
    return (
        rows.withColumn("_place", row_number).where(F.col("_place") == 1).drop("_place")
    )


def build_duplicate_bloom_filter(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter of duplicate keys with at most ``BLOOM_FILTER_WORDS`` rows. Only keys are shuffled."""
    # Map-side aggregation would not help because most keys are unique.
    counts = (
        rows.select(*keys)
        .repartition(*keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("_copies"))
    )
    word, mask = _bloom_word_and_mask(keys)
    return (
        counts.where(F.col("_copies") > 1)
        .groupBy(word.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str], bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with definitely unique keys and possible duplicates, without a shuffle.

    ``bloom_filter`` is the materialized result of ``build_duplicate_bloom_filter``. The false positive rate rises as
    the filter fills up. Rows with the same key always end up in the same output.
    """
    word, mask = _bloom_word_and_mask(keys)
    joined = rows.join(F.broadcast(bloom_filter), word == F.col("_word"), "left")
    is_candidate = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.where(~is_candidate).select(*rows.columns), joined.where(
        is_candidate
    ).select(*rows.columns)


def _bloom_word_and_mask(keys: Sequence[str]) -> tuple[Column, Column]:
    positions = [
        F.pmod(F.xxhash64(*keys, F.lit(seed)), F.lit(64)).cast("int")
        for seed in range(BLOOM_FILTER_HASHES)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    ]
    return F.pmod(F.xxhash64(*keys), F.lit(BLOOM_FILTER_WORDS)), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def split_large_counts(rows: DataFrame, copies: str) -> DataFrame:
    """Split ``copies`` counts above ``MAX_COPIES_PER_ROW`` across several rows. Rows with a count of 0 are dropped."""
    remaining = F.explode(F.sequence(copies, F.lit(1), F.lit(-MAX_COPIES_PER_ROW)))
    chunks = rows.where(F.col(copies) > 0).withColumn(copies, remaining)
    return chunks.withColumn(copies, F.least(copies, F.lit(MAX_COPIES_PER_ROW)))


def repeated(rows: DataFrame, copies: str) -> DataFrame:
    """Replicate each row by its ``copies`` column and drop that column. Large counts are split to bound array size."""
    return (
        split_large_counts(rows, copies)
        .withColumn(copies, F.explode(F.sequence(F.lit(1), copies)))
        .drop(copies)
    )


def repeated_by_many_tasks(rows: DataFrame, copies: str) -> DataFrame:
    """Like ``repeated``, but split large counts into chunks and repartition them across tasks first.

    Other rows are not shuffled. The input is scanned twice.
    """
    is_large = F.col(copies) > MAX_COPIES_PER_ROW
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    chunks = split_large_counts(rows.where(is_large), copies).repartition(
        num_partitions
    )
    return repeated(rows.where(~is_large).union(chunks), copies)


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but evaluate each expression only once.

    Spark inlines a regular column's expression into every downstream filter on it, but never inlines a generator.
    """
    values = F.struct(*[value.alias(name) for name, value in columns.items()])
    return rows.select(
        *[name for name in rows.columns if name not in columns],
        F.inline(F.array(values)),
    )
