"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatgauge.llm.bloom import MAX_FILTER_BYTES, build_membership_filter
from seatgauge.operators.keyed import null_safe_join
from seatgauge.runtime import MAX_BROADCAST_KEYS, materialize, make_unique_path


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    temp_col = unique_column_name(rows, "_fields")
    rows = rows.withColumn(temp_col, struct)
    return rows.withColumns(
        {name: F.col(temp_col)[name] for name in rows.schema[temp_col].dataType.names}
    ).drop(temp_col)


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize wide rows as Parquet in the shared directory. Unlike a checkpoint, this allows column pruning."""
    path = make_unique_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def uniform(*cols: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_left_join(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join ``rows``, which may be arbitrarily skewed on ``key``, to a table with few rows per key.

    Rows are salted by ``spread_by``. The table is joined with the salts in use, so only entries for
    repeated keys are replicated, and at most once per shuffle partition.
    """
    salted_rows = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(get_shuffle_partitions(rows)))
    )
    salted_table = salted_rows.select(key, "_salt").distinct().join(table, key)
    return salted_rows.join(salted_table, [key, "_salt"], "left").drop("_salt")


def build_id_splitter(
    ids: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> Callable[[DataFrame], tuple[DataFrame, DataFrame]]:
    """Return a function splitting rows into (matched, unmatched) by a null-safe ``doc_id`` lookup in materialized ``ids``.

    Small id sets are broadcast to avoid a shuffle. For large ones, only a Bloom filter is broadcast. Rows not in the
    filter skip the shuffle and the rest are joined, so false positives cost time but do not affect the result.
    """
    num_ids = ids.count()
    might_match = None
    if num_ids > MAX_BROADCAST_KEYS:
        digest = F.unhex(
            F.sha2(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), 256)
        )
        might_match = build_membership_filter(
            ids.select(digest), num_ids, max_filter_bytes
        )(digest)

    def split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        lookup_col = unique_column_name(rows, "_id")
        lookup = ids.select(F.col("doc_id").alias(lookup_col))
        condition = F.col("doc_id").eqNullSafe(F.col(lookup_col))
        if might_match is None:
            return rows.join(F.broadcast(lookup), condition, "semi"), rows.join(
                F.broadcast(lookup), condition, "anti"
            )
        candidates = rows.where(might_match)
        non_candidates = rows.where(~might_match)
        return candidates.join(lookup, condition, "semi"), non_candidates.union(
            candidates.join(lookup, condition, "anti")
        )

    return split


def filter_kept_documents(
    documents: DataFrame,
    decisions: DataFrame,
    fingerprint: Column,
    max_filter_bytes: int,
) -> DataFrame:
    """Filter documents by materialized ``decisions`` holding each one's ``doc_id``, ``mark`` (fingerprint) and ``kept``.

    Rows are dropped by id. The expensive ``fingerprint`` is recomputed only to disambiguate a kept row that shares
    its id with a dropped one. Kept rows must be unique on (``doc_id``, ``mark``).
    """
    split_by_dropped_id = build_id_splitter(
        materialize(decisions.where("NOT kept").select("doc_id").distinct()),
        max_filter_bytes,
    )
    _, retained = split_by_dropped_id(documents)
    id_conflicts = materialize(split_by_dropped_id(decisions.where("kept"))[0])
    if not id_conflicts.count():
        return retained
    keys = ["doc_id", unique_column_name(documents, "_mark")]
    fingerprinted = build_id_splitter(id_conflicts, max_filter_bytes)(documents)[
        0
    ].withColumn(keys[1], fingerprint)
    restored = null_safe_join(
        fingerprinted, id_conflicts.select("doc_id", "mark").toDF(*keys), keys, "semi"
    ).dropDuplicates(keys)
    return retained.union(restored.drop(keys[1]))


def filter_by_digest(
    rows: DataFrame, digest: Column, decisions: DataFrame
) -> DataFrame:
    """Return the rows whose SHA-256 ``digest`` is marked ``kept`` in ``decisions``, which should be cheap to recompute.

    Suited to large kept and dropped sets: each gets a Bloom filter, and only the few rows matching both are shuffled.
    """
    kept, dropped = (
        decisions.where(F.col("kept") == is_kept).select("digest")
        for is_kept in (True, False)
    )
    counts = decisions.agg(F.count_if("kept"), F.count_if(~F.col("kept"))).first()
    maybe_kept, maybe_dropped = (
        build_membership_filter(digests, count)(digest)
        for digests, count in zip((kept, dropped), counts)
    )
    lookup_col = unique_column_name(rows, "_digest")
    verified = rows.where(maybe_dropped & maybe_kept).join(
        dropped.toDF(lookup_col).hint("merge"), digest == F.col(lookup_col), "anti"
    )
    return rows.where(~maybe_dropped).union(verified)
