"""Merge-on-read table backed by an append-only Parquet change log."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from seatgauge.operators.keyed import null_safe_join
from seatgauge.runtime import (
    MAX_BROADCAST_KEYS,
    broadcast_if_small,
    collect_summary,
    materialize,
    create_local_df,
)
from seatgauge.sources.append_table import LOAD_COLUMN, AppendTable
from seatgauge.sources.files import Location
from seatgauge.sources.layout import PartitionLayout
from seatgauge.sources.schemas import SchemaMismatch, to_ddl, validate_schema_match

DELETED = "deleted"


class ChangeLog:
    """A log of numbered batches, each stored as an ``AppendTable`` load. A key's latest batch holds its current rows.

    Deletes are recorded as tombstone rows flagged ``deleted``. With an empty ``key``, the table is append-only. The key
    must determine a row's partition in ``layout``. If ``columns`` is given, the table reads as empty before the first
    write; otherwise the schema is inferred from the first batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        layout: PartitionLayout,
        columns: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Location(spark, path)
        self.key = list(key)
        self.layout = layout
        self._declaration = self.folder / "table.json"
        if self._declaration.exists():
            metadata = self._declaration.read_json()
            if (metadata["layout"][0], metadata["key"]) != (layout.name, self.key):
                raise ValueError(
                    f"{path} is laid out {metadata['layout'][0]} and keyed by {metadata['key']}"
                )
            columns = metadata["columns"]
        self._columns = dict(columns or {})
        self.batches = sorted(map(int, self._loads().load_ids()))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> ChangeLog:
        """Open an existing table using the key and partition layout stored in its metadata."""
        metadata = (Location(spark, path) / "table.json").read_json()
        return cls(spark, path, metadata["key"], PartitionLayout(*metadata["layout"]))

    @property
    def last_batch(self) -> int:
        """The latest batch ID, or -1 if no batch has been written."""
        return max(self.batches, default=-1)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current rows for the given partition values (all partitions by default)."""
        return self._current(partitions, lambda rows: rows)

    def read_unchanged(self, batch: int) -> DataFrame:
        """Read the rows that were current as of ``batch`` and have not been replaced or deleted since."""
        return self._current(None, lambda rows: rows, batch)

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows matching the materialized ``keys_df``, scanning only those keys' partitions."""
        partition_counts = self.partitions_of(keys_df)
        lookup_df = (
            F.broadcast(keys_df)
            if sum(partition_counts.values()) <= MAX_BROADCAST_KEYS
            else keys_df
        )
        return self._current(
            partition_counts,
            lambda rows: null_safe_join(rows, lookup_df, keys_df.columns, "semi"),
        )

    def partitions_of(self, rows: DataFrame) -> dict[str, int]:
        """Count ``rows`` by partition value."""
        return dict(collect_summary(rows.groupBy(self.layout.label).count()))

    def write(
        self,
        rows: DataFrame,
        removed: DataFrame | None = None,
        batch: int | None = None,
    ) -> None:
        """Atomically append a batch that upserts ``rows`` by key and deletes the keys in ``removed``.

        The write is skipped if ``batch`` is at or below the latest batch ID, which makes streaming replays idempotent.
        If ``batch`` is omitted, the next ID is used, and the write fails if a concurrent writer commits it first.
        """
        self.write_arranged(self.layout.arrange(rows), removed, batch)

    def write_arranged(
        self,
        rows: DataFrame,
        removed: DataFrame | None = None,
        batch: int | None = None,
    ) -> None:
        """Like ``write``, but skip the shuffle for rows that are already partitioned by the layout."""
        if self.has_reached(batch):
            return
        self._columns = self._columns or dict(rows.dtypes)
        validate_schema_match("the change", rows.dtypes, self._columns)
        changes_df = rows.withColumn(DELETED, F.lit(False))
        if removed is not None:
            if sorted(removed.columns) != sorted(self.key):
                raise SchemaMismatch(
                    f"rows of this table are removed by {', '.join(self.key)}"
                )
            tombstones_df = self.layout.arrange(removed).withColumn(
                DELETED, F.lit(True)
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        if not self._declaration.exists():
            layout = [self.layout.name, self.layout.label_sql]
            self._declaration.write_json(
                {"key": self.key, "layout": layout, "columns": self._columns}
            )
        batch_id = self.last_batch + 1 if batch is None else batch
        self._loads().load(changes_df, str(batch_id))
        self.batches = [*self.batches, batch_id]

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: int | None = None,
    ) -> None:
        """Upsert ``changes``, using ``combine`` to merge them with the current rows for the same keys."""
        if not self.batches:
            self.write(combine(changes), batch=batch)
        elif not self.has_reached(batch):
            changes = materialize(combine(changes))
            self.write(
                combine(self.read_keys(changes.select(*self.key)).unionByName(changes)),
                batch=batch,
            )

    def has_reached(self, batch: int | None) -> bool:
        """Return whether this batch or a later one has been committed."""
        return batch is not None and batch <= self.last_batch

    def compact_into(self, path: str) -> ChangeLog:
        """Write the current rows to a new table as one batch with the latest batch ID. The source is not modified."""
        compacted = ChangeLog(self.spark, path, self.key, self.layout, self._columns)
        if compacted.batches:
            raise FileExistsError(f"{path} already holds a table")
        compacted.write(self.read(), batch=self.last_batch)
        return compacted

    def _loads(self) -> AppendTable:
        log_schema = self._columns | {DELETED: "boolean"}
        return AppendTable(
            self.spark, (self.folder / "changes").path, log_schema, self.layout
        )

    def _current(
        self,
        partitions: Iterable[str] | None,
        filter_fn: Callable[[DataFrame], DataFrame],
        max_batch: int | None = None,
    ) -> DataFrame:
        """Resolve the change log to its current rows.

        Only partitions written by multiple batches need a join, and that join shuffles only if the batches after each
        partition's first contain too many keys to broadcast.
        """
        if not self._columns:
            raise FileNotFoundError(f"no table at {self.folder.path}")
        if not (batches := self.batches):
            return create_local_df(self.spark, [], to_ddl(self._columns))
        log_df = (
            self._loads()
            .read_numbered(partitions)
            .where(F.col(LOAD_COLUMN) <= batches[-1])
        )
        df = log_df.where(~F.col(DELETED))
        partition_col = F.col(self.layout.name)
        if max_batch is not None:
            df = df.where(F.col(LOAD_COLUMN) <= max_batch)
        if (
            not self.key
            or len(batches) == 1
            or not (updated_partitions := self._revised_partitions(log_df))
        ):
            return filter_fn(df).select(*self._columns)

        labels, first_batches, update_counts = map(list, zip(*updated_partitions))
        updates_df = log_df.where(
            F.col(LOAD_COLUMN)
            > F.map_from_arrays(F.lit(labels), F.lit(first_batches))[partition_col]
        )
        latest_df = (
            filter_fn(updates_df)
            .groupBy(*self.key)
            .agg(F.max(LOAD_COLUMN).alias("_latest"))
        )
        can_broadcast = sum(update_counts) <= MAX_BROADCAST_KEYS
        lookup_df = (
            F.broadcast(latest_df)
            if can_broadcast
            else broadcast_if_small(latest_df, MAX_BROADCAST_KEYS)
        )
        is_stale = F.col(LOAD_COLUMN) < F.col("_latest")
        current_df = null_safe_join(
            filter_fn(df.where(partition_col.isin(labels))),
            lookup_df,
            self.key,
            "anti",
            is_stale,
        )
        return (
            filter_fn(df.where(~partition_col.isin(labels)))
            .union(current_df)
            .select(*self._columns)
        )

    def _revised_partitions(self, log_df: DataFrame) -> list[Row]:
        """Return (partition value, first batch ID, row count of later batches) for each multi-batch partition."""
        counts_by_partition = (
            log_df.groupBy(self.layout.name, LOAD_COLUMN)
            .count()
            .groupBy(self.layout.name)
        )
        update_count = (F.sum("count") - F.min_by("count", LOAD_COLUMN)).alias(
            "later_rows"
        )
        return collect_summary(
            counts_by_partition.agg(F.min(LOAD_COLUMN), update_count).where(
                "later_rows > 0"
            )
        )
