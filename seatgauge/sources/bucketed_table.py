"""Catalog table bucketed by a join key, so that joins on that key avoid a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatgauge.sources.catalog_table import LOAD_ID_COLUMN


class OtherLoads(RuntimeError):
    """Raised when a compacted table's loads do not match those of its source."""


@dataclass(frozen=True)
class BucketedTable:
    """An append-only table, bucketed and sorted by ``key``, that tracks loads by ID.

    Each bucket is read by a single task, so set ``buckets`` to target a few hundred megabytes per bucket. Spark rejects
    appends to an existing table with a different key or bucket count; to add buckets, compact into a new table.
    """

    spark: SparkSession
    name: str
    key: Sequence[str]
    buckets: int

    def read(self) -> DataFrame:
        """Read all rows, without the load ID column."""
        return self.spark.table(self.name).drop(LOAD_ID_COLUMN)

    def has_load(self, load_id: str) -> bool:
        """Return whether the table contains the given load."""
        exists = self.spark.catalog.tableExists(self.name)
        return (
            exists
            and not self.spark.table(self.name)
            .where(F.col(LOAD_ID_COLUMN) == load_id)
            .isEmpty()
        )

    def append(self, batch_df: DataFrame, load_id: str) -> None:
        """Append a batch as one file per bucket, unless ``load_id`` already exists. Creates the table if needed."""
        if not self.has_load(load_id):
            self._write(batch_df.withColumn(LOAD_ID_COLUMN, F.lit(load_id)), "append")

    def compact_from(self, source: str) -> None:
        """Compact the bucketed table ``source`` into this one, merging per-load files into one file per bucket.

        Load IDs are preserved, so replayed loads are still skipped. If this table already exists, it is not modified.
        Raises ``OtherLoads`` if the per-load row counts differ from the source.
        """
        if not self.spark.catalog.tableExists(self.name):
            self._write(self.spark.table(source), "errorifexists")
        expected, actual = (
            self.spark.table(name).groupBy(LOAD_ID_COLUMN).count()
            for name in (source, self.name)
        )
        diff_df = (
            expected.union(actual)
            .groupBy(*actual.columns)
            .agg(F.count("*").alias("sides"))
            .where("sides < 2")
        )
        if not diff_df.isEmpty():
            raise OtherLoads(f"{self.name} does not hold the loads of {source}")

    def _write(self, df: DataFrame, mode: str) -> None:
        writer = df.repartition(self.buckets, *self.key).write.format("parquet")
        writer.bucketBy(self.buckets, *self.key).sortBy(*self.key).mode(
            mode
        ).saveAsTable(self.name)
