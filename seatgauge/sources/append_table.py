"""Append-only Parquet table with atomic loads."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from seatgauge.sources.files import Location
from seatgauge.sources.layout import PartitionLayout
from seatgauge.sources.schemas import to_ddl, validate_schema_match

LOAD_COLUMN = "load"
LOAD_PREFIX = f"{LOAD_COLUMN}="


class AppendTable:
    """An append-only table that commits each load atomically.

    A load is written to a staging directory that readers ignore, then renamed to ``load=<id>``. This requires a
    file system with atomic directory renames, such as HDFS or a local disk.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        layout: PartitionLayout | None = None,
    ) -> None:
        self.spark = spark
        self.name = path
        self.folder = Location(spark, path)
        self.columns = dict(columns)
        self.layout = layout

    def read(self) -> DataFrame:
        """Read all committed rows."""
        if not self.has_rows():
            return self.spark.createDataFrame([], to_ddl(self.columns)).limit(0)
        return self._reader().schema(to_ddl(self.columns)).parquet(self.folder.path)

    def read_loads(self, load_ids: Iterable[str]) -> DataFrame:
        """Read the rows of the given loads."""
        paths = [self._place_of(load_id).path for load_id in load_ids]
        return (
            self._reader().schema(to_ddl(self.columns)).parquet(*paths)
            if paths
            else self.read().limit(0)
        )

    def read_numbered(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default), including the ``load`` column.

        Requires a partition layout and numeric load IDs.
        """
        partition_schema = {LOAD_COLUMN: "bigint", self.layout.name: "string"}
        df = self.spark.read.schema(to_ddl(self.columns | partition_schema)).parquet(
            self.folder.path
        )
        return (
            df
            if partitions is None
            else df.where(F.col(self.layout.name).isin(list(partitions)))
        )

    def load_ids(self) -> list[str]:
        """Return the IDs of all committed loads."""
        return [
            name.removeprefix(LOAD_PREFIX)
            for name in self.folder.names()
            if name.startswith(LOAD_PREFIX)
        ]

    def rows_in(self, load_id: str) -> int:
        """Return the row count of a load, or 0 if it does not exist."""
        return self.read_loads([load_id]).count() if self.has_load(load_id) else 0

    def has_rows(self) -> bool:
        """Return whether anything has been loaded."""
        return any(not name.startswith(("_", ".")) for name in self.folder.names())

    def has_load(self, load_id: str) -> bool:
        """Return whether the given load has been committed."""
        return self._place_of(load_id).exists()

    def check(self) -> None:
        """Raise if the stored schema does not match the declared schema."""
        if self.has_rows():
            validate_schema_match(
                self.name, self._reader().parquet(self.folder.path).dtypes, self.columns
            )

    def append(self, batch_df: DataFrame, load_id: str | None = None) -> int:
        """Append a batch as a single load and return the number of rows written.

        The write is skipped if the batch is empty or ``load_id`` has already been committed.
        """
        validate_schema_match("the batch", batch_df.dtypes, self.columns)
        self.check()
        load_id = load_id or uuid.uuid4().hex
        if self.has_load(load_id) or batch_df.isEmpty():
            return 0
        aligned_df = batch_df.select(*self.columns)
        self.load(
            self.layout.arrange(aligned_df) if self.layout else aligned_df, load_id
        )
        return self.rows_in(load_id)

    def load(self, df: DataFrame, load_id: str) -> None:
        """Stage and commit ``df`` as is, even if empty, evaluating it only once. ``load_id`` must be unused."""
        staging_dir = self.folder / f"_draft-{uuid.uuid4().hex}"
        if self.layout:
            self.layout.write(df, staging_dir.path)
        else:
            df.write.parquet(staging_dir.path)
        staging_dir.publish_as(self._place_of(load_id))

    def _place_of(self, load_id: str) -> Location:
        return self.folder / f"{LOAD_PREFIX}{load_id}"

    def _reader(self) -> DataFrameReader:
        return self.spark.read.option("recursiveFileLookup", "true")
