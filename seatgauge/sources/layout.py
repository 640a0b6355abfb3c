"""Partition layouts for stored tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAINS = ("day", "week", "month")


@dataclass(frozen=True)
class PartitionLayout:
    """A partitioning scheme that maps each row to a ``<name>=<label>`` directory.

    The partition value is derived and the source columns stay in the data files, so their values never have to
    round-trip through a directory name. Finer partitioning reads less data for small updates but creates more files.
    """

    name: str
    label_sql: str

    @classmethod
    def by_text(cls, column: str) -> PartitionLayout:
        """Partition by a short string column, such as a country code."""
        return cls(
            f"by_{column}",
            f"regexp_replace(coalesce(nullif({column}, ''), 'none'), '[^A-Za-z0-9]', '-')",
        )

    @classmethod
    def by_date(cls, column: str, grain: str) -> PartitionLayout:
        """Partition by a date column truncated to the day, week or month."""
        return cls._by_period(column.removesuffix("_date"), column, grain)

    @classmethod
    def by_instant(cls, column: str, grain: str) -> PartitionLayout:
        """Partition by a timestamp's UTC day, week or month, so partitions do not depend on the session time zone."""
        return cls._by_period(
            column,
            f"date_from_unix_date(int(floor(unix_seconds({column}) / 86400)))",
            grain,
        )

    @classmethod
    def _by_period(cls, base_name: str, date_sql: str, grain: str) -> PartitionLayout:
        if grain not in GRAINS:
            raise ValueError(f"grain must be one of {', '.join(GRAINS)}")
        period_start_sql = (
            date_sql if grain == "day" else f"trunc({date_sql}, '{grain}')"
        )
        return cls(
            f"by_{base_name}_{grain}", f"coalesce(string({period_start_sql}), 'none')"
        )

    def then(self, inner: PartitionLayout) -> PartitionLayout:
        """Return a composite layout that subpartitions this one by ``inner``."""
        name = f"{self.name}_and_{inner.name.removeprefix('by_')}"
        return PartitionLayout(
            name, f"concat({self.label_sql}, '_', {inner.label_sql})"
        )

    @property
    def label(self) -> Column:
        """The column expression for each row's partition value."""
        return F.expr(self.label_sql)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance rows for writing, splitting large partitions across tasks and keeping each small one in one task."""
        return (
            df.withColumn(self.name, self.label)
            .hint("rebalance", self.name)
            .drop(self.name)
        )

    def write(self, df: DataFrame, path: str) -> None:
        """Write partitioned Parquet to a new directory. Each task writes one file per partition it has rows for."""
        df.withColumn(self.name, self.label).write.partitionBy(self.name).parquet(path)
