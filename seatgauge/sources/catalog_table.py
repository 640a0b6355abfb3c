"""Append-only table in the Spark session catalog."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatgauge.runtime import get_shared_dir
from seatgauge.sources.files import Location
from seatgauge.sources.schemas import SchemaMismatch, to_ddl, validate_schema_match

LOAD_ID_COLUMN = "load_id"


class CatalogTable:
    """The equivalent of ``AppendTable`` for a catalog table addressed as ``database.table``.

    A missing table is created in the session's default format with all ``columns`` plus ``load_id``. The schema of an
    existing table is never altered. Columns are matched by name; the ``optional`` columns and ``load_id`` may be
    missing, and any extra columns get their default values. Each load is a single insert, so atomicity depends on the
    table format. A failed load adds no rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        columns: Mapping[str, str],
        optional: Collection[str] = (),
    ) -> None:
        self.spark = spark
        self.name = name
        self.columns = dict(columns)
        self._known = {**columns, LOAD_ID_COLUMN: "string"}
        self._optional = {*optional, LOAD_ID_COLUMN}
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(?) ({to_ddl(self._known)})", [name]
        )

    @property
    def remembers_loads(self) -> bool:
        """Whether the table has a load ID column for tracking loads."""
        return LOAD_ID_COLUMN in self._stored()

    @property
    def folder(self) -> Location:
        """Directory for auxiliary job files: the table location, or a subdirectory of the shared directory if unset."""
        details = dict(
            row[:2]
            for row in self.spark.sql(
                "DESCRIBE EXTENDED IDENTIFIER(?)", [self.name]
            ).collect()
        )
        return Location(
            self.spark,
            details.get("Location") or f"{get_shared_dir(self.spark)}/{self.name}",
        )

    def check(self) -> None:
        """Raise if the stored table is missing a required column or has the wrong type for a declared column."""
        actual = self._stored()
        expected = {
            name: dtype
            for name, dtype in self._known.items()
            if name in actual or name not in self._optional
        }
        if not expected.items() <= actual.items():
            raise SchemaMismatch(
                f"{self.name} has the columns {to_ddl(actual)}; expected {to_ddl(expected)}"
            )

    def read(self) -> DataFrame:
        """Read all rows, filling missing optional columns with nulls."""
        stored_schema = self._stored()
        null_cols = {
            name: F.lit(None).cast(dtype)
            for name, dtype in self.columns.items()
            if name not in stored_schema
        }
        return self.spark.table(self.name).withColumns(null_cols).select(*self.columns)

    def has_load(self, load_id: str) -> bool:
        """Return whether the table contains the given load. Always False if it has no load ID column."""
        return (
            self.remembers_loads
            and not self.spark.table(self.name)
            .where(F.col(LOAD_ID_COLUMN) == load_id)
            .isEmpty()
        )

    def append(self, batch_df: DataFrame, load_id: str | None = None) -> int:
        """Append a batch as a single load and return the number of rows written.

        The write is skipped if the batch is empty or ``load_id`` is already recorded in the table.
        """
        validate_schema_match("the batch", batch_df.dtypes, self.columns)
        self.check()
        if load_id and self.has_load(load_id) or not (row_count := batch_df.count()):
            return 0
        load_df = batch_df.withColumn(
            LOAD_ID_COLUMN, F.lit(load_id or uuid.uuid4().hex)
        )
        df = load_df.select(*[name for name in self._stored() if name in self._known])
        self.spark.sql(
            "INSERT INTO IDENTIFIER(:target) BY NAME SELECT * FROM {rows}",
            {"target": self.name},
            rows=df,
        )
        return row_count

    def _stored(self) -> dict[str, str]:
        return {
            name.lower(): dtype for name, dtype in self.spark.table(self.name).dtypes
        }
