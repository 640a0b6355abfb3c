"""Ingest raw fare deliveries into a typed table, with row count reconciliation."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatgauge.runtime import run_concurrently, materialize
from seatgauge.sources.append_table import AppendTable
from seatgauge.sources.json_records import (
    EXTRAS_TYPE,
    LOADED,
    profile_schema_drift,
    parse_json_records,
)
from seatgauge.sources.schemas import FARE_QUOTES_SCHEMA

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = ("quote_id", "country", "loaded_at")
QUOTES_SCHEMA = {**FARE_QUOTES_SCHEMA, "extras": EXTRAS_TYPE}
QUARANTINE_SCHEMA = {
    "status": "string",
    "bad_field": "string",
    "quote_id": "bigint",
    "file": "string",
    "raw": "string",
}
# Retries are stored under the id <load id><RETRY_MARKER><retry number>.
RETRY_MARKER = ".retry-"


class RowCountMismatchError(RuntimeError):
    """Raised when a load's row count differs from the line count of its delivery."""


class NothingQuarantined(LookupError):
    """Raised when no lines were ever quarantined for a load."""


@dataclass(frozen=True)
class IngestionResult:
    """Total, loaded and quarantined line counts for a delivery."""

    lines: int
    loaded: int
    quarantined: int


def read_delivery_lines(spark: SparkSession, source_path: str) -> DataFrame:
    """Recursively read all files in a directory, returning ``file`` and ``raw`` for each line."""
    text_df = spark.read.option("recursiveFileLookup", "true").text(source_path)
    return text_df.select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("raw")
    )


def detect_delivery_drift(spark: SparkSession, source_path: str) -> DataFrame:
    """Report added, missing and retyped fields, with counts and first and last occurrence. Nothing is loaded.

    Ingestion silently loads a renamed price field as a null plus an entry in ``extras``. This report shows it as one
    missing and one added field.
    """
    return profile_schema_drift(
        read_delivery_lines(spark, source_path), FARE_QUOTES_SCHEMA, "loaded_at"
    )


class FareIngestor:
    """Loads valid lines into ``quotes``, keeping unknown fields in ``extras``, and invalid lines into ``quarantine``.

    ``aliases`` maps alternative source field names to column names, e.g. ``{"fare": "price_exc"}``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, aliases: Mapping[str, str] | None = None
    ) -> None:
        self.spark = spark
        self.aliases = aliases
        self.quotes = AppendTable(spark, f"{folder}/quotes", QUOTES_SCHEMA)
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)

    def ingest(self, source_path: str, load_id: str) -> IngestionResult:
        """Load all JSON Lines files in a directory. Each line is parsed once, without a shuffle.

        Idempotent per ``load_id``: rerunning completes an interrupted load and leaves a finished one unchanged. The
        row counts of both tables for that id must add up to the number of lines read.
        """
        if RETRY_MARKER in load_id:
            raise ValueError(f"a load id must not contain '{RETRY_MARKER}'")
        lines = read_delivery_lines(self.spark, source_path)
        valid_df, invalid_df = self._judged(lines)
        write_tasks = partial(
            _append_and_count, self.quotes, valid_df, load_id
        ), partial(_append_and_count, self.quarantine, invalid_df, load_id)
        return _validate_row_counts(
            IngestionResult(*run_concurrently(self.spark, [lines.count, *write_tasks])),
            load_id,
            source_path,
        )

    def retry(self, load_id: str) -> IngestionResult:
        """Reprocess a load's quarantined lines with the current aliases. The source files are not needed.

        Lines that are now valid are loaded. The rest are written as a new quarantine load, even if empty, which
        supersedes the previous one. To complete an interrupted retry, rerun it with the same aliases.
        """
        retry_count, previous_id = self._latest_attempts().get(load_id, (0, None))
        if previous_id is None:
            raise NothingQuarantined(
                f"{self.quarantine.name} holds no lines of the load {load_id}"
            )
        attempt_id = f"{load_id}{RETRY_MARKER}{retry_count + 1}"
        lines = self.quarantine.read_loads([previous_id]).select("file", "raw")
        valid_df, invalid_df = self._judged(lines)
        result = _validate_row_counts(
            IngestionResult(
                lines.count(),
                _append_and_count(self.quotes, valid_df, attempt_id),
                invalid_df.count(),
            ),
            attempt_id,
            previous_id,
        )
        self.quarantine.load(invalid_df, attempt_id)
        return result

    def still_quarantined(self) -> DataFrame:
        """Return the lines that remain quarantined after all retries, each with its latest rejection reason."""
        return self.quarantine.read_loads(
            attempt_id for _, attempt_id in self._latest_attempts().values()
        )

    def outcomes(self) -> DataFrame:
        """Return one row per line across both tables, with its ``status``, ``bad_field`` and stored values."""
        loaded_df = self.quotes.read().withColumn("status", F.lit(LOADED))
        combined_df = loaded_df.unionByName(
            self.still_quarantined(), allowMissingColumns=True
        )
        return combined_df.select("status", "bad_field", *QUOTES_SCHEMA)

    def _judged(self, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Parse the lines and split them into valid quotes and rows to quarantine."""
        is_loaded = F.col("status") == LOADED
        quarantine_cols = {
            name: F.when(~is_loaded, F.col(name)) for name in lines.columns
        }
        records = materialize(
            parse_json_records(
                lines, FARE_QUOTES_SCHEMA, REQUIRED_COLUMNS, self.aliases
            ).withColumns(quarantine_cols)
        )
        return records.where(is_loaded).select(*QUOTES_SCHEMA), records.where(
            ~is_loaded
        ).select(*QUARANTINE_SCHEMA)

    def _latest_attempts(self) -> dict[str, tuple[int, str]]:
        """Map each load with quarantined lines to its retry count and latest attempt id."""
        id_parts = {
            attempt_id: attempt_id.partition(RETRY_MARKER)
            for attempt_id in self.quarantine.load_ids()
        }
        return dict(
            sorted(
                (load_id, (int(retry_number or 0), attempt_id))
                for attempt_id, (load_id, _, retry_number) in id_parts.items()
            )
        )


def _append_and_count(table: AppendTable, rows: DataFrame, load_id: str) -> int:
    return table.append(rows, load_id) or table.rows_in(load_id)


def _validate_row_counts(
    result: IngestionResult, load_id: str, source: str
) -> IngestionResult:
    if result.loaded + result.quarantined != result.lines:
        raise RowCountMismatchError(
            f"load {load_id} does not add up to the lines of {source}: {result}"
        )
    level = logging.WARNING if result.quarantined else logging.INFO
    log.log(
        level,
        "%s: loaded %d lines and quarantined %d",
        source,
        result.loaded,
        result.quarantined,
    )
    return result
