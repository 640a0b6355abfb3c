"""Write-once exports. The output directory must not already exist."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

OWN_SERIES_SCHEMA = (
    "country string, route string, departure_date date, departure_time string, flight_no bigint, "
    "departure_hour bigint, data array<struct<ap:bigint,price:double,lf:double>>"
)


def export(rows: DataFrame, path: str, by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. ``by`` lists the partition columns, which must be non-null."""
    rows.write.partitionBy(*by).parquet(path)
    exported_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    # Partition paths do not distinguish empty strings from nulls, so restore the empty strings.
    fill_values = {
        name: "" for name, dtype in rows.dtypes if name in by and dtype == "string"
    }
    return (exported_df.fillna(fill_values) if fill_values else exported_df).select(
        *rows.columns
    )


def quarantine_rows(rows: DataFrame, path: str, description: str) -> int:
    """Write rejected rows to a quarantine directory, then log and return the row count."""
    row_count = export(rows.hint("rebalance"), path).count()
    log.log(
        logging.WARNING if row_count else logging.INFO,
        "set aside %d %s in %s",
        row_count,
        description,
        path,
    )
    return row_count


def write_series_json(series_df: DataFrame, path: str) -> None:
    """Write the home airline's flight series as JSON Lines, one flight per line, keeping null fields."""
    series_df.write.option("ignoreNullFields", "false").json(path)


def read_series_json(spark: SparkSession, path: str) -> DataFrame:
    """Read the home airline's flight series from JSON Lines, failing on any malformed record."""
    series_df = (
        spark.read.schema(OWN_SERIES_SCHEMA).option("mode", "FAILFAST").json(path)
    )
    is_valid = F.col("country").isNotNull() & F.col("data").isNotNull()
    validation_error = F.raise_error(
        f"{path} holds a line without a country or without data"
    )
    return series_df.withColumn(
        "data", F.when(is_valid, F.col("data")).otherwise(validation_error)
    )
