"""Spark session setup, the shared working directory, and helpers that trigger Spark actions."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The inputs are highly compressed, so even a file of a few megabytes is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8
MAX_LOCAL_ROWS = 2000
MAX_SUMMARY_ROWS = 100_000
# With a few short columns, this many rows take tens of megabytes.
MAX_BROADCAST_KEYS = 500_000


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. If ``master`` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("seatgauge").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not shared_dir:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="seatgauge-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_unique_path(
    spark: SparkSession, prefix: str, parent: str | None = None
) -> str:
    """Return a unique path under ``parent``, which defaults to the shared directory."""
    return f"{parent or get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, so it is computed once and survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def collect_summary(summary: DataFrame, limit: int = MAX_SUMMARY_ROWS) -> list[Row]:
    """Collect a small summary, such as one row per country. Raise ``ValueError`` if it exceeds ``limit`` rows."""
    rows = summary.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"expected at most {limit} rows of {', '.join(summary.columns)}"
        )
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, with exact size statistics for the query planner."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def broadcast_if_small(rows: DataFrame, limit: int = MAX_SUMMARY_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow, already materialized DataFrame if it has at most ``limit`` rows."""
    return F.broadcast(rows) if rows.count() <= limit else rows


def materialize_lookup_table(rows: DataFrame, limit: int = MAX_LOCAL_ROWS) -> DataFrame:
    """Materialize a narrow lookup table. Small tables are collected and broadcast to avoid a checkpoint and count."""
    arrow_table = rows.limit(limit + 1).toArrow()
    if arrow_table.num_rows > limit:
        return broadcast_if_small(materialize(rows))
    return F.broadcast(rows.sparkSession.createDataFrame(arrow_table, rows.schema))


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    get_shared_dir(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
