"""Streaming ingestion and monitoring of the fare feed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatgauge.operators.keyed import null_safe_join
from seatgauge.reports import feed_quality
from seatgauge.runtime import MAX_BROADCAST_KEYS, collect_summary, materialize
from seatgauge.sources.append_table import AppendTable
from seatgauge.sources.change_log import ChangeLog
from seatgauge.sources.inputs import Inputs
from seatgauge.sources.layout import PartitionLayout
from seatgauge.sources.schemas import FARE_QUOTES_SCHEMA, QUOTE_CONTENT_COLUMNS
from seatgauge.streaming.live_table import Feed, LiveTable


def quote_versions(inputs: Inputs, folder: str) -> LiveTable:
    """Store each quote version once, deduplicating redeliveries regardless of how late they arrive."""
    table = AppendTable(
        inputs.spark,
        f"{folder}/quotes",
        FARE_QUOTES_SCHEMA,
        PartitionLayout.by_text("country"),
    )

    def apply_batch(quotes: DataFrame, batch_id: int) -> None:
        versions = materialize(
            quotes.groupBy(*QUOTE_CONTENT_COLUMNS).agg(
                F.min("loaded_at").alias("loaded_at")
            )
        )
        new_versions = (
            materialize(_filter_new_versions(versions, table))
            if table.has_rows()
            else versions
        )
        table.append(new_versions, f"batch-{batch_id}")

    return LiveTable(
        folder, {"fare_feed": Feed(inputs.stream("fare_feed"), apply_batch)}, table.read
    )


def count_quote_versions(versions: DataFrame) -> DataFrame:
    """Count stored ``versions`` and distinct ``quotes`` per country, source and observation date."""
    counts = F.count("*").alias("versions"), F.count_distinct("quote_id").alias(
        "quotes"
    )
    return versions.groupBy("country", "source", "observation_date").agg(*counts)


def feed_volume(inputs: Inputs, folder: str, grain: str = "week") -> LiveTable:
    """Count each source's quotes, nonstop quotes and priced legs in a one-day sliding window to detect collector failures."""
    volumes = feed_quality.compute_quote_volumes(inputs.stream("fare_feed"))
    layout = PartitionLayout.by_instant("window_start", grain)
    key = ["country", "source", "window_start"]
    return _build_summary_table(
        volumes,
        folder,
        layout,
        key,
        feed_quality.sliding_volumes,
        feed_quality.add_volumes,
    )


def delivery_sessions(inputs: Inputs, folder: str) -> LiveTable:
    """Sessionize each source's rows into deliveries. An out-of-order row may merge two sessions."""
    events = inputs.stream("fare_feed").select(
        "country", "source", "loaded_at", "observation_date"
    )
    layout = PartitionLayout.by_text("country")
    key = ["country", "source"]
    return _build_summary_table(
        events,
        folder,
        layout,
        key,
        feed_quality.delivery_fragments,
        feed_quality.unite_deliveries,
    )


def _filter_new_versions(versions: DataFrame, table: AppendTable) -> DataFrame:
    """Return the quote versions that are not yet stored.

    Duplicates share a quote ID and observation date, so only matching files and rows need a full comparison.
    """
    counts_by_date = dict(collect_summary(versions.groupBy("observation_date").count()))
    date_col = F.col("observation_date")
    stored = table.read().where(
        date_col.isin([day for day in counts_by_date if day])
        | (date_col.isNull() & (None in counts_by_date))
    )
    if sum(counts_by_date.values()) <= MAX_BROADCAST_KEYS:
        stored = stored.join(
            F.broadcast(versions.select("quote_id")), "quote_id", "semi"
        )
    return null_safe_join(versions, stored, QUOTE_CONTENT_COLUMNS, "anti")


def _build_summary_table(
    stream_df: DataFrame,
    folder: str,
    layout: PartitionLayout,
    key: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
) -> LiveTable:
    table = ChangeLog(
        stream_df.sparkSession,
        f"{folder}/summary",
        key,
        layout,
        dict(aggregate(stream_df).dtypes),
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(aggregate(batch_df), combine, batch_id)

    return LiveTable(folder, {"fare_feed": Feed(stream_df, apply_batch)}, table.read)
