"""Inactivity alarms for fare sources, using keyed state with event-time timeouts.

An inactive source sends no rows to trigger processing, so each source sets a timeout against the watermark, which is
the maximum ``loaded_at`` across the feed. Its state holds the start and end times of its activity *sessions*, within
which no gap exceeds the inactivity timeout. A source has at most one more session than alarms, regardless of row count,
and this is enough state for an arbitrarily late row to shorten, split or retract a gap.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from seatgauge.functions.flights import serialize_key
from seatgauge.runtime import materialize, register_module_by_value
from seatgauge.sources.change_log import ChangeLog
from seatgauge.sources.files import Location
from seatgauge.sources.inputs import Inputs
from seatgauge.sources.layout import PartitionLayout
from seatgauge.streaming.live_table import Feed, LiveTable

register_module_by_value(__name__)

INACTIVITY_TIMEOUT = timedelta(hours=30)
SOURCE_KEY = ("country", "source")
# Epoch microseconds (year 2255). The watermark is clamped between 1970 and this value so outliers cannot overflow it.
MAX_EVENT_TIME = 9 * 10**15

_SESSION_SCHEMA = "watched string, first bigint, last bigint"
_STATE_SCHEMA = "firsts array<bigint>, lasts array<bigint>, is_silent boolean"


def silence_alarms(
    inputs: Inputs, folder: str, allowed_silence: timedelta = INACTIVITY_TIMEOUT
) -> LiveTable:
    """Maintain one alarm for each gap longer than ``allowed_silence``, per country and source.

    Each alarm has ``last_heard_at``, ``alarm_at`` and ``resumed_at``, which is null while the source is still inactive.
    Monitoring starts with a source's first row, and null is treated as a separate source.
    """
    allowed = allowed_silence // timedelta(microseconds=1)
    if allowed < 1:
        raise ValueError("the allowed silence must be positive")
    quotes = inputs.stream("fare_feed").dropna(subset=["loaded_at"])
    events = quotes.select(
        serialize_key(SOURCE_KEY).alias("watched"),
        F.unix_micros("loaded_at").alias("at"),
    )
    sessions = events.mapInArrow(
        partial(_preaggregate_sessions, allowed=allowed), _SESSION_SCHEMA
    )
    watermarked = _with_watermark(
        sessions.union(
            _create_startup_stream(Location(inputs.spark, folder) / "starts")
        )
    )
    state_updates = watermarked.groupBy("watched").applyInPandasWithState(
        partial(_update_source_state, allowed),
        f"watched string, {_STATE_SCHEMA}",
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    key = F.from_json("watched", "array<string>")
    source_states = state_updates.withColumns(
        {name: key[index] for index, name in enumerate(SOURCE_KEY)}
    )
    schema = dict(_build_alarms(source_states, allowed).dtypes)
    table = ChangeLog(
        inputs.spark,
        f"{folder}/alarms",
        SOURCE_KEY,
        PartitionLayout.by_text("country"),
        schema,
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating a batch commits its state, so materialize it exactly once, even if the table already has the batch.
        batch_df = materialize(batch_df)
        if not batch_df.isEmpty():
            table.write(
                _build_alarms(batch_df, allowed), batch_df.select(*SOURCE_KEY), batch_id
            )

    return LiveTable(
        folder, {"fare_feed": Feed(source_states, apply_batch)}, table.read
    )


def _preaggregate_sessions(
    batches: Iterator[pa.RecordBatch], allowed: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate events into time buckets before the shuffle. A gap within one bucket cannot exceed the timeout."""
    for batch in batches:
        bucketed = pa.table(batch).append_column(
            "period", pa.array(batch["at"].to_numpy() // allowed)
        )
        bounds = bucketed.group_by(["watched", "period"], use_threads=False).aggregate(
            [("at", "min"), ("at", "max")]
        )
        yield from pa.table(
            dict(
                watched=bounds["watched"], first=bounds["at_min"], last=bounds["at_max"]
            )
        ).to_batches()


def _create_startup_stream(marker_dir: Location) -> DataFrame:
    """Create a stream that triggers a micro-batch on every job start, even without new quotes.

    Timeouts fire in the batch after the one that advances the watermark, and the job may have stopped between the two.
    """
    (marker_dir / f"{uuid.uuid4().hex}.json").write_json([])
    return marker_dir.spark.readStream.schema(_SESSION_SCHEMA).json(marker_dir.path)


def _with_watermark(sessions: DataFrame) -> DataFrame:
    """Advance the watermark from session end times without dropping late rows.

    Each row is duplicated: the copy with an event time advances the watermark, and only the copy with a null event time
    is kept, since it is never considered late. Watermarks have millisecond precision, so microsecond values are passed
    as milliseconds to keep them exact.
    """
    event_time = F.timestamp_millis(
        F.least(F.greatest("last", F.lit(0)), F.lit(MAX_EVENT_TIME))
    )
    event_times = F.explode(F.array(event_time, F.lit(None)))
    return (
        sessions.withColumn("tick", event_times)
        .withWatermark("tick", "0 seconds")
        .where(F.col("tick").isNull())
    )


def _merge_sessions(
    sessions: Iterable[tuple[int, int]], allowed: int
) -> tuple[list[int], list[int]]:
    """Merge sessions at most ``allowed`` microseconds apart and return their start and end times."""
    starts, ends = [], []
    for start, end in sorted(sessions):
        if ends and start - ends[-1] <= allowed:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def _update_source_state(
    allowed: int, key: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update one source's state from new sessions or a timeout, and emit it if its alarms have changed."""

    def get_gaps(starts: list[int], ends: list[int], is_silent: bool) -> list[tuple]:
        return list(zip(ends, [*starts[1:], None] if is_silent else starts[1:]))

    starts, ends, _ = previous_state = state.getOption or ([], [], False)
    if not state.hasTimedOut:
        for pdf in arrivals:
            starts, ends = _merge_sessions(
                [*zip(starts, ends), *zip(pdf["first"].tolist(), pdf["last"].tolist())],
                allowed,
            )
    deadline = ends[-1] + allowed
    is_silent = deadline < state.getCurrentWatermarkMs()
    state.update((starts, ends, is_silent))
    if not is_silent:
        state.setTimeoutTimestamp(deadline)
    if get_gaps(starts, ends, is_silent) != get_gaps(*previous_state):
        yield pd.DataFrame(
            {
                "watched": list(key),
                "firsts": [starts],
                "lasts": [ends],
                "is_silent": [is_silent],
            }
        )


def _build_alarms(source_states: DataFrame, allowed: int) -> DataFrame:
    session_ends = source_states.select(
        "*", F.posexplode("lasts").alias("place", "last")
    )
    resumed_at = F.get("firsts", F.col("place") + 1)
    timestamps = {
        "last_heard_at": F.col("last"),
        "alarm_at": F.col("last") + allowed,
        "resumed_at": resumed_at,
    }
    gaps = session_ends.where(resumed_at.isNotNull() | F.col("is_silent"))
    return gaps.select(
        *SOURCE_KEY,
        *[F.timestamp_micros(value).alias(name) for name, value in timestamps.items()],
    )
