"""Incrementally maintained feature tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatgauge.functions.flights import OWN_FLIGHT_KEY
from seatgauge.jobs import extraction
from seatgauge.operators import features
from seatgauge.operators.inventory import SCHEDULED_FLIGHT
from seatgauge.operators.keyed import null_safe_join, union_all
from seatgauge.runtime import collect_summary, materialize, create_local_df
from seatgauge.settings import RunSettings, date_range
from seatgauge.sources.append_table import AppendTable
from seatgauge.sources.change_log import ChangeLog
from seatgauge.sources.inputs import Inputs
from seatgauge.sources.layout import PartitionLayout
from seatgauge.sources.schemas import to_ddl

TRAINING_INPUTS = ("inventory", "fare_history")
# One row per completed roll: the batch written, its training window, and each input's watermark in epoch microseconds.
ROLL_STATE_SCHEMA = {
    "batch": "bigint",
    "first_day": "date",
    "last_day": "date",
    **dict.fromkeys(TRAINING_INPUTS, "bigint"),
}


def open_scoring_feature_table(spark: SparkSession, path: str) -> ChangeLog:
    """Open the table of scoring features from past runs."""
    return ChangeLog(
        spark, path, ["run_date"], PartitionLayout.by_date("run_date", "day")
    )


def backfill_scoring_features(
    inputs: Inputs, table: ChangeLog, run_dates: Sequence[date], run: RunSettings
) -> None:
    """Rebuild the scoring features for ``run_dates``, leaving all other dates unchanged."""
    features_df = extraction.build_historical_scoring_features(inputs, run_dates, run)
    table.write(
        features_df,
        removed=(
            _create_dates_df(inputs.spark, "run_date", run_dates)
            if table.batches
            else None
        ),
    )


def open_training_feature_table(
    spark: SparkSession, path: str, grain: str = "month"
) -> ChangeLog:
    """Open the training feature table. ``added_on`` is the run date on which a flight was inserted."""
    return ChangeLog(
        spark, path, SCHEDULED_FLIGHT, PartitionLayout.by_date("departure_date", grain)
    )


def roll_training_features(inputs: Inputs, table: ChangeLog, run: RunSettings) -> None:
    """Sync the table with the run's training features, creating it if it does not exist.

    Only flights that enter the training window or have rows loaded since the last roll are read, computed and written.
    If a roll fails after updating the table but before recording its state, the next one does a full rebuild.
    """
    state_table = AppendTable(
        inputs.spark, (table.folder / "rolls").path, ROLL_STATE_SCHEMA
    )
    last_state = (
        state_table.read().where(F.col("batch") == table.last_batch).first()
        if table.batches
        else None
    )
    # The watermark is inclusive because the last load seen may have been incomplete.
    load_filters = {
        name: _is_loaded_since(last_state[name] if last_state else None)
        for name in TRAINING_INPUTS
    }
    watermarks = _get_load_watermarks(inputs, load_filters)
    if table.batches:
        changed_keys = materialize(
            extraction.find_affected_flights(inputs, run, *load_filters.values())
        )
        _apply_incremental_update(
            inputs,
            table,
            run,
            changed_keys,
            date_range(last_state.first_day, last_state.last_day) if last_state else [],
        )
    else:
        flights = extraction.get_trainable_flights(inputs, run).withColumn(
            "added_on", F.lit(run.run_date)
        )
        # Apply the partition layout before exploding flights into feature rows, which are much larger in total.
        table.write_arranged(
            features.training_features(table.layout.arrange(flights), run)
        )
    new_state = (
        table.last_batch,
        *run.training_span,
        *map(watermarks.get, TRAINING_INPUTS),
    )
    state_table.load(
        create_local_df(inputs.spark, [new_state], to_ddl(ROLL_STATE_SCHEMA)),
        str(table.last_batch),
    )


def _apply_incremental_update(
    inputs: Inputs,
    table: ChangeLog,
    run: RunSettings,
    changed_keys: DataFrame,
    previous_dates: Sequence[date],
) -> None:
    """Recompute changed flights and roll the table's departure dates from ``previous_dates`` to the current window."""
    current_dates = set(date_range(*run.training_span))
    rebuilt_df = extraction.get_trainable_flights_subset(
        inputs, run, changed_keys, current_dates - set(previous_dates)
    )
    existing_df = materialize(
        table.read_keys(changed_keys).select(*OWN_FLIGHT_KEY, "added_on").distinct()
    )
    joined_df = null_safe_join(rebuilt_df, existing_df, OWN_FLIGHT_KEY, "left")
    flights = table.layout.arrange(
        joined_df.withColumn("added_on", F.coalesce("added_on", F.lit(run.run_date)))
    )

    expiring_partitions = (
        table.partitions_of(
            _create_dates_df(
                inputs.spark, "departure_date", set(previous_dates) - current_dates
            )
        )
        if previous_dates
        else None
    )
    expired_df = table.read(expiring_partitions).where(
        ~F.col("departure_date").between(*run.training_span)
    )
    delete_keys = union_all(
        df.select(*SCHEDULED_FLIGHT) for df in (existing_df, expired_df)
    ).distinct()
    table.write_arranged(features.training_features(flights, run), delete_keys)


def _create_dates_df(
    spark: SparkSession, col_name: str, dates: Iterable[date]
) -> DataFrame:
    return create_local_df(spark, zip(dates), f"{col_name} date")


def _is_loaded_since(watermark_micros: int | None) -> Column:
    return (
        F.lit(True)
        if watermark_micros is None
        else F.col("loaded_at") >= F.timestamp_micros(F.lit(watermark_micros))
    )


def _get_load_watermarks(
    inputs: Inputs, load_filters: Mapping[str, Column]
) -> dict[str, int | None]:
    """Return each table's latest load time in epoch microseconds. Only files with rows matching its filter are read."""
    max_loaded_at = F.unix_micros(F.max("loaded_at")).alias("latest")
    filtered_dfs = {
        name: inputs.read(name).where(condition)
        for name, condition in load_filters.items()
    }
    return dict(
        collect_summary(
            union_all(
                df.agg(F.lit(name).alias("table"), max_loaded_at)
                for name, df in filtered_dfs.items()
            )
        )
    )
