"""Tests that incremental jobs produce the same tables regardless of input batching, ordering or replays."""

import random
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from seatgauge import Inputs
from seatgauge.jobs import extraction, feature_tables
from seatgauge.operators.inventory import parse_snapshots
from seatgauge.sources.append_table import AppendTable
from tests.compare import assert_same_rows
from tests.made_up import RUN_DATE, to_spark_df, utc_timestamp, read_tables
from tests.trial import TRIAL_RUN


def make_shuffled_batches(spark, data_dir, table_name):
    """Split a table's rows into three random batches and repeat the first batch at the end."""
    rows = read_tables(data_dir)[table_name]
    random.Random(0).shuffle(rows)
    return [to_spark_df(spark, table_name, rows[start::3]) for start in (0, 1, 2, 0)]


def read_batch_output(table_dir, batch_id):
    """Count the rows and deleted keys that one batch wrote to a table."""
    return sum(
        pq.read_metadata(file).num_rows
        for file in table_dir.glob(f"changes/load={batch_id}/*/*.parquet")
    )


def test_incremental_rolls_match_full_rebuild(spark, odd_dir, tmp_path):
    inputs = Inputs(spark, odd_dir)
    table = feature_tables.open_training_feature_table(spark, str(tmp_path))
    for day in (date(2023, 11, 15), date(2024, 1, 27)):
        feature_tables.roll_training_features(
            inputs.known_before(utc_timestamp(day)), table, TRIAL_RUN.on(day)
        )
    feature_tables.roll_training_features(inputs, table, TRIAL_RUN)
    incremental_result = table.read().toArrow()
    assert_same_rows(
        incremental_result.drop_columns("added_on"),
        extraction.training_features(inputs, TRIAL_RUN),
    )

    feature_tables.roll_training_features(inputs, table, TRIAL_RUN)
    assert_same_rows(table.read(), incremental_result)


def test_next_roll_recovers_from_interruption_before_log_write(
    spark, odd_dir, tmp_path, monkeypatch
):
    def fail_on_log_write(table, df, load_id, original_load=AppendTable.load):
        if table.name.endswith("rolls"):
            raise InterruptedError
        original_load(table, df, load_id)

    inputs = Inputs(spark, odd_dir)
    table = feature_tables.open_training_feature_table(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendTable, "load", fail_on_log_write)
        feature_tables.roll_training_features(
            inputs, table, TRIAL_RUN.on(date(2023, 11, 15))
        )
    feature_tables.roll_training_features(inputs, table, TRIAL_RUN)
    assert_same_rows(
        table.read().drop("added_on"), extraction.training_features(inputs, TRIAL_RUN)
    )


@pytest.mark.parametrize("country", ["CL", "nowhere"])
def test_repeated_backfill_overwrites_only_requested_date(
    spark, tiny_dir, tmp_path, country
):
    inputs = Inputs(spark, tiny_dir)
    table = feature_tables.open_scoring_feature_table(spark, str(tmp_path))
    feature_tables.backfill_scoring_features(
        inputs, table, [RUN_DATE - timedelta(days=1), RUN_DATE], TRIAL_RUN
    )
    expected_df = table.read().where(
        (F.col("run_date") < RUN_DATE) | (F.col("country") == country)
    )
    feature_tables.backfill_scoring_features(
        inputs.for_countries(country), table, [RUN_DATE], TRIAL_RUN
    )
    assert_same_rows(table.read(), expected_df)
