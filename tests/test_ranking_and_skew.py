"""Test that skew-aware operators return the same rows as their standard equivalents."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from seatgauge import Inputs
from seatgauge.jobs import extraction
from seatgauge.operators import ranking, skew
from seatgauge.operators.skew import salted_left_join
from seatgauge.plans import (
    own_flights,
)
from tests.compare import assert_same_rows
from tests.made_up import make_edge_case_tables, write_tables
from tests.trial import TRIAL_RUN


@pytest.fixture(autouse=True)
def many_partitions(spark_conf):
    """Disable AQE coalescing, which would merge small data into one partition so that no group is split."""
    spark_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def rows(spark):
    group = (
        F.when(F.col("id") % 3 > 0, "hot")
        .when(F.col("id") % 2 == 0, "cold")
        .when(F.col("id") == 3, "lone")
    )
    return spark.range(3000).select(
        "id", group.alias("group"), (F.col("id") * 37 % 101 / 7).alias("value")
    )


def test_skewed_group_is_split_into_multiple_slices(rows):
    sliced_df = ranking.add_range_slices(rows, ["group"], ["id"])
    assert sliced_df.where("group = 'hot'").select("slice").distinct().count() >= 4


def test_row_numbers_match_window_function(rows):
    expected_seq = (
        F.row_number()
        .over(Window.partitionBy("group").orderBy("value", "id"))
        .cast("long")
    )
    assert_same_rows(
        ranking.add_row_numbers(rows, ["group"], ["value", "id"], "seq"),
        rows.withColumn("seq", expected_seq),
    )


def test_percentiles_match_numpy(rows):
    quantiles = [0.0, 0.1, 0.5, 0.999, 1.0]
    ranked_groups = ranking.rank_distinct_values(rows, ["group"], ["value"]).groupBy(
        "group"
    )
    all_rows = rows.collect()
    for group, *actual in ranked_groups.agg(
        *[ranking.exact_percentile("value", q) for q in quantiles]
    ).collect():
        np.testing.assert_allclose(
            actual,
            np.quantile(
                [row.value for row in all_rows if row.group == group], quantiles
            ),
        )


def test_salted_join_distributes_hot_key_without_losing_or_duplicating_rows(spark):
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 1000)
    left_df = spark.range(900_000, numPartitions=8).select(key.alias("key"))
    right_df = spark.range(1000).select(
        (F.col("id") % 500).alias("key"), F.col("id").alias("match")
    )
    joined_df = salted_left_join(left_df, right_df, ["key"])
    expected_df = left_df.join(right_df, "key", "left")
    assert_same_rows(
        joined_df.groupBy("key", "match").count(),
        expected_df.groupBy("key", "match").count(),
    )
    partitions_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .where("key = 7")
        .select("task")
        .distinct()
    )
    assert partitions_df.count() >= 3


@pytest.fixture
def hot_dir(tmp_path, monkeypatch):
    """Write edge-case tables with some duplicate rows, and lower the skew threshold so their keys count as hot."""
    monkeypatch.setattr(skew, "SAMPLE_SHARE", 0.9)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 2)
    tables = make_edge_case_tables()
    tables["inventory"] += 3 * [
        row for row in tables["inventory"] if row["flt"] in (3, 5, 6, 8, 14, 18, None)
    ]
    return write_tables(tmp_path, tables)


def test_oversized_flights_are_not_nested_with_regular_flights(spark, hot_dir):
    regular_df, oversized_df = extraction.split_own_flights_by_size(
        Inputs(spark, hot_dir), TRIAL_RUN
    )
    assert regular_df.agg(F.max(F.size("data"))).first()[0] <= 37
    assert {3, 5, 6, 8, 14, 18, None} <= {
        row.flight_no for row in oversized_df.collect()
    }


def test_upper_tail_ranking_produces_exact_high_percentiles(rows):
    skewed_value = F.when(F.col("id") % 500 == 1, float("inf")).when(
        F.col("id") % 7 > 0, F.exp("value") - 2
    )
    rows = rows.withColumn("value", skewed_value)
    weight = F.col("id") % 4 + 1
    percentiles = [
        ranking.exact_percentile("value", percent / 100).alias(f"p{percent}")
        for percent in (90, 95, 99)
    ]
    tail_ranks_df = ranking.rank_upper_tail(rows, ["group"], "value", weight, 0.9)
    all_ranks_df = ranking.rank_distinct_values(rows, ["group"], ["value"], weight)
    actual, expected = (
        set(df.groupBy("group").agg(*percentiles).collect())
        for df in (tail_ranks_df, all_ranks_df)
    )
    assert actual == expected and len(actual) == 4
    assert tail_ranks_df.count() < all_ranks_df.count() / 5
