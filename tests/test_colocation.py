"""Tests that bucketed snapshots and fares join correctly without a shuffle, regardless of how they were loaded."""

import pytest
from pyspark.sql import functions as F

from seatgauge import Inputs
from seatgauge.cli import main
from seatgauge.jobs.colocation import ColocatedFares
from seatgauge.plans.steps.quotes import attach_fares
from tests.compare import assert_same_rows
from tests.made_up import to_spark_df, read_tables


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    """Load alternating rows in two batches, then replay the second load ID with the full dataset."""
    spark.sql("CREATE DATABASE colocated")
    colocated = ColocatedFares(spark, "colocated", buckets=5)
    rows = read_tables(odd_dir)
    for half in (0, 1):
        batch_dfs = {
            name: to_spark_df(spark, name, rows[name][half::2])
            for name in ("inventory", "fare_history")
        }
        colocated.load(Inputs(spark, odd_dir, batch_dfs), f"half-{half}")
    assert (
        main(["colocate", "colocated", "half-1", "--buckets", "5", "--data", odd_dir])
        == 0
    )
    return colocated


def test_bucketed_join_matches_shuffle_join(spark, odd_dir, tables):
    assert_same_rows(tables.priced_snapshots(), attach_fares(spark, odd_dir))


def test_join_avoids_shuffle_and_pushes_date_filter_to_both_scans(tables, spark_conf):
    spark_conf("spark.sql.maxMetadataStringLength", "2000")
    filtered_df = tables.priced_snapshots().where("departure_date >= DATE '2023-06-01'")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert (
        plan.count("Bucketed: true")
        == plan.count("GreaterThanOrEqual(departure_date,2023-06-01)")
        == 2
    )


def test_load_rejects_mismatched_bucket_count(spark, odd_dir, tables):
    with pytest.raises(Exception, match="bucketing does not match"):
        ColocatedFares(spark, "colocated", buckets=6).load(
            Inputs(spark, odd_dir), "other"
        )


def test_rebucketing_preserves_rows_and_load_ids(spark, odd_dir, tables):
    spark.sql("CREATE DATABASE compacted")
    assert [main(["rebucket", "colocated", "compacted", "7"]) for _ in range(2)] == [
        0,
        0,
    ]
    compacted = ColocatedFares(spark, "compacted", buckets=7)
    compacted.load(Inputs(spark, odd_dir), "half-0")
    assert [
        len(table.read().inputFiles()) for table in (tables.fares, compacted.fares)
    ] == [10, 7]
    assert (
        "Exchange"
        not in compacted.priced_snapshots()
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert_same_rows(compacted.priced_snapshots(), tables.priced_snapshots())

    compacted.fares.append(tables.fares.read().limit(1), "later")
    assert main(["rebucket", "colocated", "compacted", "7"]) == 1


def test_heavily_duplicated_snapshot_is_expanded_across_partitions(spark, tables):
    spark.sql("CREATE DATABASE crowded")
    skewed = ColocatedFares(spark, "crowded", buckets=5)
    skewed.compact_from("colocated")
    skewed.snapshots.append(
        tables.snapshots.read()
        .limit(1)
        .withColumn("copies", F.lit(400_000).cast("long")),
        "hot",
    )
    partition_sizes = [
        row["count"]
        for row in skewed.priced_snapshots()
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    added_count = sum(partition_sizes) - tables.priced_snapshots().count()
    assert (
        added_count > 0
        and added_count % 400_000 == 0
        and max(partition_sizes) < 0.7 * added_count
    )
