"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from seatgauge import Inputs
from seatgauge.cli import named_queries
from seatgauge.jobs import extraction, training
from tests.trial import TRIAL_RUN

QUERIES = named_queries()


@pytest.fixture
def plan_of(spark_conf, capsys):
    spark_conf("spark.sql.maxMetadataStringLength", "2000")

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def find_file_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


def test_training_scans_each_table_once_with_predicate_pushdown(
    spark, tiny_dir, plan_of
):
    plan = plan_of(
        extraction.training_features(
            Inputs(spark, tiny_dir).for_countries("CL"), TRIAL_RUN
        )
    )
    (fare_scan,), (inventory_scan,) = find_file_scans(
        plan, "fare_history"
    ), find_file_scans(plan, "inventory")
    assert "GreaterThanOrEqual(dept_date,2023)" in inventory_scan
    for predicate in (
        "EqualTo(country,CL)",
        "IsNull(outbound_travel_stop_over)",
        "GreaterThanOrEqual(observation_date",
    ):
        assert predicate in fare_scan
    assert (
        "quote_id" not in fare_scan
        and "departure_time" not in fare_scan
        and "loaded_at" not in fare_scan + inventory_scan
    )


def test_prepare_training_reads_inventory_twice_and_fares_once(
    spark, tiny_dir, spark_conf
):
    def get_sql_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return {
            execution.executionId(): execution
            for execution in map(executions.apply, range(executions.size()))
        }

    spark_conf("spark.sql.maxMetadataStringLength", "2000")
    prior_executions = get_sql_executions()
    training.prepare_training(Inputs(spark, tiny_dir), TRIAL_RUN)
    plans = [
        execution.physicalPlanDescription()
        for execution_id, execution in get_sql_executions().items()
        if execution_id not in prior_executions
    ]
    assert [
        sum(f"{table}.parquet" in plan for plan in plans)
        for table in ("inventory", "fare_history")
    ] == [2, 1]


@pytest.mark.parametrize("name", ["training_features", "scoring_features"])
def test_shuffles_partition_by_flight_not_by_day(spark, tiny_dir, plan_of, name):
    shuffles = re.findall(
        "Exchange hashpartitioning.*", plan_of(QUERIES[name](spark, tiny_dir))
    )
    assert shuffles and not any(
        re.search(r"observation_date|\bap#", keys) for keys in shuffles
    )


def test_designators_are_parsed_per_flight_not_per_quote(spark, tiny_dir, plan_of):
    plan = plan_of(extraction.training_features(Inputs(spark, tiny_dir), TRIAL_RUN))
    assert (
        "substr(flight_no" in plan
        and "substr(" not in plan[plan.index("partial_max") :]
    )


def test_all_competitors_and_models_are_scored_in_one_scan(
    spark, tiny_dir, models, plan_of
):
    plan = plan_of(
        models.score(extraction.scoring_features(Inputs(spark, tiny_dir), TRIAL_RUN))
    )
    (feed_scan,) = find_file_scans(plan, "fare_feed")
    assert "LessThanOrEqual(observation_date,2024-01-31)" in feed_scan
    assert "Union" not in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "training_features",
        "scoring_features",
        "last_known_fares",
        "fare_move_responses",
        "competitor_fare_spells",
        "cancellation_rates",
        "flown_load_rollup",
    ],
)
def test_relational_queries_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, tiny_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, tiny_dir))
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoop|SinglePartition", plan
    )


@pytest.mark.parametrize("name", ["flown_load_rollup", "booking_curve_clusters"])
def test_empty_tables_produce_empty_results(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_snapshots_are_parsed_after_airport_join_and_dates_are_cast_once(
    spark, tiny_dir, plan_of
):
    plan = plan_of(
        extraction.read_training_snapshots(
            Inputs(spark, tiny_dir).for_countries("CL"), TRIAL_RUN
        )
    )
    after_join, before_join = plan.split("Join [orgn#")
    assert "RLIKE" not in before_join and "try_cast" not in before_join
    assert (
        after_join.count("try_cast(scheffdate")
        == after_join.count("try_cast(dept_date")
        == 1
    )


def test_dry_run_pushes_country_filter_down_to_feed_scan(
    spark, tiny_dir, models, plan_of, monkeypatch
):
    monkeypatch.setattr(training, "train_models", lambda *_: models)
    (feed_scan,) = find_file_scans(
        plan_of(QUERIES["estimate_load_factors"](spark, tiny_dir)), "fare_feed"
    )
    assert "EqualTo(country,CL)" in feed_scan
