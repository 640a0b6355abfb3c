"""Tests that incremental jobs limit scans and outlier detection to changed data."""

from dataclasses import replace
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from seatgauge import Inputs
from seatgauge.jobs import extraction, feature_tables, training
from seatgauge.models.store import ModelStore
from seatgauge.operators.neighbours import NeighbourIndex
from tests.compare import assert_same_rows
from tests.made_up import RUN_DATE, FlightDataBuilder, to_arrow_table, utc_timestamp
from tests.trial import TRIAL_RUN

YESTERDAY = RUN_DATE - timedelta(days=1)
RUN_SETTINGS = TRIAL_RUN.for_countries(["CL"])
FLIGHT_COUNT = 180


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    """Write a year of data with one Parquet row group per flight.

    Yesterday, one flight departed and an old flight received a late-arriving snapshot whose date is not zero-padded.
    """
    builder = FlightDataBuilder()
    data_dir = tmp_path_factory.mktemp("year")
    for flight_no in range(FLIGHT_COUNT):
        builder.own_flight(flight_no, YESTERDAY - timedelta(days=2 * flight_no))
    builder.own_flight(
        900,
        date(2023, 2, 7),
        seats={9: {"loaded_at": utc_timestamp(YESTERDAY, 20), "dept_date": "2023-2-7"}},
    )
    for name, rows in builder.tables.items():
        pq.write_table(
            to_arrow_table(name, rows), data_dir / f"{name}.parquet", row_group_size=36
        )
    return Inputs(spark, str(data_dir))


@pytest.fixture
def rows_scanned(spark, spark_conf):
    """Return a function that runs a job and counts inventory and fare history rows scanned after predicate pushdown."""
    spark_conf("spark.sql.maxMetadataStringLength", "2000")
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_seq(scala_seq):
        return map(scala_seq.apply, range(scala_seq.size()))

    def get_last_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    def count_scanned_rows(job):
        first_execution_id = get_last_execution_id() + 1
        total_rows = 0
        job()
        for execution_id in range(first_execution_id, get_last_execution_id() + 1):
            metric_values = status_store.executionMetrics(execution_id)
            for node in iter_seq(status_store.planGraph(execution_id).allNodes()):
                if node.name().startswith("Scan") and (
                    "inventory.p" in node.desc() or "history.p" in node.desc()
                ):
                    metric = next(
                        m
                        for m in iter_seq(node.metrics())
                        if m.name() == "number of output rows"
                    )
                    values_by_id = dict(
                        pair.split(" -> ", 1)
                        for pair in metric_values.mkString("|").split("|")
                        if pair
                    )
                    total_rows += int(
                        values_by_id.get(str(metric.accumulatorId()), "0").replace(
                            ",", ""
                        )
                    )
        return total_rows

    return count_scanned_rows


def test_roll_with_late_correction_avoids_full_scan(
    spark, inputs, tmp_path, rows_scanned
):
    table = feature_tables.open_training_feature_table(spark, str(tmp_path))
    feature_tables.roll_training_features(
        inputs.known_before(utc_timestamp(YESTERDAY)), table, RUN_SETTINGS.on(YESTERDAY)
    )
    assert (
        0
        < rows_scanned(
            lambda: feature_tables.roll_training_features(inputs, table, RUN_SETTINGS)
        )
        < 0.1 * 72 * FLIGHT_COUNT
    )
    assert_same_rows(
        table.read().drop("added_on"),
        extraction.training_features(inputs, RUN_SETTINGS),
    )
    assert {
        row.flight_no
        for row in table.read().where(f"added_on = '{RUN_DATE}'").collect()
    } == {0, 900}


@pytest.fixture(scope="module")
def stale(inputs):
    return training.train_models(
        inputs.known_before(utc_timestamp(YESTERDAY)), RUN_SETTINGS.on(YESTERDAY)
    )


def test_refresh_retrains_and_saves_curves_when_reference_curves_are_missing(
    spark, inputs, stale, tmp_path
):
    old_store, new_store = (
        ModelStore(spark, str(tmp_path / name)) for name in ("old", "new")
    )
    old_store.save(replace(stale, yardstick=None))
    assert (
        training.refresh_models(inputs, old_store, new_store, RUN_SETTINGS)
        .first()
        .action
        == "retrained"
    )
    assert new_store.yardstick(["CL"]).curves.count() == FLIGHT_COUNT + 1


def test_one_day_refresh_processes_only_new_flights(
    spark, inputs, stale, tmp_path, rows_scanned, monkeypatch
):
    old_store, new_store = (
        ModelStore(spark, str(tmp_path / name)) for name in ("old", "new")
    )
    old_store.save(stale)
    query_counts = []
    original_search = NeighbourIndex.nearest_in_own_cell

    def search_spy(index, queries_df, what):
        query_counts.append(queries_df.count())
        return original_search(index, queries_df, what)

    monkeypatch.setattr(NeighbourIndex, "nearest_in_own_cell", search_spy)
    assert (
        0
        < rows_scanned(
            lambda: training.refresh_models(inputs, old_store, new_store, RUN_SETTINGS)
        )
        < 0.1 * 72 * FLIGHT_COUNT
    )
    assert query_counts == [2]
    assert [
        store.yardstick(["CL"]).curves.count() for store in (old_store, new_store)
    ] == [FLIGHT_COUNT - 1, FLIGHT_COUNT + 1]
