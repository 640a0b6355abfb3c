"""Tests for the jobs that publish estimates, run through the CLI where possible."""

import logging
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from seatgauge import Inputs
from seatgauge.cli import main
from seatgauge.jobs import estimation, training
from seatgauge.models.store import ModelStore, UnfitModel
from seatgauge.plans import competitor_flights_sql
from seatgauge.plans.fragments_sql import DESIGNATOR_PARTS, ROUTE_PARTS
from seatgauge.sources.schemas import ESTIMATES_SCHEMA, to_ddl
from tests.compare import assert_same_rows, run_sql
from tests.made_up import (
    RUN_DATE,
    FlightDataBuilder,
    to_arrow_table,
    estimate,
    read_tables,
    write_tables,
)
from tests.trial import TRIAL_RUN

PUBLISHED_FLIGHT_COLUMNS = [
    "carrier",
    "flight",
    "origin",
    "destination",
    "departure_date",
    "departure_time",
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write a dataset where CL and PE can be estimated, CO has no flights to score, and AR has no training data."""
    builder = FlightDataBuilder()
    builder.tables["competitors"] += [
        {"country": "CL", "competitor": name} for name in ("Other", "Absent")
    ]
    for country, airports in {
        "PE": ("CCC", "DDD"),
        "CO": ("EEE", "FFF"),
        "AR": (),
    }.items():
        builder.add_country(country, *airports)
    for flight_no in range(20):
        builder.own_flight(flight_no, date(2023, 6, 1) + timedelta(days=flight_no))
    builder.own_flight(
        1,
        country="PE",
        orgn="CCC",
        dstn="DDD",
        seats={ap: {"cap": 0} for ap in range(1, 16)},
    )
    builder.own_flight(1, country="CO", orgn="EEE", dstn="FFF")
    builder.own_flight(99, days=[0], dept_time="24:00")
    builder.rival_flight("RV1", prices=dict.fromkeys(range(28), 70.0))
    builder.rival_flight(
        "RV2", prices=dict.fromkeys(range(28), 115.0), source="Rival and Other"
    )
    builder.rival_flight("RV3X", destination="ZZZ", outbound_departure_time=None)
    for country in ("PE", "AR"):
        builder.rival_flight("RV4", country=country)
    builder.tables["estimate_log"] += [
        estimate(),
        estimate(),
        estimate(observation_date=date(2024, 1, 27)),
    ]
    return write_tables(tmp_path_factory.mktemp("world"), builder.tables)


def command(data_dir, *args):
    return main(
        [
            *map(str, args),
            "--data",
            data_dir,
            "--run-date",
            str(RUN_DATE),
            "--rounds",
            "10",
        ]
    )


def query_published_flights(data_dir, features_sql, condition, first_column):
    columns = f"{first_column}, {DESIGNATOR_PARTS}, {ROUTE_PARTS}, departure_date, departure_time"
    return run_sql(
        data_dir, f"SELECT {columns} FROM ({features_sql}) WHERE {condition}"
    )


def test_daily_run_publishes_scorable_flights_and_reports_skipped_data(
    spark, data_dir, tmp_path, caplog
):
    target = tmp_path / "estimates"
    quarantine = tmp_path / "quarantine"
    assert (
        command(
            data_dir, "estimate", "CL", "--target", target, "--quarantine", quarantine
        )
        == 0
    )
    estimates_df = estimation.open_estimate_table(spark, str(target)).read()
    features_sql = competitor_flights_sql.SCORING_FEATURES
    expected = query_published_flights(
        data_dir,
        features_sql,
        "country = 'CL'",
        f"DATE '{RUN_DATE}' AS observation_date",
    )
    assert_same_rows(
        estimates_df.select("observation_date", *PUBLISHED_FLIGHT_COLUMNS), expected
    )
    load_factor_by_flight = {
        row.flight: row.predicted_load_factor for row in estimates_df.collect()
    }
    assert load_factor_by_flight[1] + 0.2 < load_factor_by_flight[2]
    assert (
        "skipping Absent (no data)" in caplog.text
        and "CL: training mean absolute error" in caplog.text
    )
    assert (
        spark.read.parquet(str(quarantine / "malformed-snapshots-*")).first().dept_time
        == "24:00"
    )


def test_daily_run_without_training_rows_fails_and_writes_nothing(
    spark, data_dir, tmp_path, caplog
):
    assert command(data_dir, "estimate", "AR", "--target", tmp_path / "estimates") == 1
    assert not (tmp_path / "estimates").exists()
    assert "no estimates to append" in caplog.text


@pytest.fixture(scope="module")
def saved_model(spark, data_dir, tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("models")
    assert command(data_dir, "train", "--countries", "CL", "--models", model_dir) == 0
    return str(model_dir)


@pytest.fixture
def no_training(monkeypatch):
    monkeypatch.setattr(
        training, "train_models", lambda *_: pytest.fail("a model was trained")
    )


def test_scoring_twice_with_saved_models_appends_twice(
    spark, data_dir, tmp_path, saved_model, no_training
):
    assert (
        command(
            data_dir,
            "score",
            "--models",
            tmp_path / "models",
            "--target",
            tmp_path / "estimates",
        )
        == 1
    )
    for _ in range(2):
        assert (
            command(
                data_dir,
                "score",
                "--models",
                saved_model,
                "--target",
                tmp_path / "estimates",
            )
            == 0
        )
    assert (
        estimation.open_estimate_table(spark, str(tmp_path / "estimates"))
        .read()
        .count()
        == 8
    )


def test_saved_model_is_reused_only_when_date_and_settings_match(
    spark, data_dir, saved_model, no_training
):
    inputs = Inputs(spark, data_dir)
    store = ModelStore(spark, saved_model)
    run = TRIAL_RUN.for_countries(["CL"])
    assert list(training.saved_or_trained(inputs, store, run).models) == [("CL",)]
    for setting, other_run in {
        "training_span": run.on(date(2024, 2, 1)),
        "rounds": run.with_trees(rounds=11),
    }.items():
        with pytest.raises(UnfitModel, match=f"another {setting}$"):
            training.saved_or_trained(inputs, store, other_run)


@pytest.mark.parametrize("in_catalog", [False, True])
def test_nightly_catch_up_and_daily_runs_publish_to_same_table(
    spark, data_dir, tmp_path, in_catalog
):
    target = "table:default.all_runs" if in_catalog else str(tmp_path)
    for args in (
        ["nightly"],
        ["nightly"],
        ["catch-up", "--first-day", "2024-01-30"],
        ["estimate", "PE"],
    ):
        assert command(data_dir, *args, "--target", target, "--countries", "PE") == 0
    df = estimation.open_estimate_table(spark, target).read().orderBy("loaded_at")
    assert [(row.country, row.observation_date.day) for row in df.collect()] == [
        ("PE", 31),
        ("PE", 30),
        ("PE", 31),
    ]


@pytest.mark.parametrize(
    "run", [["estimate", "CL"], ["nightly"], ["catch-up", "--first-day", "2024-01-30"]]
)
def test_incompatible_target_schema_is_rejected_before_training(
    spark, data_dir, tmp_path, no_training, caplog, run
):
    spark.range(1).write.parquet(str(tmp_path / "other"))
    spark.sql("CREATE TABLE IF NOT EXISTS other (id bigint)")
    for target in (tmp_path / "other", "table:other"):
        assert command(data_dir, *run, "--target", target) == 1
    assert caplog.text.count("has the columns `id` bigint") == 2


def test_existing_table_allows_extra_columns_but_not_type_mismatches(
    spark, data_dir, saved_model, no_training, caplog
):
    spark.sql(
        f"CREATE TABLE wider (note string DEFAULT 'new', {to_ddl(ESTIMATES_SCHEMA).upper()}) PARTITIONED BY (ORIGIN)"
    )
    spark.sql(f"CREATE TABLE retyped ({to_ddl(ESTIMATES_SCHEMA | {'flight': 'int'})})")
    assert (
        command(data_dir, "score", "--models", saved_model, "--target", "table:wider")
        == 0
    )
    assert (
        spark.table("wider").select("note", "origin", "carrier").collect()
        == [("new", "AAA", "RV")] * 4
    )
    assert command(data_dir, "estimate", "CL", "--target", "table:retyped") == 1
    assert command(data_dir, "nightly", "--target", "table:wider") == 1
    assert "`flight` int" in caplog.text and "lacks the column load_id" in caplog.text


def test_daily_run_accepts_per_country_fare_tables(spark, data_dir, tmp_path):
    tables, options = read_tables(data_dir), []
    for name in ("fare_history", "fare_feed"):
        quotes = [row for row in tables.pop(name) if row["country"] == "CL"]
        pq.write_table(
            to_arrow_table(name, quotes).drop_columns("country"),
            tmp_path / f"{name}_cl",
        )
        options += [
            f"--country-table={name}.CL={tmp_path}/{name}_cl",
            f"--country-table={name}.PE=table:never_opened",
        ]
    assert (
        command(
            write_tables(tmp_path, tables),
            "estimate",
            "CL",
            "--target",
            tmp_path / "out",
            *options,
        )
        == 0
    )
    estimates_df = estimation.open_estimate_table(spark, str(tmp_path / "out")).read()
    assert sorted((row.country, row.flight or 0) for row in estimates_df.collect()) == [
        ("CL", n) for n in (0, 1, 2, 2)
    ]


def test_nightly_run_resumes_without_training_or_loading_twice(
    spark, data_dir, tmp_path, monkeypatch
):
    countries = ["AR", "CL", "CO", "PE"]
    training_calls = []
    train_models = training.train_models

    def train_models_spy(inputs, run):
        training_calls.append(list(run.trees))
        return train_models(inputs, run)

    def make_nightly_run():
        return estimation.NightlyRun(Inputs(spark, data_dir), str(tmp_path), TRIAL_RUN)

    monkeypatch.setattr(training, "train_models", train_models_spy)
    steps = make_nightly_run().steps(countries)
    assert [next(steps).outcome, next(steps).outcome] == [
        estimation.NO_TRAINING_ROWS,
        estimation.LOADED,
    ]
    rows_before_resume = make_nightly_run().table.read().toArrow()
    assert make_nightly_run().recorded_outcome("PE") is None

    outcomes = make_nightly_run().complete(countries)
    assert [
        (result.outcome, result.row_count, result.train_mae is None)
        for result in outcomes
    ] == [
        (estimation.NO_TRAINING_ROWS, 0, True),
        (estimation.LOADED, 4, False),
        (estimation.NO_SCORABLE_FLIGHTS, 0, False),
        (estimation.LOADED, 1, False),
    ]
    assert make_nightly_run().complete(["CL", "PE"]) == [outcomes[1], outcomes[3]]
    assert training_calls == [countries, ["AR"]]
    assert (
        make_nightly_run().table.read().where(~F.isnan("predicted_load_factor")).count()
        == 5
    )
    assert_same_rows(
        make_nightly_run().table.read().where("country = 'CL'"), rows_before_resume
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["merge", "inventory", "--grain", "week"],
        ["merge", "fare_feed"],
        ["merge", "estimate_log"],
        ["roll-features"],
        ["backfill", "--first-day", "2024-01-30"],
        ["stream", "scoring-features"],
    ],
    ids=" ".join,
)
def test_table_commands_write_target_table(spark, data_dir, tmp_path, arguments):
    assert command(data_dir, *arguments, "--target", tmp_path) == 0
    assert list(tmp_path.glob("**/table.json")) and list(
        tmp_path.glob("**/changes/load=0/*/*.parquet")
    )
