"""Command-line interface: ``python -m seatgauge COMMAND`` or ``spark-submit seatgauge/__main__.py COMMAND``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from seatgauge import plans
from seatgauge.jobs import (
    estimation,
    feature_tables,
    merging,
    portable_models,
    reconciliation,
    scoring,
    training,
)
from seatgauge.jobs.colocation import ColocatedFares
from seatgauge.jobs.ingestion import (
    FareIngestor,
    NothingQuarantined,
    detect_delivery_drift,
)
from seatgauge.models.store import ModelStore, UnfitModel
from seatgauge.operators.inventory import parse_snapshots
from seatgauge.runtime import build_session
from seatgauge.settings import (
    OUTLIER_MEASURES,
    OutlierSettings,
    RunSettings,
    business_today,
    date_range,
)
from seatgauge.sources.bucketed_table import OtherLoads
from seatgauge.sources.change_log import ChangeLog
from seatgauge.sources.exports import export
from seatgauge.sources.files import Location
from seatgauge.sources.inputs import Inputs
from seatgauge.sources.layout import GRAINS
from seatgauge.sources.schemas import (
    FARE_QUOTES_SCHEMA,
    FARE_TABLES,
    INPUT_SCHEMAS,
    SchemaMismatch,
)
from seatgauge.streaming import competitors, feed, own_flights, silence

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

LOG_LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL")

STREAMS = {
    "quote-versions": feed.quote_versions,
    "feed-volume": feed.feed_volume,
    "deliveries": feed.delivery_sessions,
    "silence-alarms": silence.silence_alarms,
    "daily-fares": competitors.daily_fares,
    "fare-jumps": competitors.fare_jumps,
    "scoring-features": competitors.scoring_features,
    "estimates": competitors.estimates,
    "current-load": own_flights.current_load,
    "priced-inventory": own_flights.priced_inventory,
}


class CommandFailed(Exception):
    """An expected command failure, reported without a traceback."""


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions in the ``plans`` package, keyed by name."""
    queries = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            has_query_signature = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                has_query_signature
                and function.__module__ == module_info.name
                and not name.startswith("_")
            ):
                queries[name] = function
    return queries


def _estimate(inputs: Inputs, run: RunSettings, args: Arguments) -> None:
    """Train one country's model, score its competitors and append the estimates."""
    if estimation.estimate_country(inputs, args.target, args.country, run).failed:
        raise CommandFailed(f"{args.country} has no training rows")


def _nightly(inputs: Inputs, run: RunSettings, args: Arguments) -> None:
    """Write estimates for all countries to one table, skipping those already loaded for the run date."""
    outcomes = estimation.NightlyRun(inputs, args.target, run).complete(list(run.trees))
    if failed := [outcome.country for outcome in outcomes if outcome.failed]:
        raise CommandFailed(f"no training rows for {', '.join(failed)}")


def _catch_up(inputs: Inputs, run: RunSettings, args: Arguments) -> None:
    """Backfill an estimate log for every missing date up to the run date."""
    estimation.catch_up(
        inputs,
        estimation.open_estimate_table(inputs.spark, args.target),
        args.first_day,
        run,
    )


def _train(inputs: Inputs, run: RunSettings, args: Arguments) -> None:
    """Train and save any country models missing from the model store."""
    training.build_training_report(
        training.saved_or_trained(inputs, ModelStore(inputs.spark, args.models), run)
    ).show()


def _refresh(inputs: Inputs, run: RunSettings, args: Arguments) -> None:
    """Update saved models with newly departed flights and write them to a new directory."""
    training.refresh_models(
        inputs,
        _open_model_store(inputs, args),
        ModelStore(inputs.spark, args.target),
        run,
    ).show()


def _score(inputs: Inputs, run: RunSettings, args: Arguments) -> None:
    """Score all listed competitors, or a single competitor, with saved models and append the estimates."""
    store = _open_model_store(inputs, args)
    target = estimation.open_estimate_table(inputs.spark, args.target)
    if not args.competitor:
        scored = scoring.score_competitors(inputs, store.load(run.lags, run.trees), run)
    elif args.competitor[0] in store.countries():
        scored = scoring.score_competitor(inputs, store, *args.competitor, run)
    else:
        raise CommandFailed(f"{store.path} holds no model of {args.competitor[0]}")
    estimation.publish_scored(target, scored, run)


def _package(inputs: Inputs, run: RunSettings, args: Arguments) -> None:
    """Fit one self-contained model per country from exported own-flight series."""
    own_series = inputs.spark.read.parquet(args.series)
    if args.grid:
        grid = {"validation_days": [args.validation_days]} | args.grid
        trials = portable_models.tune_and_save(own_series, args.models, run, grid)
        trials.show(trials.count(), truncate=False)
        has_saved_models = not trials.isEmpty()
    else:
        has_saved_models = bool(
            portable_models.fit_and_save(
                own_series, args.models, run, args.validation_days
            )
        )
    if not has_saved_models:
        raise CommandFailed(f"{args.series} has too few training rows")


def _reconcile(inputs: Inputs, run: RunSettings, args: Arguments) -> None:
    """Reconcile the fare feed with the archive into a new directory, hashing only data not yet in the ledgers."""
    tables = inputs.fare_history, inputs.fare_feed
    digests = reconciliation.record_digests(*tables, args.ledgers, args.rehash)
    export(
        reconciliation.reconcile_quotes(*tables, args.target, digests),
        f"{args.target}/disputes",
    )


def _colocate(inputs: Inputs, run: RunSettings, args: Arguments) -> None:
    """Append snapshots and own fares to bucketed catalog tables so they can be joined without a shuffle."""
    ColocatedFares(inputs.spark, args.database, args.buckets).load(inputs, args.load_id)


def _roll_features(inputs: Inputs, run: RunSettings, args: Arguments) -> None:
    """Roll the stored training features forward to the run date."""
    table = feature_tables.open_training_feature_table(
        inputs.spark, args.target, **_grain_kwargs(args)
    )
    feature_tables.roll_training_features(inputs, table, run)


def _backfill(inputs: Inputs, run: RunSettings, args: Arguments) -> None:
    """Rebuild the stored scoring features for every date from --first-day through the run date."""
    table = feature_tables.open_scoring_feature_table(inputs.spark, args.target)
    feature_tables.backfill_scoring_features(
        inputs, table, date_range(args.first_day, run.run_date), run
    )


def _merge(inputs: Inputs, run: RunSettings, args: Arguments) -> None:
    """Upsert an input table into a table with one current row per key."""
    spark = inputs.spark
    source_df = inputs.read(args.input)
    grain_kwargs = _grain_kwargs(args)
    if args.input == "inventory":
        merging.merge_snapshots(
            merging.snapshot_table(spark, args.target, **grain_kwargs),
            parse_snapshots(source_df),
        )
    elif args.input == "estimate_log":
        merging.upsert_estimates(
            merging.current_estimate_table(spark, args.target, **grain_kwargs),
            source_df,
        )
    else:
        merging.archive_quotes(
            merging.fare_archive(spark, args.target, **grain_kwargs), source_df
        )


def _stream(inputs: Inputs, run: RunSettings, args: Arguments) -> None:
    """Run a streaming job that updates a table as input files arrive."""
    job = STREAMS[args.name]
    kwargs = {"run": run, "allowed_silence": args.silent_hours, **_grain_kwargs(args)}
    if job is competitors.estimates:
        kwargs["store"] = _open_model_store(inputs, args)
    job(inputs, args.target, **_filter_kwargs(job, kwargs)).run(args.every)


def _query(inputs: Inputs, run: RunSettings, args: Arguments) -> None:
    """Run a named query over the data directory, and show or save its result."""
    query = named_queries().get(args.name)
    if query is None:
        raise CommandFailed(
            f"there is no query {args.name}; the command 'list' shows them all"
        )
    if inputs.overrides or inputs.country_tables:
        raise CommandFailed(
            "named queries read the data folder only, so no other tables can be named"
        )
    kwargs = {"run": run, "output": args.output, "models": args.models}
    result = query(inputs.spark, args.data, **_filter_kwargs(query, kwargs))
    if args.save:
        export(result, args.save)
    else:
        result.show()


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Copy a table's current rows to a new directory, without the change history."""
    ChangeLog.open(spark, args.table).compact_into(args.target)


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Load a directory of JSON fare deliveries into a typed table, and quarantine invalid lines."""
    FareIngestor(spark, args.target, dict(args.alias)).ingest(
        args.deliveries, args.load_id
    )


def _retry(spark: SparkSession, args: Arguments) -> None:
    """Reprocess a delivery's quarantined lines with field aliases, and load those that are now valid."""
    FareIngestor(spark, args.target, dict(args.alias)).retry(args.load_id)


def _drift(spark: SparkSession, args: Arguments) -> None:
    """Write a schema drift report (added, missing or retyped fields) for JSON fare deliveries to a new directory."""
    export(detect_delivery_drift(spark, args.deliveries), args.target)


def _rebucket(spark: SparkSession, args: Arguments) -> None:
    """Copy snapshots and own fares to another database with the given bucket count and one file per bucket."""
    ColocatedFares(spark, args.target, int(args.buckets)).compact_from(args.database)


def _score_series(spark: SparkSession, args: Arguments) -> None:
    """Score exported competitor series using only packaged models, and write the results to a new directory."""
    export(
        portable_models.score_series(spark.read.parquet(args.series), args.models).drop(
            "data"
        ),
        args.target,
    )


def _open_model_store(inputs: Inputs, args: Arguments) -> ModelStore:
    if not args.models or not ModelStore(inputs.spark, args.models).countries():
        raise CommandFailed("--models must name a folder of saved models")
    return ModelStore(inputs.spark, args.models)


def _grain_kwargs(args: Arguments) -> dict[str, str]:
    return {"grain": args.grain} if args.grain else {}


def _filter_kwargs(function: Callable, kwargs: dict[str, object]) -> dict[str, object]:
    return {
        name: value
        for name, value in kwargs.items()
        if name in inspect.signature(function).parameters
    }


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _alias(text: str) -> tuple[str, str]:
    field, _, column = text.rpartition("=")
    if not field or field in FARE_QUOTES_SCHEMA or column not in FARE_QUOTES_SCHEMA:
        raise argparse.ArgumentTypeError(
            "expected FIELD=COLUMN, where only the second is a column of the fare tables"
        )
    return field, column


def _catalog_table(text: str) -> tuple[str, str]:
    table, _, name = text.partition("=")
    if table not in INPUT_SCHEMAS or not name:
        raise argparse.ArgumentTypeError(
            f"expected INPUT=NAME, with INPUT one of {', '.join(INPUT_SCHEMAS)}"
        )
    return table, name


def _country_table(text: str) -> tuple[str, str, str]:
    key, _, location = text.partition("=")
    table, _, country = key.partition(".")
    if table not in FARE_TABLES or not country or not location:
        raise argparse.ArgumentTypeError(
            f"expected INPUT.COUNTRY=PLACE, with INPUT one of {', '.join(FARE_TABLES)}"
        )
    return table, country, location


def _build_common_parser(reads_tables: bool = True) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    defaults = RunSettings()
    add = parser.add_argument_group("inputs and settings").add_argument
    add(
        "--data",
        required=reads_tables,
        default="",
        help="folder that holds <table>.parquet for each input table",
    )
    add(
        "--table",
        type=_catalog_table,
        action="append",
        default=[],
        metavar="INPUT=NAME",
        help="use a catalog table",
    )
    add(
        "--country-table",
        type=_country_table,
        action="append",
        default=[],
        metavar="INPUT.COUNTRY=PLACE",
        help="one country's fares, without a country column: a path, or table:DATABASE.NAME",
    )
    add(
        "--quarantine", help="folder for malformed rows (default: spark.checkpoint.dir)"
    )
    add(
        "--run-date",
        type=date.fromisoformat,
        default=business_today(),
        help="default: today at UTC-04:00",
    )
    add("--countries", nargs="+", help="default: all that have tree settings")
    add(
        "--trees",
        help="JSON file of tree settings by country, as saved by tune_country_settings",
    )
    add("--rounds", type=int, help="fit this many trees in every country")
    add(
        "--horizon",
        type=int,
        default=defaults.horizon,
        help="days before departure from which to estimate",
    )
    add("--lags", type=int, default=defaults.lags, help="earlier prices per estimate")
    add("--training-years", type=int, default=defaults.training_years)
    add("--training-months", type=int, default=defaults.training_months)
    add("--outlier-neighbours", type=int, default=defaults.outliers.neighbours)
    add("--outlier-share", type=float, default=defaults.outliers.share)
    add(
        "--outlier-measure", choices=OUTLIER_MEASURES, default=defaults.outliers.measure
    )
    add("--log-level", choices=LOG_LEVELS, default="INFO")
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(
        "seatgauge", description="Estimate competitors' load factors from their fares."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable, *required_options: str) -> Callable:
        common_parser = _build_common_parser(reads_tables=handler is not _package)
        subparser = commands.add_parser(
            name,
            parents=[common_parser],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(handler=handler)
        for option in required_options:
            is_estimate_target = option == "--target" and handler in (
                _estimate,
                _nightly,
                _catch_up,
                _score,
            )
            subparser.add_argument(
                option,
                required=True,
                metavar="FOLDER|table:NAME" if is_estimate_target else "FOLDER",
            )
        return subparser.add_argument

    add_command("estimate", _estimate, "--target")("country")
    add_command("nightly", _nightly, "--target")
    add_command("catch-up", _catch_up, "--target")(
        "--first-day", type=date.fromisoformat, required=True
    )
    add_command("train", _train, "--models")
    add_command("refresh", _refresh, "--models", "--target")
    add_command("score", _score, "--models", "--target")(
        "--competitor", nargs=2, metavar=("COUNTRY", "NAME")
    )
    add_command("reconcile", _reconcile, "--ledgers", "--target")(
        "--rehash", action="store_true", help="hash old rows too"
    )
    add_command("roll-features", _roll_features, "--target")("--grain", choices=GRAINS)
    add_command("backfill", _backfill, "--target")(
        "--first-day", type=date.fromisoformat, required=True
    )

    add = add_command("package", _package, "--series", "--models")
    add(
        "--validation-days",
        type=int,
        default=0,
        help="choose the rounds by stopping early on the last days' flights",
    )
    add(
        "--grid",
        type=json.loads,
        help='settings to compare by cross-validation, such as {"max_depth": [3, 5]}',
    )

    add = add_command("colocate", _colocate)
    add("database")
    add(
        "load_id",
        help="a name for this load; one that the tables already hold is skipped",
    )
    add("--buckets", type=int, required=True, help="the same for all loads")

    add = add_command("merge", _merge, "--target")
    add("input", choices=("inventory", "fare_history", "fare_feed", "estimate_log"))
    add("--grain", choices=GRAINS)

    add = add_command("stream", _stream, "--target")
    add("name", choices=STREAMS)
    add(
        "--every",
        help="an interval such as '5 minutes' (default: stop once all files are in)",
    )
    add("--models", metavar="FOLDER", help="saved models, for the estimates stream")
    add(
        "--silent-hours",
        type=_hours,
        default=silence.INACTIVITY_TIMEOUT,
        help="the longest silence without an alarm",
    )
    add("--grain", choices=GRAINS)

    add = add_command("query", _query)
    add("name")
    add(
        "--output",
        metavar="FOLDER",
        help="where the query keeps the tables or models that it writes",
    )
    add(
        "--models",
        metavar="FOLDER",
        help="saved models, for the queries that can do without training",
    )
    add(
        "--save",
        metavar="FOLDER",
        help="write the result as Parquet instead of showing its first rows",
    )

    def add_standalone_command(
        name: str, handler: Callable, *positional_args: str
    ) -> Callable:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler, data=None, log_level="INFO")
        for argument in positional_args:
            subparser.add_argument(argument)
        return subparser.add_argument

    add_ingest_argument = add_standalone_command(
        "ingest", _ingest, "deliveries", "target", "load_id"
    )
    for add in (
        add_ingest_argument,
        add_standalone_command("retry", _retry, "target", "load_id"),
    ):
        add(
            "--alias",
            type=_alias,
            action="append",
            default=[],
            metavar="FIELD=COLUMN",
            help="a column's other name",
        )

    add_standalone_command("compact", _compact, "table", "target")
    add_standalone_command("drift", _drift, "deliveries", "target")
    add_standalone_command("rebucket", _rebucket, "database", "target", "buckets")
    add_standalone_command("score-series", _score_series, "series", "models", "target")
    commands.add_parser("list", help="List the named queries.")
    return parser


def _build_inputs(spark: SparkSession, args: Arguments) -> Inputs:
    overrides = {table: spark.table(name) for table, name in args.table}
    country_tables: dict[str, dict[str, str]] = {}
    for table, country, location in args.country_table:
        country_tables.setdefault(table, {})[country] = location
    return Inputs(
        spark,
        args.data,
        overrides,
        quarantine=args.quarantine,
        country_tables=country_tables,
    )


def _build_run_settings(spark: SparkSession, args: Arguments) -> RunSettings:
    run = RunSettings(
        run_date=args.run_date,
        horizon=args.horizon,
        lags=args.lags,
        training_years=args.training_years,
        training_months=args.training_months,
        outliers=OutlierSettings(
            args.outlier_neighbours, args.outlier_share, args.outlier_measure
        ),
    )
    if args.trees:
        run = run.with_country_trees(Location(spark, args.trees).read_json())
    if args.rounds:
        run = run.with_trees(rounds=args.rounds)
    return run.for_countries(args.countries) if args.countries else run


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(named_queries().items()):
            print(f"{name}: {inspect.getdoc(query)}")
        return 0

    spark = SparkSession.getActiveSession() or build_session()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(args.log_level)
    try:
        if args.data is None:
            args.handler(spark, args)
        else:
            args.handler(
                _build_inputs(spark, args), _build_run_settings(spark, args), args
            )
    except (
        CommandFailed,
        NothingQuarantined,
        OtherLoads,
        SchemaMismatch,
        UnfitModel,
    ) as error:
        log.error("%s", error)
        return 1
    return 0
