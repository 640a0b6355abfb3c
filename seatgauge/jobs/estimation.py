"""Jobs that publish estimates: a daily single-country run, a nightly run for all countries, and a backfill."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatgauge.jobs import extraction, scoring, training
from seatgauge.models.boosting import ModelSet
from seatgauge.models.store import ModelStore
from seatgauge.operators.estimates import prediction_output, with_published_estimate
from seatgauge.runtime import collect_summary, run_concurrently, materialize
from seatgauge.settings import RunSettings, date_range
from seatgauge.sources.append_table import AppendTable
from seatgauge.sources.catalog_table import CatalogTable
from seatgauge.sources.files import parse_catalog_table_name
from seatgauge.sources.inputs import Inputs
from seatgauge.sources.schemas import (
    ESTIMATES_SCHEMA,
    STORED_ESTIMATES_SCHEMA,
    SchemaMismatch,
)

log = logging.getLogger(__name__)

EstimateTable = AppendTable | CatalogTable

LOADED = "loaded"
NO_TRAINING_ROWS = "no_training_rows"
NO_SCORABLE_FLIGHTS = "no_scorable_flights"


@dataclass(frozen=True)
class CountryOutcome:
    """The result of a run for one country."""

    country: str
    outcome: str
    row_count: int
    train_mae: float | None

    @property
    def failed(self) -> bool:
        """True if no model could be trained for the country. Having no flights to score is not a failure."""
        return self.outcome == NO_TRAINING_ROWS


def open_estimate_table(spark: SparkSession, target: str) -> EstimateTable:
    """Open and validate the table that all runs publish to. ``target`` is a directory or ``table:<catalog name>``.

    An existing catalog table only needs the eight published columns.
    """
    if name := parse_catalog_table_name(target):
        table = CatalogTable(
            spark,
            name,
            STORED_ESTIMATES_SCHEMA,
            optional=STORED_ESTIMATES_SCHEMA.keys() - ESTIMATES_SCHEMA,
        )
    else:
        table = AppendTable(spark, target, STORED_ESTIMATES_SCHEMA)
    table.check()
    return table


def read_published_estimates(target: EstimateTable) -> DataFrame:
    """Read the eight published columns of the stored estimates."""
    return target.read().select(*ESTIMATES_SCHEMA)


def publish(
    target: EstimateTable, estimates: DataFrame, load_id: str | None = None
) -> int:
    """Append estimates as one load and return the row count. Idempotent only when a ``load_id`` is given.

    A missing ``loaded_at`` column defaults to the current time, and a missing ``country`` column to null.
    """
    default_columns = {
        "country": F.lit(None).cast("string"),
        "loaded_at": F.lit(datetime.now(timezone.utc)),
    }
    missing_columns = {
        name: value
        for name, value in default_columns.items()
        if name not in estimates.columns
    }
    count = target.append(estimates.withColumns(missing_columns), load_id)
    if count:
        log.info("appended %d estimates to %s", count, target.name)
    else:
        log.warning("no estimates to append; %s is unchanged", target.name)
    return count


def publish_scored(target: EstimateTable, scored: DataFrame, run: RunSettings) -> int:
    """Publish scored competitor flights, using the run date as the observation date."""
    return publish(
        target,
        materialize(prediction_output(scored, F.lit(run.run_date), keep=["country"])),
    )


def estimate_country(
    inputs: Inputs,
    target: str,
    country: str,
    run: RunSettings | None = None,
    store: ModelStore | None = None,
) -> CountryOutcome:
    """Run the daily job: train one country's model, score its competitors, and append the estimates.

    If ``run`` is omitted, default settings apply and the run date is today's business date. If ``store`` is given,
    the model is saved there and reused by later runs for the same date, regardless of their target.
    """
    run = (run or RunSettings()).for_countries([country])
    table = open_estimate_table(inputs.spark, target)
    train = (
        partial(training.saved_or_trained, inputs, store)
        if store
        else partial(training.train_models, inputs)
    )
    models, estimates = _compute_estimates(inputs, run, partial(train, run))
    return _build_outcome(country, models, publish(table, estimates))


class NightlyRun:
    """A job that loads estimates for multiple countries into one table and can resume after any interruption.

    Each country's estimates form one load, identified by run date and country. Outcomes and the run's models
    are persisted alongside the table, so a restart does not retrain.
    """

    def __init__(
        self, inputs: Inputs, target: str, run: RunSettings | None = None
    ) -> None:
        self.inputs = inputs
        self.run = run or RunSettings()
        self.table = open_estimate_table(inputs.spark, target)
        if isinstance(self.table, CatalogTable) and not self.table.remembers_loads:
            raise SchemaMismatch(
                f"{target} lacks the column load_id, by which a restart knows what is loaded"
            )
        self._work = self.table.folder / "_runs" / self.run.run_date.isoformat()
        self.store = ModelStore(inputs.spark, (self._work / "models").path)

    def steps(self, countries: Sequence[str]) -> Iterator[CountryOutcome]:
        """Load pending countries one at a time, yielding the outcome of each."""
        pending = [
            country
            for country in dict.fromkeys(countries)
            if not self.table.has_load(self._load_id(country))
        ]
        log.info(
            "%s: %d of %d countries are left to load",
            self.run.run_date,
            len(pending),
            len(set(countries)),
        )
        if not pending:
            return
        run = self.run.for_countries(pending)
        train = partial(training.saved_or_trained, self.inputs, self.store, run)
        models, estimates = _compute_estimates(self.inputs, run, train)
        counts = dict(collect_summary(estimates.groupBy("country").count()))
        for country in pending:
            outcome = _build_outcome(country, models, counts.get(country, 0))
            (self._work / "attempts" / country / f"{time.time_ns()}.json").write_json(
                asdict(outcome)
            )
            if outcome.outcome == LOADED:
                publish(
                    self.table,
                    estimates.where(F.col("country") == country),
                    self._load_id(country),
                )
            else:
                log.warning("%s: no estimates to append", country)
            yield outcome

    def complete(self, countries: Sequence[str]) -> list[CountryOutcome]:
        """Run to completion and return the outcome for every country, including those already loaded."""
        for outcome in self.steps(countries):
            log.info(
                "%s: %s, %d rows", outcome.country, outcome.outcome, outcome.row_count
            )
        return [self.recorded_outcome(country) for country in dict.fromkeys(countries)]

    def recorded_outcome(self, country: str) -> CountryOutcome | None:
        """Return a country's latest outcome, or None if there was no attempt or it was interrupted before loading."""
        attempts_dir = self._work / "attempts" / country
        attempt_files = [
            name for name in attempts_dir.names() if name.endswith(".json")
        ]
        if not attempt_files:
            return None
        outcome = CountryOutcome(**(attempts_dir / attempt_files[-1]).read_json())
        return (
            outcome
            if outcome.outcome != LOADED or self.table.has_load(self._load_id(country))
            else None
        )

    def _load_id(self, country: str) -> str:
        return f"{self.run.run_date}-{country}"


def find_missing_dates(
    target: EstimateTable, start_date: date, end_date: date
) -> list[date]:
    """Return the dates in an inclusive range that have no estimates in the target table."""
    dates = (
        target.read()
        .select("observation_date")
        .where(F.col("observation_date").between(start_date, end_date))
    )
    existing_dates = {row.observation_date for row in collect_summary(dates.distinct())}
    return [
        day for day in date_range(start_date, end_date) if day not in existing_dates
    ]


def backfill_missing_dates(
    inputs: Inputs, target: EstimateTable, start_date: date, run: RunSettings
) -> Iterator[tuple[date, int]]:
    """Load each missing date from ``start_date`` through the run date, yielding each loaded date and its row count.

    All dates are scored with models trained as of ``start_date``, which are persisted for restarts. Each date uses
    only the quotes that had arrived by the end of that day.
    """
    missing_dates = find_missing_dates(target, start_date, run.run_date)
    if not missing_dates:
        return
    store = ModelStore(
        inputs.spark, (target.folder / "_runs" / start_date.isoformat() / "models").path
    )
    tasks = [
        partial(training.saved_or_trained, inputs, store, run.on(start_date)),
        partial(
            materialize,
            extraction.build_historical_scoring_features(inputs, missing_dates, run),
        ),
    ]
    models, features = run_concurrently(inputs.spark, tasks)
    scored = with_published_estimate(models.score(features))
    estimates = materialize(
        prediction_output(scored, F.col("run_date"), keep=["country"])
    )
    for day in missing_dates:
        count = publish(
            target, estimates.where(F.col("observation_date") == day), f"catch-up-{day}"
        )
        if count:
            yield day, count


def catch_up(
    inputs: Inputs, target: EstimateTable, start_date: date, run: RunSettings
) -> dict[date, int]:
    """Backfill all missing dates and return the row count for each loaded date."""
    return dict(backfill_missing_dates(inputs, target, start_date, run))


def _compute_estimates(
    inputs: Inputs, run: RunSettings, get_models: Callable[[], ModelSet]
) -> tuple[ModelSet, DataFrame]:
    """Return the run's country models and materialized estimates. Features are built concurrently with training."""
    get_features = partial(
        scoring.checked_features, inputs.for_countries(*run.trees), run
    )
    models, features = run_concurrently(inputs.spark, [get_models, get_features])
    scored = scoring.score_features(features, models)
    return models, materialize(
        prediction_output(scored, F.lit(run.run_date), keep=["country"])
    )


def _build_outcome(country: str, models: ModelSet, row_count: int) -> CountryOutcome:
    model = models.models.get((country,))
    if model is None:
        log.error("%s: the run failed, as there are no training rows", country)
        return CountryOutcome(country, NO_TRAINING_ROWS, 0, None)
    return CountryOutcome(
        country,
        LOADED if row_count else NO_SCORABLE_FLIGHTS,
        row_count,
        model.train_mae,
    )
