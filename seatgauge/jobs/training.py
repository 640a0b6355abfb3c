"""Full and incremental training of per-country models from the raw tables."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date, datetime, time, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatgauge.functions.measures import mean_absolute_error
from seatgauge.jobs import extraction
from seatgauge.models.boosting import ModelSet, fit_models
from seatgauge.models.refresh import (
    RefreshPolicy,
    extend_models,
    build_incremental_training_set,
)
from seatgauge.models.store import ModelStore, UnfitModel
from seatgauge.models.training_set import TrainingSet
from seatgauge.operators.keyed import union_all
from seatgauge.runtime import (
    collect_summary,
    run_concurrently,
    materialize,
    make_unique_path,
    create_local_df,
)
from seatgauge.settings import BUSINESS_UTC_OFFSET, RunSettings, date_range
from seatgauge.sources.inputs import Inputs

log = logging.getLogger(__name__)

REFRESH_SCHEMA = (
    "country string, action string, new_flights bigint, new_rows bigint, rounds bigint, "
    "train_mae double, mae_before double, mae_after double"
)


def materialize_trainable_flights(inputs: Inputs, run: RunSettings) -> DataFrame:
    """Materialize the trainable series for countries with tree settings. Malformed snapshots are quarantined."""
    country_inputs = inputs.for_countries(*run.trees)
    return materialize(
        extraction.get_trainable_flights(
            country_inputs, run, extraction.screen_snapshots(country_inputs)
        )
    )


def prepare_training(inputs: Inputs, run: RunSettings) -> TrainingSet:
    """Build the run's training set and log how many flights are excluded for a short booking curve."""
    flights = materialize_trainable_flights(inputs, run)
    tasks = [
        partial(TrainingSet.prepare, flights, run),
        partial(extraction.count_short_curves, flights, run),
    ]
    return run_concurrently(inputs.spark, tasks)[0]


def prepare_all_countries(inputs: Inputs, run: RunSettings) -> TrainingSet:
    """Build the training set for every country in the data, whether or not it has tree settings."""
    return TrainingSet.prepare(
        materialize(extraction.get_trainable_flights(inputs, run)), run
    )


def train_models(inputs: Inputs, run: RunSettings) -> ModelSet:
    """Fit a model for each country that has settings and training rows, and log its training error."""
    training_set = prepare_training(inputs, run)
    models = fit_models(training_set).with_training_errors(training_set)
    for country in training_set.run.trees:
        if (country,) in models.models:
            log.info(
                "%s: training mean absolute error %.4f",
                country,
                models.models[country,].train_mae,
            )
        else:
            log.warning("%s: no training rows, so no model", country)
    return models


def saved_or_trained(inputs: Inputs, store: ModelStore, run: RunSettings) -> ModelSet:
    """Load the run's models, training and saving only the missing ones so that a restart refits nothing.

    Raises ``UnfitModel`` if a saved model has a different run date or different settings.
    """
    saved = store.load(run.lags, run.trees)
    for (country,), model in saved.models.items():
        if mismatched_settings := [
            name
            for name, value in run.recipe(country).items()
            if model.recipe.get(name) != value
        ]:
            raise UnfitModel(
                f"{store.path} holds a model of {country} with another {', '.join(mismatched_settings)}"
            )
    missing_countries = [
        country for country in run.trees if (country,) not in saved.models
    ]
    if not missing_countries:
        return saved
    trained = train_models(inputs, run.for_countries(missing_countries))
    store.save(trained)
    return replace(saved, models={**saved.models, **trained.models})


def get_or_create_model_store(
    inputs: Inputs, folder: str | None, run: RunSettings
) -> ModelStore:
    """Open the store in ``folder`` regardless of run date. If no folder is given, train and save to a new store."""
    store = ModelStore(inputs.spark, folder or make_unique_path(inputs.spark, "models"))
    if not folder:
        store.save(train_models(inputs, run))
    return store


def build_training_report(models: ModelSet) -> DataFrame:
    """Return one row per model with its training data summary, training MAE and mean-prediction baseline MAE."""
    schema = "train_mae double, baseline_mae double"
    metrics_df = models.describe(
        lambda model: [(model.train_mae, model.baseline_mae)], schema
    )
    return models.summary.drop("baseline").join(metrics_df, "country")


def refresh_models(
    inputs: Inputs,
    source: ModelStore,
    target: ModelStore,
    run: RunSettings,
    policy: RefreshPolicy = RefreshPolicy(),
) -> DataFrame:
    """Update the models in ``source`` to the run date, save them to ``target``, and report one row per country.

    Only flights that departed or received late-arriving rows since a model was last trained are read, checked for
    outliers and fitted. A country's full training window is read only if the policy requires training from scratch or
    its model was saved without booking curves. ``mae_before`` is the old model's error on the new flights, and
    ``mae_after`` is the new model's in-sample error on them.
    """
    old_models = source.load(run.lags, run.trees)
    outlier_reference = source.yardstick(country for country, in old_models.models)
    incremental_set = build_incremental_training_set(
        _unseen_flights(inputs, old_models, run), old_models, outlier_reference, run
    )
    counts = {
        country: (group.flights, group.row_count)
        for (country,), group in incremental_set.groups.items()
    }
    counts = {country: counts.get(country, (0, 0)) for country in run.trees}
    mae_before = compute_mae_by_country(old_models, incremental_set.series, run)
    actions = {
        country: policy.action(
            old_models.models.get((country,)),
            new_rows,
            mae_before.get(country),
            run.run_date,
        )
        for country, (_, new_rows) in counts.items()
    }
    countries_with_thresholds = {
        row.country for row in collect_summary(outlier_reference.thresholds)
    }
    actions |= {
        country: "retrained"
        for country, in old_models.models
        if country not in countries_with_thresholds
    }
    log.info("refreshing models: %s", actions)

    to_extend = [
        (country,) for country, action in actions.items() if action == "extended"
    ]
    to_train = [
        country
        for country, action in actions.items()
        if action in ("trained", "retrained")
    ]
    trained = (
        train_models(inputs, run.for_countries(to_train))
        if to_train
        else replace(old_models, models={})
    )
    retained = {
        key: model
        for key, model in old_models.models.items()
        if key not in trained.models
    }
    retained |= extend_models(old_models, incremental_set, to_extend, policy)
    target.save(
        replace(old_models, models=retained, yardstick=incremental_set.yardstick)
    )
    target.save(trained)
    new_models = replace(old_models, models=retained | trained.models)

    mae_after = compute_mae_by_country(new_models, incremental_set.series, run)
    report_rows = []
    for (country,), model in new_models.models.items():
        action = (
            "kept" if model is old_models.models.get((country,)) else actions[country]
        )
        metrics = (model.train_mae, mae_before.get(country), mae_after.get(country))
        report_rows.append((country, action, *counts[country], model.rounds, *metrics))
    return create_local_df(inputs.spark, report_rows, REFRESH_SCHEMA)


def compute_mae_by_country(
    models: ModelSet, trainable: DataFrame, run: RunSettings
) -> dict[str, float]:
    """Compute the mean absolute error per country on the given own flight series."""
    predictions = models.predict_own_flights(trainable, run)
    return dict(
        collect_summary(
            predictions.groupBy("country").agg(mean_absolute_error("prediction"))
        )
    )


def _unseen_flights(inputs: Inputs, models: ModelSet, run: RunSettings) -> DataFrame:
    """Materialize the trainable flights that departed or changed since their country's model was last trained."""
    last_trained = {
        country: model.ensembles[-1].run_date
        for (country,), model in models.models.items()
    }
    subsets = []
    for day in set(last_trained.values()) or {run.run_date}:
        country_inputs = inputs.for_countries(
            *[
                country
                for country, trained_on in last_trained.items()
                if trained_on == day
            ]
        )
        changed_keys = materialize(_flights_loaded_since(country_inputs, run, day))
        departure_dates = date_range(day, run.training_span[1])
        subsets.append(
            extraction.get_trainable_flights_subset(
                country_inputs, run, changed_keys, departure_dates
            )
        )
    return materialize(union_all(subsets))


def _flights_loaded_since(inputs: Inputs, run: RunSettings, day: date) -> DataFrame:
    """Find flights with rows loaded from ``day`` up to but excluding the run date, in the business time zone."""
    start, end = (
        datetime.combine(bound, time(), timezone(BUSINESS_UTC_OFFSET))
        for bound in (day, run.run_date)
    )
    is_new = (F.col("loaded_at") >= start) & (F.col("loaded_at") < end)
    return extraction.find_affected_flights(inputs, run, is_new, is_new)
