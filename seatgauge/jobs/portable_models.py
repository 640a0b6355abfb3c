"""Portable models for other teams, fitted on exported own series and saved as one ``PipelineModel`` per country."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatgauge.models.pipeline import LoadFactorEstimator, NoTrainingRows
from seatgauge.models.selection import FOLDS, Trial, cross_validate
from seatgauge.models.stages import PublishedEstimate, SeriesStatus
from seatgauge.operators.keyed import union_all
from seatgauge.runtime import run_concurrently, create_local_df
from seatgauge.settings import RunSettings
from seatgauge.sources.files import Location

log = logging.getLogger(__name__)

TRIALS_SCHEMA = (
    "country string, rank bigint, settings string, mae double, mae_spread double"
)


def fit_and_save(
    own_series: DataFrame, path: str, run: RunSettings, validation_days: int = 0
) -> list[str]:
    """Fit and save a model for each of the run's countries that has training rows, and return those countries.

    Each model is published atomically to ``<path>/<country>``, can be copied anywhere, and loads with
    ``PipelineModel.load``. If any country already has a model, ``FileExistsError`` is raised before fitting starts.
    ``validation_days`` enables early stopping.
    """

    def fit(country: str) -> PipelineModel:
        estimator = LoadFactorEstimator.for_country(country, run)
        return estimator.fit(own_series, {estimator.validation_days: validation_days})

    return _save_country_models(
        Location(own_series.sparkSession, path), list(run.trees), fit
    )


def tune_and_save(
    own_series: DataFrame,
    path: str,
    run: RunSettings,
    param_grid: Mapping[str, Sequence],
    num_folds: int = FOLDS,
) -> DataFrame:
    """Like ``fit_and_save``, but run a grid search over ``param_grid`` and save each country's best model.

    Returns all trials, with the saved one ranked first. A country with too few flights to fill every fold gets no
    model and no rows.
    """
    trials: dict[str, list[Trial]] = {}

    def fit(country: str) -> PipelineModel:
        model, trials[country] = cross_validate(
            own_series, country, run, param_grid, num_folds
        )
        return model

    rows = [
        (country, rank, json.dumps(trial.settings), trial.mae, trial.mae_spread)
        for country in _save_country_models(
            Location(own_series.sparkSession, path), list(run.trees), fit
        )
        for rank, trial in enumerate(trials[country], 1)
    ]
    return create_local_df(own_series.sparkSession, rows, TRIALS_SCHEMA)


def score_series(competitor_series: DataFrame, path: str) -> DataFrame:
    """Score each series with its country's saved model, or set its status to 'no_model' if there is none.

    No shuffle is needed. If the export is partitioned by country, each file is read once.
    """
    model_dir = Location(competitor_series.sparkSession, path)
    country_col = F.col("country")
    countries = [name for name in model_dir.names() if not name.startswith(("_", "."))]
    models = run_concurrently(
        model_dir.spark,
        [partial(PipelineModel.load, (model_dir / name).path) for name in countries],
    )
    scored_dfs = [
        model.transform(competitor_series.where(country_col == name))
        for name, model in zip(countries, models)
    ]

    unmatched_df = competitor_series.where(
        country_col.isNull() | ~country_col.isin(countries)
    )
    unscored_df = (
        SeriesStatus(countries=[], lags=0)
        .transform(unmatched_df)
        .withColumn("prediction", F.lit(None).cast("double"))
    )
    return union_all([*scored_dfs, PublishedEstimate().transform(unscored_df)])


def _save_country_models(
    model_dir: Location, countries: Sequence[str], fit: Callable[[str], PipelineModel]
) -> list[str]:
    if existing := sorted(set(countries).intersection(model_dir.names())):
        raise FileExistsError(
            f"{model_dir.path} already holds models of {', '.join(existing)}"
        )

    def save(country: str) -> bool:
        try:
            model = fit(country)
        except NoTrainingRows as exc:
            log.warning("%s gets no model: %s", country, exc)
            return False
        staging_dir = model_dir / f"_draft-{uuid.uuid4().hex}"
        model.save(staging_dir.path)
        staging_dir.publish_as(model_dir / country)
        return True

    saved_flags = run_concurrently(
        model_dir.spark, [partial(save, country) for country in countries]
    )
    return [country for country, is_saved in zip(countries, saved_flags) if is_saved]
