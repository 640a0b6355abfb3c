"""Tests for training, saving, scoring and explaining the per-country models."""

import shutil
from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from seatgauge import Inputs
from seatgauge.functions.flights import COMPETITOR_FLIGHT_KEY, OWN_FLIGHT_KEY
from seatgauge.jobs import extraction
from seatgauge.models import ridge
from seatgauge.models.store import ModelStore
from seatgauge.operators.encoding import dense_inputs
from seatgauge.plans import model_inputs_sql
from seatgauge.runtime import materialize
from tests.compare import assert_same_rows, run_sql
from tests.trial import TRIAL_ROUNDS, TRIAL_RUN


@pytest.fixture(scope="module")
def features(spark, small_dir):
    return materialize(extraction.scoring_features(Inputs(spark, small_dir), TRIAL_RUN))


def test_models_are_fitted_on_training_matrix_and_beat_mean_baseline(models, small_dir):
    matrix = run_sql(small_dir, model_inputs_sql.TRAINING_MATRIX).to_pandas()
    assert len(models.models) == 6
    for (country,), model in models.models.items():
        country_pdf = matrix[matrix.country == country]
        assert model.fitted_on.row_count == len(country_pdf)
        assert model.fitted_on.flights == len(
            country_pdf.drop_duplicates(list(OWN_FLIGHT_KEY))
        )
        assert model.baseline_mae == pytest.approx(
            (country_pdf.lf - country_pdf.lf.mean()).abs().mean()
        )
        assert (
            model.rounds == TRIAL_ROUNDS and model.train_mae < 0.7 * model.baseline_mae
        )
    assert_same_rows(
        models.columns, run_sql(small_dir, model_inputs_sql.FEATURE_COLUMNS)
    )


def test_feature_vector_matches_encoded_inputs(training):
    matrix_df = training.group_matrix(("PE",))
    assert (
        matrix_df.where(vector_to_array("features") == dense_inputs()).count()
        == training.groups["PE",].row_count
    )


def test_combined_predictions_match_single_model_predictions(training, models):
    columns = [*OWN_FLIGHT_KEY, "pos", "prediction"]
    expected_df = (
        models.models["EC",]
        .ensembles[0]
        .trees.transform(training.group_matrix(("EC",)))
    )
    assert_same_rows(
        models.predict(training.matrix).where("country = 'EC'").select(columns),
        expected_df.select(columns),
    )


def test_load_rejects_mismatched_lag_count(spark, model_dir):
    with pytest.raises(ValueError, match="10 lags"):
        ModelStore(spark, model_dir).load(lags=10)


def test_load_rejects_model_saved_for_another_country(spark, model_dir, tmp_path):
    shutil.copytree(f"{model_dir}/EC", tmp_path / "CL")
    with pytest.raises(ValueError, match="saved for EC"):
        ModelStore(spark, str(tmp_path)).load(TRIAL_RUN.lags)


def test_ridge_fit_raises_when_not_converged(training, monkeypatch):
    monkeypatch.setattr(
        ridge, "LinearRegression", partial(ridge.LinearRegression, solver="l-bfgs")
    )
    monkeypatch.setattr(ridge, "MAX_STEPS", 3)
    with pytest.raises(RuntimeError, match="did not converge in 3 steps"):
        ridge.fit_ridge(training)


def test_ridge_estimates_match_closed_form_solution(training, models, features):
    train_pdf = training.matrix.select(
        "country", "lf", dense_inputs().alias("inputs")
    ).toPandas()
    estimates_df = ridge.predict_ridge(
        models.encode(features), ridge.fit_ridge(training)
    )
    scored_pdf = estimates_df.select(
        "country", "estimate", dense_inputs().alias("inputs")
    ).toPandas()
    assert len(scored_pdf) == features.count()
    for country, country_scored in scored_pdf.groupby("country"):
        country_train = train_pdf[train_pdf.country == country]
        inputs = np.stack(country_train.inputs)
        mean = inputs.mean(axis=0)
        scale = np.where(inputs.std(axis=0) < 1e-9, np.inf, inputs.std(axis=0))
        standardized = (inputs - mean) / scale
        gram = standardized.T @ standardized / len(
            country_train
        ) + ridge.PENALTY * np.eye(len(mean))
        weights = np.linalg.solve(
            gram,
            standardized.T
            @ (country_train.lf - country_train.lf.mean())
            / len(country_train),
        )
        expected = (
            country_train.lf.mean()
            + (np.stack(country_scored.inputs) - mean) / scale @ weights
        )
        np.testing.assert_allclose(country_scored.estimate, expected, atol=1e-9)
