"""Ridge regression on the tree models' features. It uses no random sampling, which makes it a stable cross-check."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatgauge.functions.measures import array_sum
from seatgauge.models.boosting import materialize_examples
from seatgauge.models.training_set import GroupKey, TrainingSet
from seatgauge.runtime import run_concurrently, create_local_df

PENALTY = 0.01
# A feature or label with a standard deviation below this is treated as constant.
MIN_DEVIATION = 1e-9
# MLlib solves the normal equations for up to 4,096 features, and uses an iterative solver above that.
MAX_STEPS = 2000

MODEL_SCHEMA = (
    "country string, intercept double, inputs array<string>, coefficients array<double>"
)


def fit_ridge(training: TrainingSet, penalty: float = PENALTY) -> DataFrame:
    """Fit a ridge model per country and return its ``intercept``, feature names (``inputs``) and ``coefficients``.

    The fit minimises the mean squared error plus ``penalty`` times the squared standardised coefficients.
    """
    spark = training.flights.sparkSession
    model_rows = run_concurrently(
        spark,
        [partial(_fit_country, training, key, penalty) for key in training.groups],
    )
    return create_local_df(spark, model_rows, MODEL_SCHEMA)


def _fit_country(training: TrainingSet, key: GroupKey, penalty: float) -> tuple:
    group = training.groups[key]
    examples = materialize_examples(training.group_matrix(key))
    sample_stds, label_std = examples.agg(
        Summarizer.std(F.col("features")), F.stddev_pop("label")
    ).first()
    population_stds = sample_stds.toArray() * np.sqrt(1 - 1 / group.row_count)
    nonconstant_indices = np.flatnonzero(population_stds >= MIN_DEVIATION).tolist()

    intercept = group.mean_lf
    coefficients = np.zeros(len(group.inputs))
    if nonconstant_indices and label_std >= MIN_DEVIATION:
        slicer = VectorSlicer(
            inputCol="features", outputCol="varying", indices=nonconstant_indices
        )
        # MLlib divides the penalty by the label's standard deviation, so multiply by it to compensate.
        regression = LinearRegression(
            featuresCol="varying", regParam=penalty * label_std, tol=1e-12
        )
        model = regression.setMaxIter(MAX_STEPS).fit(slicer.transform(examples))
        if model.summary.totalIterations >= MAX_STEPS:
            raise RuntimeError(
                f"the ridge regression of {key[0]} did not converge in {MAX_STEPS} steps"
            )
        intercept, coefficients[nonconstant_indices] = (
            model.intercept,
            model.coefficients.toArray(),
        )
    return *key, intercept, group.inputs, coefficients


def predict_ridge(features_df: DataFrame, models: DataFrame) -> DataFrame:
    """Add the ridge ``estimate`` to encoded rows, dropping rows whose country has no model."""
    numeric_terms = F.transform(
        "numeric_inputs", lambda value, idx: value * F.get("coefficients", idx)
    )
    indicator_terms = F.transform(
        "hot_slots", lambda idx: F.get("coefficients", idx.cast("int"))
    )
    estimate = F.col("intercept") + array_sum(F.concat(numeric_terms, indicator_terms))
    return features_df.join(models, "country").select(
        *features_df.columns, estimate.alias("estimate")
    )
