"""Tests for early stopping and final load factor forecasts, covering label selection and accuracy gains."""

import json
from dataclasses import replace
from datetime import date
from functools import partial

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from seatgauge.models.boosting import fit_trees
from seatgauge.plans.competitor_flights_sql import SCORING_FEATURES
from seatgauge.plans.fragments_sql import COMPETITOR_FLIGHT, OWN_FLIGHT
from seatgauge.plans.own_flights_sql import TRAINING_FEATURES
from tests.trial import TRIAL_RUN

RUN_SETTINGS = TRIAL_RUN.for_countries(["CL"])
NOVEMBER = date(2023, 11, 1)
DECEMBER = date(2023, 12, 1)


def noisy_examples(spark, seed):
    features = array_to_vector(F.array(F.col("id") / 200, F.rand(seed))).alias(
        "features"
    )
    return spark.range(0, 200, 1, 1).select(
        (F.col("id") / 200 + F.rand(seed + 1) / 4).alias("label"), features
    )


def test_early_stopping_on_noisy_labels_matches_fixed_round_fit(spark):
    make_examples = partial(noisy_examples, spark)
    settings = replace(
        RUN_SETTINGS.trees["CL"], max_depth=2, learning_rate=0.3, rounds=100_000
    )
    early_stopped_model = fit_trees(
        make_examples(0), settings, validation=make_examples(10)
    )
    fixed_round_model = fit_trees(
        make_examples(0), replace(settings, rounds=early_stopped_model.getNumTrees + 1)
    )
    errors = fixed_round_model.evaluateEachIteration(make_examples(10), "squared")
    assert (
        2 < early_stopped_model.getNumTrees < 50
        and (np.diff(errors[:-1]) < 0).all()
        and errors[-1] > errors[-2]
    )
    assert early_stopped_model.evaluateEachIteration(
        make_examples(10), "squared"
    ) == pytest.approx(errors[:-1])
