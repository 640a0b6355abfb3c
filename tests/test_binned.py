"""Tests for trees fitted on streamed blocks of binned features, with MLlib as the reference."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from seatgauge import Inputs
from seatgauge.jobs import extraction
from seatgauge.models import binned, boosting
from seatgauge.models.binned import BinnedExamples
from seatgauge.models.boosting import fit_models, fit_trees, materialize_examples
from seatgauge.models.mllib_trees import parse_trees
from seatgauge.models.pipeline import LoadFactorEstimator
from seatgauge.models.refresh import RefreshPolicy, extend_models
from seatgauge.models.store import ModelStore
from seatgauge.models.training_set import with_feature_vector
from seatgauge.models.tree_tasks import RESIDUAL_UNIT
from seatgauge.runtime import materialize
from seatgauge.settings import TreeSettings
from tests.trial import TRIAL_RUN

RUN = TRIAL_RUN.for_countries(["PE"]).with_trees(rounds=3)
NO_SAMPLING_SETTINGS = TreeSettings(
    max_depth=3, column_share=1.0, row_share=1.0, learning_rate=0.3, rounds=4
)
ROWS, LAGS, WIDTH = 3000, 1, 7


@pytest.fixture(scope="module")
def rows(spark):
    """Synthetic encoded rows with four numeric features (one constant) and at most one of three one-hot slots set."""
    return materialize(
        spark.range(0, ROWS, 1, 3).selectExpr(
            "id",
            "date_from_unix_date(int(id div 30)) AS departure_date",
            "array(double(id % 7), id % 11 / 3, -double(id % 13), 1D) AS numeric_inputs",
            "if(id % 4 < 3, array(4 + id % 4), array()) AS hot_slots",
            "sin(id % 7) + id % 11 * (id % 13) / 50 + if(id % 4 = 1, 1, 0) + rand(1) AS label",
        )
    )


@pytest.fixture
def without_mllib(monkeypatch):
    monkeypatch.setattr(boosting, "MAX_CACHED_ROWS", 0)
    monkeypatch.setattr(
        GBTRegressor, "fit", lambda *_: pytest.fail("MLlib would cache every row")
    )


@pytest.fixture
def passes(monkeypatch):
    """Record one list entry per histogram pass over the binned examples."""
    calls, original = [], BinnedExamples._histograms
    monkeypatch.setattr(
        BinnedExamples,
        "_histograms",
        lambda *args, **kwargs: calls.append(1) or original(*args, **kwargs),
    )
    return calls


def test_binned_trees_match_mllib_without_sampling(rows, monkeypatch):
    for name, value in {
        "ROWS_PER_TASK": 1000,
        "MAX_PARTIAL_SUMS": 2,
        "LEAVES_PER_JOB": 1,
    }.items():
        monkeypatch.setattr(binned, name, value)
    monkeypatch.setattr(binned, "CHECKPOINT_INTERVAL", 2)
    features_df = with_feature_vector(rows, LAGS, WIDTH)
    expected = fit_trees(
        materialize_examples(features_df, F.col("label")), NO_SAMPLING_SETTINGS
    )
    actual = fit_trees(
        BinnedExamples.pack(rows, LAGS, WIDTH, ROWS), NO_SAMPLING_SETTINGS
    )
    predictions = [
        model.transform(features_df).select("prediction").collect()
        for model in (actual, expected)
    ]
    np.testing.assert_allclose(*predictions, rtol=0, atol=RESIDUAL_UNIT)
    assert (actual.treeWeights, actual.totalNumNodes) == (
        expected.treeWeights,
        expected.totalNumNodes,
    )
    np.testing.assert_allclose(
        actual.featureImportances.toArray(), expected.featureImportances.toArray()
    )


def test_features_are_computed_only_for_sampled_rows(spark, capsys):
    row_count = 5 * binned.EDGE_SAMPLE_ROWS
    df = (
        spark.range(0, 2 * row_count, 1, 3)
        .where("id % 2 = 0")
        .selectExpr("array(sqrt(id)) AS numeric_inputs")
    )
    sample_df = binned.sample_for_bin_edges(df, row_count)
    assert sample_df.collect() == df.sample(0.2, binned.SEED).collect()
    sample_df.explain()
    plan = capsys.readouterr().out
    assert plan.index("SQRT") < plan.index("rand(")


def test_rows_are_subsampled_per_tree_and_extra_rounds_preserve_earlier_trees(rows):
    examples = BinnedExamples.pack(rows, LAGS, WIDTH, ROWS)
    settings = replace(NO_SAMPLING_SETTINGS, row_share=0.5, max_depth=1)
    trees = examples.fit(settings)
    sample_sizes = [tree.nodes[0].rows for tree in trees]
    assert len(set(sample_sizes)) > 1 and sample_sizes == pytest.approx(
        [ROWS / 2] * settings.rounds, rel=0.1
    )
    assert examples.fit(replace(settings, rounds=2)) == trees[:2]


def test_fit_together_matches_separate_fits(rows, monkeypatch):
    monkeypatch.setattr(binned, "CHECKPOINT_INTERVAL", 2)
    monkeypatch.setattr(binned, "LEAVES_PER_JOB", 1)
    overrides = (
        {"rounds": 1},
        {"rounds": 3},
        {"max_depth": 1, "row_share": 0.5, "column_share": 0.6, "rounds": 5},
    )
    examples = BinnedExamples.pack(rows, LAGS, WIDTH, ROWS)
    variants = [replace(NO_SAMPLING_SETTINGS, **params) for params in overrides]
    assert examples.fit_together(variants) == [
        examples.fit(settings) for settings in variants
    ]


def test_param_grid_needs_no_more_passes_than_deepest_variant(
    training, without_mllib, passes
):
    grid = {
        (str(depth),): {"max_depth": depth, "learning_rate": depth / 10, "rounds": 2}
        for depth in (1, 2, 3)
    }
    models = boosting.fit_variants(replace(training, run=RUN), grid)
    assert len(passes) == 2 * 3
    last_trees = [models["PE", depth].trees[-1] for depth in "123"]
    assert [(len(tree.nodes), tree.weight) for tree in last_trees] == [
        (3, 0.05),
        (7, 0.1),
        (15, 0.15),
    ]


def test_large_country_model_is_fitted_saved_and_extended_without_caching(
    spark, training, without_mllib, tmp_path
):
    training_set = replace(training, run=RUN)
    models = fit_models(training_set).with_training_errors(training_set)
    model = models.models["PE",]
    store = ModelStore(spark, str(tmp_path))
    assert model.train_mae < 0.7 * model.baseline_mae
    store.save(models)
    assert store.load(RUN.lags).models["PE",].trees == model.trees
    assert store.nodes().where("gain > 0").count() == 7 * model.rounds

    extended = replace(
        models,
        models=extend_models(models, training_set, [("PE",)], RefreshPolicy(rounds=1)),
    )
    assert (
        extended.with_training_errors(training_set).models["PE",].train_mae
        < model.train_mae
    )


def test_large_pipeline_model_matches_daily_model(
    spark, small_dir, training, without_mllib, tmp_path
):
    own_flights_df = extraction.own_flights(Inputs(spark, small_dir), RUN)
    LoadFactorEstimator.for_country("PE", RUN).fit(own_flights_df).save(
        str(tmp_path / "model")
    )
    gbt_stage = PipelineModel.load(str(tmp_path / "model")).stages[-2]
    daily_model = fit_models(replace(training, run=RUN)).models["PE",]
    assert (gbt_stage.numFeatures, gbt_stage.getMaxDepth()) == (
        len(daily_model.inputs),
        RUN.trees["PE"].max_depth,
    )
    assert parse_trees(gbt_stage) == daily_model.trees


def test_estimator_shares_passes_across_param_maps(trainable, without_mllib, passes):
    estimator = LoadFactorEstimator.for_country("PE", RUN.with_trees(rounds=2))
    models = estimator.fit(
        trainable, [{estimator.max_depth: depth} for depth in (2, 3)]
    )
    assert len(passes) == 2 * 3
    assert [model.stages[-2].totalNumNodes for model in models] == [2 * 7, 2 * 15]


def test_predict_uses_one_vectorized_udf_for_all_models(training, models, capsys):
    models.predict(training.matrix).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "UDF(" not in plan


def test_training_errors_use_bins_and_match_row_based_errors(
    training, without_mllib, monkeypatch
):
    training_set = replace(training, run=RUN)
    models = fit_models(training_set)
    expected = models.with_training_errors(replace(training_set)).models["PE",]
    monkeypatch.setattr(
        boosting.ModelSet,
        "predict",
        lambda *_: pytest.fail("all rows would be expanded again"),
    )
    actual = models.with_training_errors(training_set).models["PE",]
    assert actual.train_mae == pytest.approx(expected.train_mae, rel=1e-12)
    assert actual.baseline_mae == pytest.approx(expected.baseline_mae, rel=1e-12)


def test_can_apply_rejects_split_threshold_inside_bin(rows):
    examples = BinnedExamples.pack(rows, LAGS, WIDTH, ROWS)
    trees = examples.fit(replace(NO_SAMPLING_SETTINGS, rounds=1))
    assert examples.can_apply(trees)
    trees[0].nodes[0] = replace(trees[0].nodes[0], slot=0, cut=2.25)
    assert not examples.can_apply(trees)
