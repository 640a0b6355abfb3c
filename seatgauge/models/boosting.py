"""Gradient-boosted trees, one model per country. Uses MLlib when the training data fits in memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, partial
from itertools import product

import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatgauge.functions.measures import mean_absolute_error
from seatgauge.models.binned import CHECKPOINT_INTERVAL, BinnedExamples
from seatgauge.models.mllib_trees import mllib_model, parse_trees
from seatgauge.models.training_set import (
    GroupKey,
    GroupSummary,
    TrainingSet,
    OutlierReference,
    encode_flights,
    in_group,
    build_labelled_rows,
    with_feature_vector,
)
from seatgauge.models.tree_tasks import MAX_BINS, SEED, Tree, predict_batch
from seatgauge.operators import encoding
from seatgauge.operators.outliers import BY_COUNTRY
from seatgauge.runtime import (
    collect_summary,
    run_concurrently,
    materialize,
    create_local_df,
)
from seatgauge.settings import RunSettings, TreeSettings

# MLlib caches about 200 MB per fit at this row count, and several fits run concurrently. Larger datasets are binned.
MAX_CACHED_ROWS = 250_000

Examples = DataFrame | BinnedExamples


@dataclass(frozen=True)
class Ensemble:
    """Trees fitted together on one run date, and the weight of their output in a model."""

    trees: GBTRegressionModel
    run_date: date
    weight: float = 1.0


@dataclass(frozen=True)
class Model:
    """A group's trees, with the data summary and settings of the initial fit. Incremental refreshes add one ensemble each."""

    ensembles: tuple[Ensemble, ...]
    fitted_on: GroupSummary
    recipe: Mapping[str, object]
    train_mae: float | None = None
    baseline_mae: float | None = None

    @property
    def inputs(self) -> tuple[str, ...]:
        """The model's feature names, in order."""
        return self.fitted_on.inputs

    @property
    def rounds(self) -> int:
        """The number of trees."""
        return sum(ensemble.trees.getNumTrees for ensemble in self.ensembles)

    @cached_property
    def trees(self) -> list[Tree]:
        """The trees of all ensembles, each with its weight in the model."""
        return [
            tree
            for ensemble in self.ensembles
            for tree in parse_trees(ensemble.trees, ensemble.weight)
        ]


@dataclass(frozen=True)
class ModelSet:
    """Per-group models, applied together in a single pass over the data.

    Newly fitted models include their outlier reference (``yardstick``), which is saved with them for later refreshes.
    """

    spark: SparkSession
    models: Mapping[GroupKey, Model]
    lags: int
    by: tuple[str, ...] = BY_COUNTRY
    yardstick: OutlierReference | None = None

    @cached_property
    def columns(self) -> DataFrame:
        """Each model's features, as ``slot``, ``kind`` and ``name``."""
        return self.describe(
            lambda model: [
                (slot, encoding.get_feature_kind(name), name)
                for slot, name in enumerate(model.inputs)
            ],
            "slot bigint, kind string, name string",
        )

    @cached_property
    def summary(self) -> DataFrame:
        """One row per model. ``baseline`` is the mean label, the constant prediction that a model should beat."""

        def build_rows(model: Model) -> list[tuple]:
            group = model.fitted_on
            return [
                (
                    group.flights,
                    group.row_count,
                    len(group.inputs),
                    model.rounds,
                    group.mean_lf,
                )
            ]

        return self.describe(
            build_rows,
            "flights bigint, row_count bigint, inputs bigint, rounds bigint, baseline double",
        )

    def describe(
        self, build_rows: Callable[[Model], Iterable[Sequence]], schema: str
    ) -> DataFrame:
        """Build a DataFrame of model metadata, prefixing each row with its model's group key."""
        rows = [
            (*key, *row)
            for key, model in self.models.items()
            for row in build_rows(model)
        ]
        return create_local_df(
            self.spark,
            rows,
            ", ".join([*(f"{name} string" for name in self.by), schema]),
        )

    def encode(self, features_df: DataFrame) -> DataFrame:
        """Encode each row using its own model's features. Rows without a model are dropped."""
        return encoding.align_features(features_df, self.columns, self.lags, self.by)

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Add the unrounded ``prediction`` and the ``baseline`` to encoded rows. Rows without a model are dropped."""
        trees = [model.trees for model in self.models.values()]

        def apply(
            model_ids: pa.Array, numeric_inputs: pa.Array, hot_slots: pa.Array
        ) -> pa.Array:
            return predict_batch(trees, model_ids, numeric_inputs, hot_slots)

        lookup_rows = [
            (*key, model.fitted_on.mean_lf, i)
            for i, (key, model) in enumerate(self.models.items())
        ]
        schema = ", ".join(
            [*(f"{name} string" for name in self.by), "baseline double, _model int"]
        )
        joined_df = encoded_df.join(
            F.broadcast(create_local_df(self.spark, lookup_rows, schema)), list(self.by)
        )
        prediction = F.arrow_udf(apply, "double")(
            "_model", "numeric_inputs", "hot_slots"
        )
        return joined_df.withColumn("prediction", prediction).drop("_model")

    def with_leaves(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``leaves``: the row's leaf index in each tree of its model.

        Each model is a separate branch of one conditional expression, so a row only evaluates its own model's trees.
        """
        if not self.models:
            return encoded_df.withColumn("leaves", F.lit(None).cast("array<int>"))
        df = with_feature_vector(
            encoded_df,
            self.lags,
            max(len(model.inputs) for model in self.models.values()),
        )
        branches = []
        for model_id, (key, model) in enumerate(self.models.items()):
            leaf_cols = [
                f"_output_{model_id}_{ensemble_idx}"
                for ensemble_idx in range(len(model.ensembles))
            ]
            for ensemble, leaf_col in zip(model.ensembles, leaf_cols):
                df = ensemble.trees.transform(
                    df, {ensemble.trees.leafCol: leaf_col}
                ).drop("prediction")
            leaves = F.concat(
                *[vector_to_array(F.col(leaf_col)) for leaf_col in leaf_cols]
            )
            branches.append(F.when(in_group(self.by, key), leaves))
        return df.select(
            *encoded_df.columns,
            F.coalesce(*branches).cast("array<int>").alias("leaves"),
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Encode feature rows and run ``predict`` on them."""
        return self.predict(self.encode(features_df))

    def predict_own_flights(
        self, trainable_df: DataFrame, run: RunSettings
    ) -> DataFrame:
        """Run ``predict`` on the labelled rows built from own-flight series."""
        return self.predict(
            build_labelled_rows(
                encode_flights(trainable_df, self.columns, self.by), run
            )
        )

    def with_training_errors(self, training: TrainingSet) -> ModelSet:
        """Return a copy with each model's MAE and baseline MAE computed on its training data.

        Binned training data is reused when all of the model's numeric split thresholds are bin edges.
        """
        packed = training.packed
        binned_keys = [
            key
            for key, model in self.models.items()
            if key in packed and packed[key].can_apply(model.trees)
        ]
        unbinned_models = {
            key: model for key, model in self.models.items() if key not in binned_keys
        }

        def evaluate_binned(key: GroupKey) -> dict[GroupKey, tuple[float, float]]:
            model = self.models[key]
            return {key: packed[key].mean_errors(model.trees, model.fitted_on.mean_lf)}

        def evaluate_unbinned() -> dict[GroupKey, tuple[float, float]]:
            predictions_df = replace(self, models=unbinned_models).predict(
                training.matrix
            )
            errors_df = predictions_df.groupBy(F.struct(*self.by).alias("key")).agg(
                *error_metrics()
            )
            return {
                tuple(row.key): (row.mae, row.baseline_mae)
                for row in collect_summary(errors_df)
            }

        actions = [partial(evaluate_binned, key) for key in binned_keys]
        evaluated_models = {
            key: replace(self.models[key], train_mae=mae, baseline_mae=baseline_mae)
            for errors in run_concurrently(
                self.spark,
                [*actions, evaluate_unbinned] if unbinned_models else actions,
            )
            for key, (mae, baseline_mae) in errors.items()
        }
        return replace(self, models={key: evaluated_models[key] for key in self.models})


def error_metrics() -> list[Column]:
    """Return aggregate expressions over predictions: ``row_count``, the model's ``mae`` and the ``baseline_mae``."""
    return [
        F.count("*").alias("row_count"),
        mean_absolute_error("prediction").alias("mae"),
        mean_absolute_error("baseline").alias("baseline_mae"),
    ]


def materialize_examples(df: DataFrame, label: Column | None = None) -> DataFrame:
    """Materialize the ``label`` and ``features`` columns for MLlib, which scans them several times."""
    return materialize(
        df.select((F.col("lf") if label is None else label).alias("label"), "features")
    )


def prepare_training_examples(
    encoded_df: DataFrame, lags: int, group: GroupSummary, label: Column | None = None
) -> Examples:
    """Materialize a group's encoded rows as binned blocks or MLlib feature vectors, depending on the row count."""
    label = F.col("lf") if label is None else label
    if needs_binning(group.row_count):
        return BinnedExamples.pack(
            encoded_df.withColumn("label", label),
            lags,
            len(group.inputs),
            group.row_count,
        )
    return materialize_examples(
        with_feature_vector(encoded_df, lags, len(group.inputs)), label
    )


def group_examples(training: TrainingSet, key: GroupKey) -> Examples:
    """Run ``prepare_training_examples`` for one group, saving binned examples in ``training.packed`` for reuse."""
    group = training.groups[key]
    examples = prepare_training_examples(
        training.group_rows(key, stored=needs_binning(group.row_count)),
        training.run.lags,
        group,
    )
    if isinstance(examples, BinnedExamples):
        training.packed[key] = examples
    return examples


def needs_binning(row_count: int) -> bool:
    """Return whether the row count is too large for MLlib's cache."""
    return row_count > MAX_CACHED_ROWS


def tree_regressor(settings: TreeSettings) -> GBTRegressor:
    """Build a squared-error GBT estimator from the given settings."""
    return GBTRegressor(
        lossType="squared",
        maxDepth=settings.max_depth,
        maxIter=settings.rounds,
        # MLlib fits each tree to twice the residual, so halve the learning rate to get the intended step size.
        stepSize=settings.learning_rate / 2,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.column_share)),
        maxBins=MAX_BINS,
        checkpointInterval=CHECKPOINT_INTERVAL,
        seed=SEED,
    )


def fit_trees(
    examples: Examples, settings: TreeSettings, validation: DataFrame | None = None
) -> GBTRegressionModel:
    """Fit a GBT model, stopping early at the first tree that increases the error on ``validation``, if given.

    ``validation`` is only supported for examples from ``materialize_examples``.
    """
    regressor = tree_regressor(settings)
    if isinstance(examples, BinnedExamples):
        if validation is not None:
            raise ValueError(
                "binned examples stop early only through fit_with_patience"
            )
        return mllib_model(
            examples.rows.sparkSession,
            examples.fit(settings),
            regressor,
            examples.width,
        )
    if validation is None:
        return regressor.fit(examples)
    combined_df = examples.withColumn("validates", F.lit(False)).union(
        validation.withColumn("validates", F.lit(True))
    )
    return regressor.setParams(
        validationIndicatorCol="validates", validationTol=0.0
    ).fit(combined_df)


def fit_tree_models(
    spark: SparkSession, fits: Sequence[tuple[Examples, Sequence[TreeSettings]]]
) -> list[GBTRegressionModel]:
    """Fit a model per dataset and settings variant, returned in input order. Fits on a binned dataset share passes."""

    def fit_batch(
        examples: Examples, variants: Sequence[TreeSettings]
    ) -> list[GBTRegressionModel]:
        if not isinstance(examples, BinnedExamples):
            return [fit_trees(examples, settings) for settings in variants]
        model_args = zip(examples.fit_together(variants), map(tree_regressor, variants))
        return run_concurrently(
            spark,
            [partial(mllib_model, spark, *args, examples.width) for args in model_args],
        )

    actions = []
    for examples, variants in fits:
        batches = (
            [variants]
            if isinstance(examples, BinnedExamples)
            else [[settings] for settings in variants]
        )
        actions += [partial(fit_batch, examples, batch) for batch in batches]
    return [
        model
        for batch_models in run_concurrently(spark, actions)
        for model in batch_models
    ]


def fit_variants(
    training: TrainingSet, variants: Mapping[GroupKey, Mapping[str, float]]
) -> dict[GroupKey, Model]:
    """Concurrently fit a model for each settings variant and each group whose country has tree settings.

    A variant is a mapping of tree setting overrides. Each model's key is its group key followed by its variant key.
    """
    spark = training.flights.sparkSession
    run = training.run
    keys = [key for key in training.groups if key[0] in run.trees]
    examples = run_concurrently(
        spark, [partial(group_examples, training, key) for key in keys]
    )
    settings = [
        [replace(run.trees[key[0]], **overrides) for overrides in variants.values()]
        for key in keys
    ]
    models = {}
    for (key, variant), trees in zip(
        product(keys, variants), fit_tree_models(spark, list(zip(examples, settings)))
    ):
        params = {**run.recipe(key[0]), **variants[variant]}
        models[key + variant] = Model(
            (Ensemble(trees, run.run_date),), training.groups[key], params
        )
    return models


def fit_models(training: TrainingSet) -> ModelSet:
    """Fit one model per group, using its country's settings."""
    models = fit_variants(training, {(): {}})
    return ModelSet(
        training.flights.sparkSession,
        models,
        training.run.lags,
        training.by,
        training.yardstick,
    )
