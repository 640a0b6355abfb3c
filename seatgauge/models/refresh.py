"""Incremental model updates from newly departed flights, without refitting on the full training window."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatgauge.models.boosting import (
    Ensemble,
    Examples,
    Model,
    ModelSet,
    fit_trees,
    prepare_training_examples,
    needs_binning,
    materialize_examples,
)
from seatgauge.models.training_set import (
    GroupKey,
    TrainingSet,
    OutlierReference,
    encode_flights,
)
from seatgauge.operators.inventory import SCHEDULED_FLIGHT, filter_training_window
from seatgauge.operators.keyed import null_safe_join
from seatgauge.operators.outliers import drop_new_outliers
from seatgauge.operators.series import extract_booking_curves
from seatgauge.runtime import run_concurrently, materialize
from seatgauge.settings import RunSettings


@dataclass(frozen=True)
class RefreshPolicy:
    """Decides whether a model is kept, extended or retrained.

    A model with new rows is extended by ``rounds`` trees, whose weight is 0.5 when fitted on ``credible_rows`` rows.
    It is retrained after ``max_age_days``, so that old flights expire and new routes get features, or if its error on
    the new rows exceeds ``tolerance`` times its training error. Errors on small samples are noisy, so this threshold
    increases as the row count falls: it doubles at ``noisy_rows``.
    """

    rounds: int = 10
    noisy_rows: int = 16
    tolerance: float = 1.5
    max_age_days: int = 28
    credible_rows: int = 20_000

    def action(
        self,
        model: Model | None,
        new_row_count: int,
        error: float | None,
        run_date: date,
    ) -> str:
        """Return the refresh action: 'trained' if no model exists, otherwise 'retrained', 'extended' or 'kept'."""
        if model is None:
            return "trained"
        if (run_date - model.ensembles[0].run_date).days > self.max_age_days:
            return "retrained"
        if not new_row_count:
            return "kept"
        max_error_ratio = self.tolerance * (
            1 + math.sqrt(self.noisy_rows / new_row_count)
        )
        has_degraded = (
            model.train_mae is not None and error > max_error_ratio * model.train_mae
        )
        return "retrained" if has_degraded else "extended"


def build_incremental_training_set(
    new_series: DataFrame,
    models: ModelSet,
    reference: OutlierReference,
    run: RunSettings,
) -> TrainingSet:
    """Drop outliers from new, materialized trainable series and encode the rest with the models' existing features.

    The new curves are upserted into the reference curves, and saved curves outside the training window are dropped.
    Outliers are detected against the merged set, using the threshold from each country's last full fit.
    """
    new_curves = extract_booking_curves(new_series, run)
    join_keys = ["country", *SCHEDULED_FLIGHT]
    unchanged = null_safe_join(
        filter_training_window(reference.curves, run),
        new_curves.select(*join_keys),
        join_keys,
        "anti",
    )
    merged_curves = materialize(
        unchanged.unionByName(new_curves.select(*reference.curves.columns))
    )
    inliers = drop_new_outliers(
        new_curves, merged_curves, reference.thresholds, run.outliers
    ).drop("curve")
    flights = materialize(encode_flights(inliers, models.columns, models.by))
    return TrainingSet(
        flights, models.columns, run, yardstick=replace(reference, curves=merged_curves)
    )


def extend_models(
    models: ModelSet, training: TrainingSet, keys: list[GroupKey], policy: RefreshPolicy
) -> dict[GroupKey, Model]:
    """Extend the model for each key with additional trees fitted to its residuals on the recent flights."""

    def extend_model(key: GroupKey) -> Model:
        model = models.models[key]
        row_count = training.groups[key].row_count
        examples = _build_residual_examples(models, training, key)
        trees = fit_trees(
            examples, replace(training.run.trees[key[0]], rounds=policy.rounds)
        )
        correction = Ensemble(
            trees,
            training.run.run_date,
            weight=row_count / (row_count + policy.credible_rows),
        )
        return replace(model, ensembles=(*model.ensembles, correction))

    return dict(
        zip(
            keys,
            run_concurrently(
                models.spark, [partial(extend_model, key) for key in keys]
            ),
        )
    )


def _build_residual_examples(
    models: ModelSet, training: TrainingSet, key: GroupKey
) -> Examples:
    """Return a group's recent rows, labelled with the model's residuals.

    On small datasets many splits tie, and the least significant bit of a residual breaks the tie. Rows that MLlib fits
    are therefore also predicted by MLlib, which uses its own summation order for the trees.
    """
    model = models.models[key]
    group = training.groups[key]
    if needs_binning(group.row_count):
        predictions = replace(models, models={key: model}).predict(
            training.group_rows(key)
        )
        return prepare_training_examples(
            predictions, models.lags, group, F.col("lf") - F.col("prediction")
        )
    df = training.group_matrix(key)
    prediction = F.lit(0.0)
    for idx, ensemble in enumerate(model.ensembles):
        df = ensemble.trees.transform(df).withColumnRenamed(
            "prediction", f"_output_{idx}"
        )
        prediction += ensemble.weight * F.col(f"_output_{idx}")
    return materialize_examples(df, F.col("lf") - prediction)
