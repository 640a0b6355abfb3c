"""An end-to-end Spark ML pipeline per country, fitted on exported own series and applied to competitor series."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, fields, replace
from functools import partial

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param import Param, TypeConverters
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatgauge.functions.flights import OWN_FLIGHT_KEY
from seatgauge.models import stages
from seatgauge.models.binned import BinnedExamples
from seatgauge.models.boosting import (
    Examples,
    fit_tree_models,
    fit_trees,
    needs_binning,
)
from seatgauge.models.early_stopping import rounds_by_latest_flights
from seatgauge.models.stages import HasLags, SavedParams, make_param
from seatgauge.models.training_set import (
    repartition_for_training,
    build_labelled_rows,
    nonzero_curve_labels,
    filter_inlier_flights,
)
from seatgauge.operators import features, series
from seatgauge.runtime import run_concurrently, materialize
from seatgauge.settings import OutlierSettings, RunSettings, TreeSettings

HISTORY_PARAMS = ("horizon", "lags", "fill_limit")
OUTLIERS, TREES = (
    tuple(field.name for field in fields(cls))
    for cls in (OutlierSettings, TreeSettings)
)


class NoTrainingRows(ValueError):
    """Raised when none of the input series yields a labelled row."""


class HasHistory(HasLags):
    """Mixin for the params that control completeness checks and price repair for own series."""

    horizon = make_param(
        "horizon",
        "how many days before departure estimates begin",
        TypeConverters.toInt,
    )
    fill_limit = make_param(
        "fill_limit",
        "how many missing prices in a row are repaired",
        TypeConverters.toInt,
    )

    def _values(self, names: Sequence[str]) -> dict[str, object]:
        return {name: self.getOrDefault(name) for name in names}


class LabelledDays(SavedParams, HasHistory, Transformer):
    """Converts exported own series into evaluation data: one series per labelled day, with its ``lf``.

    Flights are validated and repaired as in training, but outliers are kept.
    """

    def _transform(self, own_series: DataFrame) -> DataFrame:
        run = RunSettings(**self._values(HISTORY_PARAMS))
        return _explode_labelled_days(_prepare_trainable_series(own_series, run), run)


class LoadFactorEstimator(SavedParams, HasHistory, Estimator):
    """Fits a ``PipelineModel`` on one country's raw exported own series, which are unrepaired and may be incomplete.

    The model adds ``entries``, ``status``, ``raw_estimate`` and ``predicted_load_factor`` to competitor series, row by
    row. Its trees match those from ``fit_models`` for the same flights. Price repair and outlier removal apply only
    during training and are not stages of the fitted model.

    If ``validation_days`` is set, early stopping on the latest flights first selects the number of trees, up to
    ``rounds``. That many trees are then fitted on all flights.
    """

    country = make_param(
        "country", "the country to learn from, and to score", TypeConverters.toString
    )
    neighbours = make_param(
        "neighbours",
        "how many nearest booking curves judge an outlier",
        TypeConverters.toInt,
    )
    share = make_param(
        "share", "the share of flights that are outliers", TypeConverters.toFloat
    )
    measure = make_param(
        "measure", "how distances to neighbours become a score", TypeConverters.toString
    )
    cell_size = make_param(
        "cell_size",
        "the most booking curves that one task searches",
        TypeConverters.toInt,
    )
    max_depth = make_param("max_depth", "the depth of a tree", TypeConverters.toInt)
    column_share = make_param(
        "column_share",
        "the share of inputs that a split chooses from",
        TypeConverters.toFloat,
    )
    row_share = make_param(
        "row_share", "the share of rows that a tree sees", TypeConverters.toFloat
    )
    learning_rate = make_param(
        "learning_rate", "the weight of a tree", TypeConverters.toFloat
    )
    rounds = make_param("rounds", "the number of trees", TypeConverters.toInt)
    validation_days = make_param(
        "validation_days",
        "the last days of departures that stop a fit",
        TypeConverters.toInt,
    )

    def __init__(self, **params: object) -> None:
        super().__init__(**params)
        self._setDefault(validation_days=0)

    @classmethod
    def for_country(cls, country: str, run: RunSettings) -> LoadFactorEstimator:
        """Create an estimator for one country from the run settings."""
        history_params = {
            "horizon": run.horizon,
            "lags": run.lags,
            "fill_limit": run.fill_limit,
        }
        return cls(
            country=country,
            **history_params,
            **asdict(run.outliers),
            **asdict(run.trees[country]),
        )

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[Mapping[Param, object]]
    ) -> Iterator[tuple[int, PipelineModel]]:
        """Return (index, model) per param map. If only tree params vary, outlier detection and encoding run once."""
        if any(
            param.name not in (*TREES, "validation_days")
            for params in paramMaps
            for param in params
        ):
            return super().fitMultiple(dataset, paramMaps)
        spark, (encoder, examples) = dataset.sparkSession, self._prepare(dataset)
        variants = run_concurrently(
            spark,
            [
                partial(self.copy(params)._tree_settings, examples)
                for params in paramMaps
            ],
        )
        return enumerate(
            [
                self._with_trees(encoder, trees)
                for trees in fit_tree_models(spark, [(examples, variants)])
            ]
        )

    def _fit(self, own_series: DataFrame) -> PipelineModel:
        encoder, examples = self._prepare(own_series)
        return self._with_trees(
            encoder, fit_trees(examples, self._tree_settings(examples))
        )

    def _prepare(self, own_series: DataFrame) -> tuple[PipelineModel, Examples]:
        """Return the fitted feature pipeline and the materialized training examples for the usable flights."""
        country = self.getOrDefault("country")
        run = RunSettings(
            **self._values(HISTORY_PARAMS),
            outliers=OutlierSettings(**self._values(OUTLIERS)),
        )
        flights = _select_usable_flights(
            own_series.where(F.col("country") == country).select(
                *OWN_FLIGHT_KEY, "data"
            ),
            run,
        )
        feature_stages = [
            stages.IndicatorEncoder(),
            stages.SeriesStatus(countries=[country], lags=run.lags),
            stages.PriceFeatures(lags=run.lags),
            VectorAssembler(
                inputCols=[stages.NUMERIC_VECTOR, stages.INDICATOR_VECTOR],
                outputCol="features",
            ),
        ]
        encoder = Pipeline(stages=feature_stages).fit(flights)
        indicator_model, *daily_stages = encoder.stages
        row_count = flights.agg(F.sum(F.size(nonzero_curve_labels(run)))).first()[0]
        encoded_df = indicator_model.transform(
            repartition_for_training(flights, row_count)
        )
        if needs_binning(row_count):
            return encoder, _build_binned_examples(
                encoded_df, run, len(indicator_model.getOrDefault("levels")), row_count
            )
        daily_df = PipelineModel(daily_stages).transform(
            _explode_labelled_days(encoded_df, run)
        )
        return encoder, materialize(
            daily_df.select(F.col("lf").alias("label"), "features", "departure_date")
        )

    def _tree_settings(self, examples: Examples) -> TreeSettings:
        settings = TreeSettings(**self._values(TREES))
        if validation_days := self.getOrDefault("validation_days"):
            settings = replace(
                settings,
                rounds=rounds_by_latest_flights(examples, settings, validation_days),
            )
        return settings

    def _with_trees(
        self, encoder: PipelineModel, trees: GBTRegressionModel
    ) -> PipelineModel:
        return PipelineModel([*encoder.stages, trees, stages.PublishedEstimate()])


def _prepare_trainable_series(own_series: DataFrame, run: RunSettings) -> DataFrame:
    complete_df = series.filter_complete_training_series(own_series, run).withColumn(
        "data", F.sort_array("data")
    )
    return series.filter_fully_priced_series(series.repair_prices(complete_df, run))


def _select_usable_flights(own_series: DataFrame, run: RunSettings) -> DataFrame:
    usable_df = materialize(
        filter_inlier_flights(
            materialize(_prepare_trainable_series(own_series, run)), run
        )
    )
    if usable_df.where(F.size(nonzero_curve_labels(run)) > 0).isEmpty():
        raise NoTrainingRows("no series is complete, priced and labelled")
    return usable_df


def _build_binned_examples(
    flights: DataFrame, run: RunSettings, num_indicators: int, row_count: int
) -> BinnedExamples:
    """Build a binned example per labelled day from one-hot encoded flights, with the same features as the stages."""
    num_numeric = len(features.numeric_names(run.lags))
    hot_slots = F.transform(
        F.unwrap_udt(stages.INDICATOR_VECTOR)["indices"], lambda idx: idx + num_numeric
    )
    df = build_labelled_rows(
        materialize(
            flights.select(*OWN_FLIGHT_KEY, "data", hot_slots.alias("hot_slots"))
        ),
        run,
    )
    return BinnedExamples.pack(
        df.withColumn("label", F.col("lf")),
        run.lags,
        num_numeric + num_indicators,
        row_count,
    )


def _explode_labelled_days(flights: DataFrame, run: RunSettings) -> DataFrame:
    """Explode to one row per labelled day with point-in-time ``data``, so training and scoring share the same stages."""
    df = features.drop_zero_labels(
        flights.select(
            "*", F.posexplode(series.booking_curve(run)).alias("place", "lf")
        )
    )
    return df.withColumn("data", F.slice("data", F.col("place") + 1, run.lags + 1))
