"""Persistable Spark ML stages that transform a flight series into its published estimate.

Each stage keeps all its state in params, so a saved pipeline can score without tables, settings or a feature list.
"""

from __future__ import annotations

from typing import Any

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatgauge.functions.measures import finite_or_null, has_finite_range, has_no_null
from seatgauge.operators import encoding, features
from seatgauge.operators.estimates import with_published_estimate
from seatgauge.operators.keyed import with_columns_evaluated_once
from seatgauge.runtime import collect_summary

SCORED = "scored"
UNPRICED = "unpriced"
INCOMPLETE = "incomplete"
NO_MODEL = "no_model"

# Intermediate columns passed between stages.
NUMERIC_VECTOR = "numeric_vector"
INDICATOR_VECTOR = "indicator_vector"


def make_param(name: str, doc: str, type_converter: Any) -> Param:
    """Create a class-level ``Param`` for a pipeline stage."""
    return Param(Params._dummy(), name, doc, type_converter)


class SavedParams(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages that take params as keyword arguments and persist only those params."""

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._set(**params)


class HasLags(Params):
    """Mixin for the ``lags`` param: the length of the price history."""

    lags = make_param(
        "lags", "how many earlier prices an estimate sees", TypeConverters.toInt
    )


class SeriesStatus(SavedParams, HasLags, Transformer):
    """Adds each series' number of ``entries`` and its ``status``: 'scored', or the reason it cannot be scored."""

    countries = make_param(
        "countries",
        "the countries whose flights the model may score",
        TypeConverters.toListString,
    )

    def _transform(self, series: DataFrame) -> DataFrame:
        entry_count = F.coalesce(F.array_size("data"), F.lit(0)).cast("long")
        has_model = F.coalesce(
            F.col("country").isin(self.getOrDefault("countries")), F.lit(False)
        )
        status = (
            F.when(~has_model, NO_MODEL)
            .when(entry_count <= self.getOrDefault("lags"), INCOMPLETE)
            .when(
                ~(
                    has_no_null(F.col("data.price"))
                    & has_finite_range(F.col("data.price"))
                ),
                UNPRICED,
            )
            .otherwise(SCORED)
        )
        return series.withColumns({"entries": entry_count, "status": status})


class PriceFeatures(SavedParams, HasLags, Transformer):
    """Adds a feature vector of a series' latest ``ap``, prices and price deltas. Missing values are filled with 0."""

    def _transform(self, series: DataFrame) -> DataFrame:
        lags = self.getOrDefault("lags")
        nested_df = series.select(
            F.struct("*").alias("series"), F.sort_array("data").alias("data")
        )
        nested_df = with_columns_evaluated_once(
            nested_df, ap=F.get("data", 0).ap, prices=F.col("data.price")
        )
        names = features.price_names(lags)
        price_cols = [
            finite_or_null(F.get("prices", lag)).alias(name)
            for lag, name in enumerate(names)
        ]
        latest_df = nested_df.select("series", "ap", *price_cols)
        vector_metadata = {"ml_attr": {"num_attrs": len(features.numeric_names(lags))}}
        vector = array_to_vector("numeric_inputs").alias(
            NUMERIC_VECTOR, metadata=vector_metadata
        )
        return encoding.with_numeric_inputs(
            features.add_price_deltas(latest_df, lags), lags
        ).select("series.*", vector)


class IndicatorEncoder(SavedParams, Estimator):
    """Learns the one-hot vocabulary of weekdays, hour bands, months and routes from the input flights."""

    def _fit(self, flights: DataFrame) -> IndicatorModel:
        levels = collect_summary(
            encoding.indicator_levels(
                features.attach_flight_attributes(flights), ()
            ).distinct()
        )
        return IndicatorModel(
            levels=[
                name
                for _, name in sorted((level.order, level.name) for level in levels)
            ]
        )


class IndicatorModel(SavedParams, Model):
    """Adds each flight's one-hot indicator vector. Null and unseen levels set no indicator."""

    levels = make_param(
        "levels", "the names of the indicators, in order", TypeConverters.toListString
    )

    def _transform(self, flights: DataFrame) -> DataFrame:
        names = F.array_compact(
            F.array(*map(encoding.indicator_name, encoding.INDICATORS))
        )
        with_levels = features.attach_flight_attributes(flights).select(
            *flights.columns, names.alias("_levels")
        )
        levels = self.getOrDefault("levels")
        vectorizer = CountVectorizerModel.from_vocabulary(
            levels, "_levels", INDICATOR_VECTOR, binary=True
        )
        return vectorizer.transform(with_levels).drop("_levels")


class PublishedEstimate(SavedParams, Transformer):
    """Converts predictions into ``raw_estimate`` and ``predicted_load_factor``, which are null for unscored rows."""

    def _transform(self, predictions: DataFrame) -> DataFrame:
        masked_df = predictions.withColumn(
            "prediction", F.when(F.col("status") == SCORED, F.col("prediction"))
        )
        return with_published_estimate(masked_df).drop(
            NUMERIC_VECTOR, INDICATOR_VECTOR, "features"
        )
