"""Training data: the own flights used to fit a model, and the feature columns derived from them."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial, reduce
from operator import and_

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatgauge.functions.flights import OWN_FLIGHT_KEY
from seatgauge.functions.measures import array_sum
from seatgauge.models.binned import BinnedExamples
from seatgauge.operators import encoding, features
from seatgauge.operators.outliers import (
    BY_COUNTRY,
    drop_outlier_flights,
    find_inliers_and_thresholds,
)
from seatgauge.operators.series import booking_curve, extract_booking_curves
from seatgauge.runtime import collect_summary, run_concurrently, materialize
from seatgauge.settings import RunSettings

MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 500_000

# Values of the string grouping columns that identify a model. The country always comes first.
GroupKey = tuple[str, ...]


@dataclass(frozen=True)
class GroupSummary:
    """One model's ordered feature names, and the size and mean label of its training matrix."""

    inputs: tuple[str, ...]
    flights: int
    row_count: int
    mean_lf: float


@dataclass(frozen=True)
class OutlierReference:
    """Reference data for outlier detection: per-flight booking ``curves`` and per-group ``thresholds``."""

    curves: DataFrame
    thresholds: DataFrame


@dataclass(frozen=True)
class TrainingSet:
    """Encoded own flights with outliers removed, used to fit one model per ``by`` group.

    ``flights`` has one row per flight and is much smaller than the training matrix. Flights are materialized and
    shuffled in that form, and exploded only when a model reads them. ``columns`` lists each group's features.
    ``packed`` caches the training rows of groups already binned by a fit, to avoid exploding them again.
    """

    flights: DataFrame
    columns: DataFrame
    run: RunSettings
    by: tuple[str, ...] = BY_COUNTRY
    yardstick: OutlierReference | None = None
    packed: dict[GroupKey, BinnedExamples] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def prepare(
        cls,
        trainable_series: DataFrame,
        run: RunSettings,
        by: Sequence[str] = BY_COUNTRY,
    ) -> TrainingSet:
        """Build a training set from materialized trainable series.

        Feature columns are determined after removing outliers but before dropping zero labels.
        """
        curves = extract_booking_curves(trainable_series, run)
        inliers, thresholds = find_inliers_and_thresholds(curves, run.outliers, by)
        columns = materialize(
            encoding.feature_columns(
                features.attach_flight_attributes(inliers), run.lags, by
            )
        )
        flights = materialize(encode_flights(inliers.drop("curve"), columns, by))
        return cls(
            flights,
            columns,
            run,
            tuple(by),
            OutlierReference(curves.drop("data"), thresholds),
        )

    @property
    def series(self) -> DataFrame:
        """The flights without their encoding columns, ready to be re-encoded for other models."""
        return self.flights.drop("width", "hot_slots")

    @property
    def matrix(self) -> DataFrame:
        """The labelled, encoded rows of all groups."""
        return build_labelled_rows(self.flights, self.run)

    @cached_property
    def groups(self) -> dict[GroupKey, GroupSummary]:
        """Summaries of the groups that have training rows, largest first."""
        labelled = self.flights.select(
            *self.by, nonzero_curve_labels(self.run).alias("labels")
        ).where(F.size("labels") > 0)
        group_stats = labelled.groupBy(F.struct(*self.by).alias("key")).agg(
            F.count("*").alias("flights"),
            F.sum(F.size("labels")).alias("row_count"),
            (F.sum(array_sum("labels")) / F.sum(F.size("labels"))).alias("mean_lf"),
        )
        feature_names = self.columns.select(
            F.struct(*self.by).alias("key"), "slot", "name"
        )
        stats_rows, name_rows = run_concurrently(
            self.flights.sparkSession,
            [
                partial(collect_summary, group_stats),
                partial(collect_summary, feature_names),
            ],
        )
        features_by_group: dict[GroupKey, list[str]] = {}
        for key, _, name in sorted(name_rows):
            features_by_group.setdefault(tuple(key), []).append(name)
        return {
            tuple(key): GroupSummary(tuple(features_by_group[tuple(key)]), *summary)
            for key, *summary in sorted(
                stats_rows, key=lambda row: (-row.row_count, row.key)
            )
        }

    def group_rows(self, key: GroupKey, stored: bool = False) -> DataFrame:
        """Return one group's training rows, partitioned and sorted independently of other groups.

        Set ``stored`` to materialize the sorted flights when the rows will be read more than once.
        """
        flights = repartition_for_training(
            self.flights.where(in_group(self.by, key)), self.groups[key].row_count
        )
        return build_labelled_rows(
            materialize(flights) if stored else flights, self.run
        )

    def group_matrix(self, key: GroupKey) -> DataFrame:
        """Return ``group_rows`` with a ``features`` vector column."""
        return with_feature_vector(
            self.group_rows(key), self.run.lags, len(self.groups[key].inputs)
        )


def nonzero_curve_labels(run: RunSettings) -> Column:
    """Return an own series' training labels: the nonzero load factors in its booking curve."""
    return F.filter(booking_curve(run), lambda lf: lf != 0)


def repartition_for_training(flights: DataFrame, row_count: int) -> DataFrame:
    """Repartition own flights by key and sort each partition, sizing partitions for ``row_count`` training rows.

    MLlib samples rows by position, so this makes a fit reproducible.
    """
    cores = flights.sparkSession.sparkContext.defaultParallelism
    max_partitions, min_partitions = (
        math.ceil(row_count / task_rows)
        for task_rows in (MIN_ROWS_PER_TASK, MAX_ROWS_PER_TASK)
    )
    return flights.repartition(
        max(min(cores, max_partitions), min_partitions), *OWN_FLIGHT_KEY
    ).sortWithinPartitions(*reversed(OWN_FLIGHT_KEY))


def in_group(by: Sequence[str], key: GroupKey) -> Column:
    """Return true for rows whose ``by`` columns match ``key``."""
    return reduce(
        and_, [F.col(name) == value for name, value in zip(by, key, strict=True)]
    )


def filter_inlier_flights(
    trainable_series: DataFrame, run: RunSettings, by: Sequence[str] = BY_COUNTRY
) -> DataFrame:
    """Keep the materialized trainable series whose booking curve is complete and not an outlier."""
    return drop_outlier_flights(
        extract_booking_curves(trainable_series, run), run.outliers, by
    ).drop("curve")


def encode_flights(
    series: DataFrame, columns: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add one-hot indicator slots to own series. All rows of a flight share the same slots."""
    return encoding.attach_slots(features.attach_flight_attributes(series), columns, by)


def build_labelled_rows(encoded_flights: DataFrame, run: RunSettings) -> DataFrame:
    """Explode encoded own flights into training rows with numeric features, dropping zero labels."""
    rows = features.drop_zero_labels(features.training_features(encoded_flights, run))
    return encoding.with_numeric_inputs(rows, run.lags)


def with_feature_vector(matrix: DataFrame, lags: int, width: int) -> DataFrame:
    """Assemble the encoded features into a single, usually sparse, ``features`` vector for MLlib."""
    numeric_width = len(features.numeric_names(lags))
    prepared = matrix.select(
        "*",
        array_to_vector("numeric_inputs").alias(
            "_numeric", metadata={"ml_attr": {"num_attrs": numeric_width}}
        ),
        F.col("hot_slots").cast("array<string>").alias("_slots"),
    )
    vocabulary = [str(slot) for slot in range(numeric_width, width)]
    one_hot = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="_slots", outputCol="_indicators", binary=True
    )
    assembler = VectorAssembler(
        inputCols=["_numeric", "_indicators"], outputCol="features"
    )
    return assembler.transform(one_hot.transform(prepared)).drop(
        "_numeric", "_slots", "_indicators"
    )
