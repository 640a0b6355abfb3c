"""Queries for outlier flights and the encoded training and scoring matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatgauge.functions.flights import COMPETITOR_FLIGHT_KEY, OWN_FLIGHT_KEY
from seatgauge.jobs import extraction, training
from seatgauge.operators import encoding, outliers
from seatgauge.plans.defaults import default_run_settings
from seatgauge.runtime import make_unique_path
from seatgauge.settings import RunSettings
from seatgauge.sources.exports import export
from seatgauge.sources.inputs import Inputs


def flag_outlier_flights(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Compute each booking curve's outlier score and flag the flights to exclude from training."""
    run = run or default_run_settings()
    return outliers.flag_outliers(
        extraction.materialize_booking_curves(Inputs(spark, data_dir), run),
        run.outliers,
    )


def curve_outlier_scores(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Compute the mean, median and maximum distance from each booking curve to its nearest neighbours."""
    run = run or default_run_settings()
    return outliers.compute_neighbour_distances(
        extraction.materialize_booking_curves(Inputs(spark, data_dir), run),
        run.outliers,
    )


def approx_outlier_flights(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Flag outliers using approximate scores, which overestimate by at most 9% and are cheaper for large countries."""
    run = run or default_run_settings()
    return outliers.estimate_outliers(
        extraction.materialize_booking_curves(Inputs(spark, data_dir), run),
        run.outliers,
    )


def feature_columns(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export each country's ordered feature list, with a one-hot column for each level seen in training."""
    run = run or default_run_settings()
    columns = training.prepare_all_countries(Inputs(spark, data_dir), run).columns
    return export(columns, output or make_unique_path(spark, "feature-columns"))


def training_matrix(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Return the labelled, encoded training rows, excluding outlier flights and zero labels."""
    run = run or default_run_settings()
    matrix = training.prepare_all_countries(Inputs(spark, data_dir), run).matrix
    return matrix.select(*OWN_FLIGHT_KEY, "pos", "lf", "numeric_inputs", "hot_slots")


def scoring_matrix(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Encode competitor flights with exactly the features that their country's model is trained on."""
    run = run or default_run_settings()
    inputs = Inputs(spark, data_dir)
    training_data = training.prepare_all_countries(inputs, run)
    matrix = encoding.align_features(
        extraction.scoring_features(inputs, run),
        training_data.columns,
        run.lags,
        training_data.by,
    )
    return matrix.select(*COMPETITOR_FLIGHT_KEY, "width", "numeric_inputs", "hot_slots")
