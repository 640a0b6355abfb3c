"""Steps for outlier detection, feature encoding, model training, scoring and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatgauge.functions.flights import COMPETITOR_FLIGHT_KEY, OWN_FLIGHT_KEY
from seatgauge.jobs import estimation, extraction, scoring, training
from seatgauge.models.boosting import error_metrics, fit_models
from seatgauge.models.store import ModelStore
from seatgauge.models.training_set import filter_inlier_flights
from seatgauge.operators import encoding, estimates, outliers
from seatgauge.plans.defaults import default_run_settings
from seatgauge.runtime import materialize, make_unique_path
from seatgauge.settings import RunSettings
from seatgauge.sources.inputs import Inputs


def knn_outlier_scores(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Score each booking curve by the distance to its nearest neighbours, using the configured measure."""
    run = run or default_run_settings()
    distances_df = outliers.compute_neighbour_distances(
        extraction.materialize_booking_curves(Inputs(spark, data_dir), run),
        run.outliers,
    )
    return distances_df.select(
        *OWN_FLIGHT_KEY, F.col(f"{run.outliers.measure}_distance").alias("score")
    )


def outlier_labels(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Flag whether each trainable own flight's outlier score exceeds its country's threshold."""
    run = run or default_run_settings()
    flagged_df = outliers.flag_outliers(
        extraction.materialize_booking_curves(Inputs(spark, data_dir), run),
        run.outliers,
    )
    return flagged_df.select(*OWN_FLIGHT_KEY, "is_outlier")


def drop_outlier_flights(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Return the keys of the training flights that remain after outlier removal."""
    run = run or default_run_settings()
    trainable_df = materialize(
        extraction.get_trainable_flights(Inputs(spark, data_dir), run)
    )
    return filter_inlier_flights(trainable_df, run).select(*OWN_FLIGHT_KEY)


def one_hot(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Return one row per training flight and active one-hot index."""
    run = run or default_run_settings()
    flights_df = training.prepare_all_countries(Inputs(spark, data_dir), run).flights
    return flights_df.select(*OWN_FLIGHT_KEY, F.explode("hot_slots").alias("slot"))


def assemble_features(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Return each training row's label and dense feature array, in its model's feature order."""
    run = run or default_run_settings()
    matrix_df = training.prepare_all_countries(Inputs(spark, data_dir), run).matrix
    return matrix_df.select(
        *OWN_FLIGHT_KEY, "pos", "lf", encoding.dense_inputs().alias("inputs")
    )


def align_features(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Return each competitor flight's dense feature array, in its model's feature order."""
    run = run or default_run_settings()
    inputs = Inputs(spark, data_dir)
    training_set = training.prepare_all_countries(inputs, run)
    matrix_df = encoding.align_features(
        extraction.scoring_features(inputs, run),
        training_set.columns,
        run.lags,
        training_set.by,
    )
    return matrix_df.select(
        *COMPETITOR_FLIGHT_KEY, encoding.dense_inputs().alias("inputs")
    )


def train_regressor(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load or train each country's model and return its tree nodes with their split features."""
    run = run or default_run_settings()
    store = ModelStore(spark, output or make_unique_path(spark, "models"))
    models = training.saved_or_trained(Inputs(spark, data_dir), store, run)
    nodes_df = store.nodes().join(models.columns, ["country", "slot"], "left")
    return nodes_df.select(
        "country", "tree", "node", "output", F.col("name").alias("split_input"), "gain"
    )


def mean_absolute_error(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Compute training error metrics per country, plus an overall row with a null country."""
    run = run or default_run_settings()
    training_set = training.prepare_training(Inputs(spark, data_dir), run)
    return (
        fit_models(training_set)
        .predict(training_set.matrix)
        .rollup("country")
        .agg(*error_metrics())
    )


def fit_country(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings | None = None,
    country: str = "CL",
) -> DataFrame:
    """Run the training stage of one country's daily run and return a one-row report."""
    run = run or default_run_settings()
    return training.build_training_report(
        training.train_models(Inputs(spark, data_dir), run.for_countries([country]))
    )


def score_flights(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Return the fare and unrounded prediction for each scorable competitor flight."""
    run = run or default_run_settings()
    inputs = Inputs(spark, data_dir).for_countries(*run.trees)
    scored_df = training.train_models(inputs, run).score(
        extraction.scoring_features(inputs, run)
    )
    return scored_df.select(*COMPETITOR_FLIGHT_KEY, "ap", "price", "prediction")


def round_prediction(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Return each raw prediction with the rounded estimate to publish."""
    return estimates.with_published_estimate(score_flights(spark, data_dir, run))


def attach_predictions(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Key the estimates by the ``flight_id`` of the exported series. Rejected flights have no estimate."""
    return estimates.key_by_flight_id(round_prediction(spark, data_dir, run))


def prediction_output(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Return the estimates for all countries in the eight-column output schema."""
    run = run or default_run_settings()
    return estimates.prediction_output(
        round_prediction(spark, data_dir, run), F.lit(run.run_date)
    )


def combine_competitors(
    spark: SparkSession, data_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Return the output rows for all competitors, keeping the ``country`` and ``competitor`` columns."""
    run = run or default_run_settings()
    scored_df = round_prediction(spark, data_dir, run)
    return estimates.prediction_output(
        scored_df, F.lit(run.run_date), keep=["country", "competitor"]
    )


def predict_competitor(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings | None = None,
    country: str = "CL",
    competitor: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Run one country's daily scoring stage for one or all competitors, using saved ``models`` if given."""
    run = (run or default_run_settings()).for_countries([country])
    inputs = Inputs(spark, data_dir)
    store = training.get_or_create_model_store(inputs, models, run)
    if competitor is None:
        scored_df = scoring.score_competitors(
            inputs, store.load(run.lags, [country]), run
        )
    else:
        scored_df = scoring.score_competitor(inputs, store, country, competitor, run)
    return estimates.prediction_output(
        scored_df, F.lit(run.run_date), keep=["competitor"]
    )


def estimate_load_factors(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings | None = None,
    country: str = "CL",
) -> DataFrame:
    """Return the rows that one country's daily run would publish, as a dry run."""
    run = run or default_run_settings()
    return prediction_output(spark, data_dir, run.for_countries([country]))


def append_predictions(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings | None = None,
    output: str | None = None,
) -> DataFrame:
    """Append all countries' estimates to the published table in a single load and return its contents."""
    run = run or default_run_settings()
    target_table = estimation.open_estimate_table(
        spark, output or make_unique_path(spark, "estimates")
    )
    estimation.publish_scored(target_table, round_prediction(spark, data_dir, run), run)
    return estimation.read_published_estimates(target_table)
