"""Shared fixtures for the Spark session and sample tables."""

import os
from pathlib import Path

import pytest

from seatgauge import Inputs
from seatgauge.jobs.training import materialize_trainable_flights
from seatgauge.models.boosting import fit_models
from seatgauge.models.store import ModelStore
from seatgauge.models.training_set import TrainingSet
from seatgauge.runtime import build_session
from tests.made_up import make_edge_case_tables, read_tables, write_tables
from tests.trial import TRIAL_ROUNDS, TRIAL_RUN

# The tests run many query plans over tiny tables, so a small heap and quick JIT compilation are fastest.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn400m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session", autouse=True)
def trial_by_default():
    """Make named queries default to the trial run settings."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv("SEATGAUGE_RUN_DATE", TRIAL_RUN.run_date.isoformat())
        patch.setenv("SEATGAUGE_ROUNDS", str(TRIAL_ROUNDS))
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.buffer.pageSize": "1m",
        "spark.checkpoint.dir": str(work_dir / "shared"),
        "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def spark_conf(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def shuffled_bytes(spark):
    """Return a function that reports the session's cumulative shuffle write bytes."""

    def get_shuffle_write_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    return get_shuffle_write_bytes


@pytest.fixture(scope="session")
def tiny_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory):
    """Return a directory containing the smallest sample tables plus all synthetic edge cases."""
    edge_cases = make_edge_case_tables()
    tables = {
        name: rows + edge_cases[name] for name, rows in read_tables(tiny_dir).items()
    }
    return write_tables(tmp_path_factory.mktemp("odd"), tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def trainable(spark, small_dir):
    return materialize_trainable_flights(Inputs(spark, small_dir), TRIAL_RUN)


@pytest.fixture(scope="session")
def training(trainable):
    return TrainingSet.prepare(trainable, TRIAL_RUN)


@pytest.fixture(scope="session")
def models(training):
    return fit_models(training).with_training_errors(training)


@pytest.fixture(scope="session")
def model_dir(spark, models, tmp_path_factory):
    store = ModelStore(spark, str(tmp_path_factory.mktemp("models")))
    store.save(models)
    return store.path
