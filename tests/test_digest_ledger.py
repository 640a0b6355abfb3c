"""Tests that stored digests match recomputed ones when only new rows are hashed."""

import pytest

from seatgauge.cli import main
from seatgauge.plans.quality_sql import RECONCILE_FROM_LEDGERS
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def table(spark):
    return spark.range(-3000, 9000, 1, 2).selectExpr(
        "id", "id % 7 AS price", "timestamp_seconds(id) AS loaded_at"
    )


def test_reconcile_reports_same_disputes_with_empty_and_populated_ledgers(
    spark, odd_dir, tmp_path
):
    for run_name in ("first", "second"):
        path_args = [
            "--ledgers",
            f"{tmp_path}/ledgers",
            "--target",
            f"{tmp_path}/{run_name}",
        ]
        assert main(["reconcile", "--data", odd_dir, *path_args]) == 0
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{run_name}/disputes"),
            run_sql(odd_dir, RECONCILE_FROM_LEDGERS),
        )
    assert len(list(tmp_path.glob("ledgers/*/*/load=*"))) == 2
