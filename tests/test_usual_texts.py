"""Test that common date and time strings use a lookup and only the rest are parsed. Snapshots are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from seatgauge import Inputs
from seatgauge.functions import schedule
from seatgauge.jobs.extraction import screen_snapshots
from seatgauge.operators.inventory import parse_snapshots
from seatgauge.runtime import materialize, create_local_df

COMMON_DATETIME_STRINGS = [
    ("2000-01-01", "2049-12-31", "00:00"),
    ("2024-02-29", "2024-03-01", "23:59"),
]
EDGE_CASE_DATETIME_STRINGS = [
    ("1999-12-31", "2050-01-01", "07:05"),
    ("2023-3-7", "2023-03-09", "7:05"),
    (None, "2023-03-09", None),
]
MALFORMED_DATETIME_STRINGS = [
    ("2023-02-29", "2023-03-09", "07:05"),
    ("2023-03-07", "2023-03-09 ", "07:05"),
    ("2023-03-07", "2023-03-09", "24:00"),
]


@pytest.fixture
def raw(spark, monkeypatch):
    """Return common, edge-case and malformed raw snapshots, with parse_date patched to fail on common dates."""
    original_parse_date = schedule.parse_date
    common_strings = [text for row in COMMON_DATETIME_STRINGS for text in row]

    def parse_date_or_fail(date_col):
        return F.when(date_col.isin(common_strings), F.raise_error(date_col)).otherwise(
            original_parse_date(date_col)
        )

    monkeypatch.setattr(schedule, "parse_date", parse_date_or_fail)
    rows = [
        (flight_no, *fields)
        for flight_no, fields in enumerate(
            COMMON_DATETIME_STRINGS
            + EDGE_CASE_DATETIME_STRINGS
            + MALFORMED_DATETIME_STRINGS
        )
    ]
    raw_df = create_local_df(
        spark, rows, "flt bigint, scheffdate string, dept_date string, dept_time string"
    )
    constant_exprs = (
        "'AAA' AS orgn",
        "'BBB' AS dstn",
        "100L AS cap",
        "50L AS tot_bkd",
        "timestamp_seconds(0) AS loaded_at",
    )
    return materialize(raw_df.selectExpr("*", *constant_exprs))


def test_parse_snapshots_parses_only_lookup_misses(raw):
    parsed_df = parse_snapshots(raw).select(
        "flight_no", "observation_date", "departure_date", "departure_time"
    )
    assert sorted(parsed_df.collect()) == [
        (0, date(2000, 1, 1), date(2049, 12, 31), "00:00"),
        (1, date(2024, 2, 29), date(2024, 3, 1), "23:59"),
        (2, date(1999, 12, 31), date(2050, 1, 1), "07:05"),
        (3, date(2023, 3, 7), date(2023, 3, 9), "07:05"),
        (4, None, date(2023, 3, 9), None),
    ]


def test_screen_snapshots_parses_only_lookup_misses(spark, raw, tmp_path):
    screen_snapshots(Inputs(spark, "", {"inventory": raw}, quarantine=str(tmp_path)))
    (quarantine_dir,) = tmp_path.iterdir()
    quarantined_df = (
        spark.read.parquet(str(quarantine_dir))
        .orderBy("flt")
        .select("scheffdate", "dept_date", "dept_time")
    )
    assert quarantined_df.collect() == MALFORMED_DATETIME_STRINGS
