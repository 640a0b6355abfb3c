"""Test that streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

import random
from datetime import date, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from seatgauge import Inputs
from seatgauge.operators.estimates import with_published_estimate
from seatgauge.streaming import competitors, silence
from tests.made_up import FlightDataBuilder, to_arrow_table, utc_timestamp, make_quote

STREAMING_TABLES = ("inventory", "fare_history", "fare_feed")


class LandingZone:
    """An input directory that receives files for the streaming tables incrementally."""

    def __init__(self, spark, folder, tables):
        self.folder = folder
        self.tables = tables
        self.deliveries = 0
        for name, rows in tables.items():
            if name in STREAMING_TABLES:
                (folder / f"{name}.parquet").mkdir()
            else:
                pq.write_table(to_arrow_table(name, rows), folder / f"{name}.parquet")
        self.inputs = Inputs(spark, str(folder), files_per_batch=1)

    def deliver(self, name, rows):
        self.deliveries += 1
        pq.write_table(
            to_arrow_table(name, rows),
            self.folder / f"{name}.parquet" / f"{self.deliveries}.parquet",
        )

    def deliver_random_half(self, half_index):
        for name in STREAMING_TABLES:
            rows = self.tables[name]
            self.deliver(name, random.Random(0).sample(rows, len(rows))[half_index::2])


def test_late_quote_retracts_alert(spark, tmp_path):
    builder = FlightDataBuilder()
    builder.rival_flight("RV1", days=[0, 1], prices={0: 200.0, 1: 100.0})
    builder.rival_flight("RV1", days=[1], prices={1: 190.0})
    landing = LandingZone(spark, tmp_path, builder.tables)
    job = competitors.fare_jumps(landing.inputs, str(tmp_path / "job"))
    assert job.run().isEmpty()
    landing.deliver("fare_feed", builder.tables["fare_feed"][:2])
    assert job.run().select("price_ratio", "direction").collect() == [(2.0, "up")]
    landing.deliver("fare_feed", builder.tables["fare_feed"][2:])
    assert job.run().isEmpty()


def test_silence_alarm_fires_on_timeout_and_is_updated_by_late_data(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, FlightDataBuilder().tables)
    start = utc_timestamp(date(2024, 1, 1))
    epsilon_hours = 1 / 3_600_000_000

    def ingest_and_get_alarms(*events):
        """Deliver (source, hour) events, restart the job and return alarms with timestamps as hour offsets."""
        rows = [
            make_quote(source=source, loaded_at=start + timedelta(hours=hour))
            for source, hour in events
        ]
        landing.deliver("fare_feed", rows)
        alarms = (
            silence.silence_alarms(
                landing.inputs, str(tmp_path / "job"), timedelta(hours=10)
            )
            .run()
            .toArrow()
        )
        return {
            (
                source,
                *(ts and round((ts - start) / timedelta(hours=1)) for ts in timestamps),
            )
            for _, source, *timestamps in map(dict.values, alarms.to_pylist())
        }

    assert ingest_and_get_alarms((None, 0), ("Steady", 5), ("Steady", 10)) == set()
    assert ingest_and_get_alarms(("Steady", 10 + epsilon_hours)) == {
        (None, 0, 10, None)
    }
    assert ingest_and_get_alarms(
        (None, 40), *[("Steady", hour) for hour in (20, 30, 40)]
    ) == {(None, 0, 10, 40)}
    assert ingest_and_get_alarms((None, 15), ("Gone", 1)) == {
        (None, 0, 10, 15),
        (None, 15, 25, 40),
        ("Gone", 1, 11, None),
    }
    assert ingest_and_get_alarms((None, 5), (None, 25), ("Gone", 3)) == {
        (None, 25, 35, 40),
        ("Gone", 3, 13, None),
    }
    assert (
        ingest_and_get_alarms((None, 30), *[("Gone", hour) for hour in (12, 21, 30)])
        == set()
    )


def test_pending_timer_raises_alarm_after_restart(spark, tmp_path, spark_conf):
    landing = LandingZone(spark, tmp_path, FlightDataBuilder().tables)
    landing.deliver(
        "fare_feed",
        [
            make_quote(source="Gone"),
            make_quote(loaded_at=utc_timestamp(date(9999, 1, 1))),
        ],
    )
    spark_conf("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    create_job = partial(silence.silence_alarms, landing.inputs, str(tmp_path / "job"))
    assert create_job().run().isEmpty()
    assert create_job().run().select("source", "resumed_at").collect() == [
        ("Gone", None)
    ]
