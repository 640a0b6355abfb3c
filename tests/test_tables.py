"""Tests for input readers, output tables and exports."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from seatgauge import Inputs
from seatgauge.cli import main
from seatgauge.plans import competition
from seatgauge.runtime import collect_summary, get_shared_dir, create_local_df
from seatgauge.sources import change_log, exports
from seatgauge.sources.append_table import AppendTable
from seatgauge.sources.catalog_table import CatalogTable
from seatgauge.sources.change_log import ChangeLog
from seatgauge.sources.layout import PartitionLayout
from seatgauge.sources.schemas import SchemaMismatch
from tests.made_up import to_spark_df, to_arrow_table, make_quote, make_snapshot

COLUMNS = {"day": "date", "value": "bigint"}
MONTHLY_LAYOUT = PartitionLayout.by_date("day", "month")
JANUARY = date(2024, 1, 5)
FEBRUARY = date(2024, 2, 5)


@pytest.fixture
def rows(spark):
    return lambda *records: create_local_df(spark, records, "day date, value bigint")


@pytest.fixture
def failing_rows(spark):
    """Return a DataFrame that raises an error only when its last partition is evaluated."""
    value = F.when(F.col("id") < 99, F.col("id")).otherwise(
        F.raise_error("made-up failure")
    )
    return spark.range(100, numPartitions=4).select(
        F.lit(JANUARY).alias("day"), value.alias("value")
    )


def values(table):
    return sorted(row.value for row in table.read().collect())


def highest_per_day(rows):
    return rows.groupBy("day").agg(F.max("value").alias("value"))


@pytest.mark.parametrize("read", [Inputs.read, Inputs.stream])
def test_rejects_input_with_missing_column(spark, tmp_path, read):
    pq.write_table(
        to_arrow_table("inventory", [make_snapshot()]).drop_columns("cap"),
        tmp_path / "inventory.parquet",
    )
    with pytest.raises(SchemaMismatch, match="cap"):
        read(Inputs(spark, str(tmp_path)), "inventory")


def test_per_country_fare_table_may_omit_only_country_column(spark, tmp_path):
    to_spark_df(spark, "fare_feed", [make_quote()]).drop(
        "country"
    ).createOrReplaceTempView("peru")
    pq.write_table(
        to_arrow_table("fare_feed", [make_quote()]).drop_columns(["country", "source"]),
        tmp_path / "chile",
    )
    country_tables = {"fare_feed": {"PE": "table:peru", "CL": str(tmp_path / "chile")}}
    inputs = Inputs(spark, str(tmp_path), country_tables=country_tables)
    assert inputs.for_countries("PE").fare_feed.select(
        "country", "source"
    ).collect() == [("PE", "Home")]
    assert inputs.for_countries("BR").fare_feed.isEmpty()
    with pytest.raises(SchemaMismatch, match="lacks the columns source$"):
        inputs.read("fare_feed")


def test_dataframe_overrides_input_and_is_cast_to_declared_schema(spark, tmp_path):
    override_df = (
        to_spark_df(spark, "inventory", [make_snapshot()])
        .withColumn("FLT", F.lit(7))
        .withColumn("extra", F.lit(0))
    )
    inventory_df = Inputs(spark, str(tmp_path), {"inventory": override_df}).inventory
    assert inventory_df.toArrow().to_pylist() == [make_snapshot(flt=7)]
    assert dict(inventory_df.dtypes)["flt"] == "bigint"


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_oversized_summary_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3"):
        collect_summary(spark.range(4), limit=3)


def test_append_is_idempotent_only_with_load_id(spark, tmp_path, rows):
    table = AppendTable(spark, str(tmp_path), COLUMNS)
    counts = [
        table.append(rows((JANUARY, 1)), load_id)
        for load_id in (None, None, "first", "first")
    ]
    assert counts == [1, 1, 1, 0]
    assert values(table) == [1, 1, 1]
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_empty_batch_writes_nothing(spark, tmp_path, rows):
    table = AppendTable(spark, str(tmp_path / "table"), COLUMNS)
    assert table.append(rows()) == 0
    assert values(table) == [] and not (tmp_path / "table").exists()


def test_append_rejects_schema_mismatch(spark, tmp_path, rows):
    table = AppendTable(spark, str(tmp_path), COLUMNS)
    table.append(rows((JANUARY, 1)))
    mismatched_df = rows((JANUARY, 2)).withColumn(
        "value", F.col("value").cast("string")
    )
    for target in (
        table,
        AppendTable(spark, str(tmp_path), dict(mismatched_df.dtypes)),
    ):
        with pytest.raises(SchemaMismatch):
            target.append(mismatched_df)


@pytest.mark.parametrize("in_catalog", [False, True])
def test_failed_append_commits_no_rows_and_can_be_retried(
    spark, tmp_path, rows, failing_rows, in_catalog
):
    table = (
        CatalogTable(spark, "failing", COLUMNS)
        if in_catalog
        else AppendTable(spark, str(tmp_path), COLUMNS)
    )
    table.append(rows((JANUARY, -1)))
    with pytest.raises(Exception, match="made-up failure"):
        table.append(failing_rows, "second")
    assert values(table) == [-1]
    assert table.append(rows((JANUARY, 2)), "second") == 1


@pytest.fixture
def open_log(spark, tmp_path):
    return lambda: ChangeLog(spark, str(tmp_path / "log"), ["day"], MONTHLY_LAYOUT)


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_merge_does_not_rewrite_existing_files(
    open_log, rows, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(change_log, "MAX_BROADCAST_KEYS", broadcast_limit)
    table = open_log()
    table.merge(
        rows((JANUARY, 1), (FEBRUARY, 2), (None, 3), (date(2024, 2, 6), 4)),
        highest_per_day,
    )
    files_before = set(table.read().inputFiles())
    table.merge(rows((FEBRUARY, 5)), highest_per_day)
    assert values(open_log()) == [1, 3, 4, 5]
    files_after = set(table.read().inputFiles())
    assert files_before < files_after and {
        Path(file).parent.name for file in files_after - files_before
    } == {"by_day_month=2024-02-01"}


def test_read_returns_all_rows_from_latest_batch_per_key(
    spark, open_log, tmp_path, rows
):
    table = open_log()
    table.write(rows((JANUARY, 1), (JANUARY, 1), (FEBRUARY, 2)))
    table.write(
        rows((JANUARY, 3), (JANUARY, 3)),
        removed=rows((JANUARY, 0), (FEBRUARY, 0)).select("day"),
    )
    assert values(table) == [3, 3]
    table.write(rows((FEBRUARY, 4)))
    assert values(table) == [3, 3, 4] and table.read(["2024-02-01"]).collect() == [
        (FEBRUARY, 4)
    ]
    change_counts_df = (
        spark.read.parquet(str(tmp_path / "log" / "changes"))
        .groupBy("load", "deleted")
        .count()
    )
    assert sorted(change_counts_df.collect()) == [
        (0, False, 3),
        (1, False, 2),
        (1, True, 2),
        (2, False, 1),
    ]
    with pytest.raises(SchemaMismatch, match="removed by day"):
        table.write(rows(), removed=rows((JANUARY, 3)))


def test_read_skips_join_when_batches_only_add_new_partitions(open_log, rows):
    table = open_log()
    for batch_df in (rows((JANUARY, 1)), rows((FEBRUARY, 2))):
        table.merge(batch_df, highest_per_day)
    assert (
        values(table) == [1, 2]
        and "Join" not in table.read()._jdf.queryExecution().executedPlan().toString()
    )


def test_compaction_preserves_rows_and_committed_batch_ids(
    spark, open_log, tmp_path, rows
):
    table = open_log()
    for batch_id, batch_df in enumerate(
        (rows((JANUARY, 1), (FEBRUARY, 2)), rows((FEBRUARY, 3)), rows((FEBRUARY, 4)))
    ):
        table.merge(batch_df, highest_per_day, batch_id)
    assert main(["compact", str(tmp_path / "log"), str(tmp_path / "copy")]) == 0

    compacted = ChangeLog.open(spark, str(tmp_path / "copy"))
    compacted.merge(rows((JANUARY, 9)), highest_per_day, batch=2)
    assert (
        values(compacted) == values(table) == [1, 4]
        and len(compacted.read().inputFiles()) == 2
    )
    with pytest.raises(FileExistsError):
        table.compact_into(str(tmp_path / "copy"))


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_deletes_row_with_null_key(open_log, rows, monkeypatch, broadcast_limit):
    monkeypatch.setattr(change_log, "MAX_BROADCAST_KEYS", broadcast_limit)
    table = open_log()
    table.write(rows((JANUARY, 1), (None, 2)))
    table.write(rows(), removed=rows((None, 2)).select("day"))
    assert values(table) == [1]


def test_failed_write_leaves_table_unchanged(open_log, rows, failing_rows):
    open_log().write(rows((JANUARY, 1)), batch=1)
    with pytest.raises(Exception, match="made-up failure"):
        open_log().write_arranged(failing_rows, batch=2)
    assert values(open_log()) == [1] and open_log().batches == [1]


def test_stale_writer_fails_to_commit(open_log, rows):
    writer, stale_writer = open_log(), open_log()
    writer.write(rows((JANUARY, 1)))
    with pytest.raises(FileExistsError):
        stale_writer.write(rows((FEBRUARY, 2)))


def test_rejects_partition_layout_mismatch(spark, open_log, tmp_path, rows):
    open_log().write(rows((JANUARY, 1)))
    with pytest.raises(ValueError, match="laid out"):
        ChangeLog(
            spark,
            str(tmp_path / "log"),
            ["day"],
            PartitionLayout.by_date("day", "week"),
        )


def test_export_does_not_overwrite_existing_path(tmp_path, rows):
    exported_df = exports.export(rows((JANUARY, 1)), str(tmp_path / "export"))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        exports.export(rows((JANUARY, 2)), str(tmp_path / "export"))
    assert exported_df.first().value == 1


# Synthetic malformed records.
@pytest.mark.parametrize(
    "line",
    ["not json", '{"country": "CL"}', '{"country": "CL", "data": [{"ap": "soon"}]}'],
)
def test_read_series_json_rejects_malformed_records(spark, tmp_path, line):
    (tmp_path / "series.json").write_text(
        '{"country": "CL", "data": [{"ap": 1}]}\n' + line
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD|without data"):
        exports.read_series_json(spark, str(tmp_path)).collect()


def test_schedule_files_are_sorted_within_each_competitor_partition(
    spark, odd_dir, tmp_path
):
    competition.competitor_schedule(spark, odd_dir, output=str(tmp_path / "timetables"))
    partition_dirs = list(tmp_path.glob("timetables/country=*/competitor=*"))
    assert len(partition_dirs) > 6
    for partition_dir in partition_dirs:
        tables = [
            pq.read_table(file, partitioning=None)
            for file in sorted(partition_dir.glob("*.parquet"))
        ]
        seq_numbers = [seq for table in tables for seq in table["seq"].to_pylist()]
        assert seq_numbers == list(range(1, len(seq_numbers) + 1))
