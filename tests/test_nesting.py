"""Test that synthetic snapshots are nested per flight after one shuffle, regardless of input partitioning."""

import re

from seatgauge.operators.series import build_training_series
from seatgauge.runtime import materialize

FLIGHTS, DAYS = 5, 4


def test_snapshots_are_shuffled_once_before_nesting(spark, capsys):
    snapshots_df = spark.range(0, FLIGHTS * DAYS, 1, DAYS).selectExpr(
        f"if(id % {FLIGHTS} < 3, 'PE', 'CL') AS country",
        "'AAABBB' AS route",
        "DATE '2023-05-20' AS departure_date",
        f"elt(int(id % {FLIGHTS}) + 1, '07:05', '08:05', null, '07:05', '07:05') AS departure_time",
        f"if(id % {FLIGHTS} < 4, 1L, null) AS flight_no",
        f"id div {FLIGHTS} AS ap",
        "id / 64 AS lf",
    )
    materialized_df = materialize(snapshots_df)
    date_expr = "date_sub(departure_date, int(ap)) AS observation_date"
    legs_df = materialized_df.selectExpr(
        "country",
        "route",
        "departure_date",
        "'XX1' AS flight_no",
        date_expr,
        "50D + ap AS price",
    )
    series_df = build_training_series(materialized_df, legs_df)
    series_df.explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"partial_collect_list\(struct\(ap", plan)) == 1
    assert plan.index("partial_collect_list(struct(ap") < plan.index("Exchange")

    expected = [
        [
            (ap, 50.0 + ap if flight < 4 else None, (ap * FLIGHTS + flight) / 64)
            for ap in range(DAYS)
        ]
        for flight in range(FLIGHTS)
    ]
    assert (
        sorted((row.data for row in series_df.collect()), key=lambda data: data[0].lf)
        == expected
    )
