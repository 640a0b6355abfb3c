"""Test that outlier removal matches flights on their group and full curve, using synthetic curves."""

from seatgauge.operators.outliers import drop_outlier_flights
from seatgauge.runtime import materialize, create_local_df
from seatgauge.settings import OutlierSettings


def test_drops_outliers_per_country_without_higher_order_functions(spark, capsys):
    inliers = [("CL", [0.5, 0.5 + i / 1000]) for i in range(30)] + [
        ("PE", [0.0, 9.0])
    ] * 5
    rows = [
        (flight_no, *row)
        for flight_no, row in enumerate(
            [*inliers, ("CL", [0.0, 9.0]), ("CL", [-0.0, 9.0])]
        )
    ]
    curves_df = materialize(
        create_local_df(
            spark, rows, "flight_no bigint, country string, curve array<double>"
        )
    )
    filtered_df = drop_outlier_flights(
        curves_df, OutlierSettings(neighbours=3, share=0.05)
    )
    filtered_df.explain()
    assert "lambda" not in capsys.readouterr().out
    assert sorted(row.flight_no for row in filtered_df.collect()) == list(
        range(len(inliers))
    )
