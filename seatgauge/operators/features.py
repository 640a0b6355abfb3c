"""Feature engineering: current price, price lags, price deltas and calendar features per flight and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatgauge.functions.flights import OWN_FLIGHT_KEY
from seatgauge.functions.schedule import calendar_features, departure_hour
from seatgauge.operators.series import filter_scorable_series, unnest_series
from seatgauge.settings import RunSettings

FLIGHT_ATTRIBUTES = ("day", "month", "departure_hour")


def price_names(lags: int) -> list[str]:
    """Return the price column names, from the current price to the oldest lag."""
    return ["price", *(f"price_{lag}" for lag in range(1, lags + 1))]


def numeric_names(lags: int) -> list[str]:
    """Return the numeric feature names in the order that models expect."""
    return [
        "ap",
        *price_names(lags),
        *(f"price_delta_{lag}" for lag in reversed(range(lags))),
    ]


def add_price_lags(series: DataFrame, lags: int) -> DataFrame:
    """Explode series to one row per entry with ``lags`` predecessors; ``price_i`` is the price ``i`` entries earlier."""
    recent_entries = F.slice("data", 1, F.greatest(F.size("data") - lags, F.lit(0)))
    df = unnest_series(
        series.withColumns({"prices": F.col("data.price"), "data": recent_entries})
    )
    lag_exprs = [
        f"get(prices, int(pos) + {lag - 1}) AS price_{lag}"
        for lag in range(1, lags + 1)
    ]
    return df.selectExpr("*", *lag_exprs).drop("prices")


def add_price_deltas(df: DataFrame, lags: int) -> DataFrame:
    """Add ``price_delta_i``, the relative change from the previous price to ``price_i``; null if the previous was 0."""
    price_cols = price_names(lags)
    delta_exprs = [
        f"try_divide({price_cols[lag]}, {price_cols[lag + 1]}) - 1 AS price_delta_{lag}"
        for lag in range(lags)
    ]
    return df.selectExpr("*", *reversed(delta_exprs))


def drop_unlabelled_rows(df: DataFrame) -> DataFrame:
    """Drop own-flight rows with a null label."""
    return df.where(F.col("lf").isNotNull())


def drop_zero_labels(df: DataFrame) -> DataFrame:
    """Keep rows with a nonzero load factor. Zero usually means that the capacity is unknown."""
    return df.where(F.col("lf") != 0)


def attach_flight_attributes(df: DataFrame) -> DataFrame:
    """Add weekday, month and hour band. These are derived from the flight key, so no join is needed."""
    hour = departure_hour(F.col("departure_time"))
    return df.withColumns(
        {**calendar_features("departure_date"), "departure_hour": hour}
    )


def training_features(series: DataFrame, run: RunSettings) -> DataFrame:
    """Build up to ``horizon`` + 1 labelled rows per trainable own flight, passing through any extra columns."""
    passthrough_cols = [
        name
        for name in series.columns
        if name not in (*OWN_FLIGHT_KEY, *FLIGHT_ATTRIBUTES, "data")
    ]
    df = add_price_deltas(
        drop_unlabelled_rows(
            add_price_lags(attach_flight_attributes(series), run.lags)
        ),
        run.lags,
    )
    return df.selectExpr(
        *OWN_FLIGHT_KEY,
        "pos",
        *passthrough_cols,
        "lf",
        *numeric_names(run.lags),
        *FLIGHT_ATTRIBUTES,
    )


def scoring_features(series: DataFrame, run: RunSettings) -> DataFrame:
    """Build one feature row per scorable competitor flight, for its latest observation date."""
    flight_cols = [name for name in series.columns if name != "data"]
    df = add_price_deltas(
        add_price_lags(
            attach_flight_attributes(filter_scorable_series(series, run)), run.lags
        ),
        run.lags,
    )
    return df.selectExpr(*flight_cols, *numeric_names(run.lags), *FLIGHT_ATTRIBUTES)
