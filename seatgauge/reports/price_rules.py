"""Reports on how price preprocessing rules affect model inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatgauge.operators.fares import OWN_FARE_DAY, explode_fare_legs, filter_own_quotes
from seatgauge.operators.features import add_price_lags, price_names
from seatgauge.operators.skew import salted_left_join
from seatgauge.runtime import MAX_BROADCAST_KEYS, materialize


def price_repair_error(
    complete_series: DataFrame, max_gap_length: int = 6
) -> DataFrame:
    """Measure price imputation error per country and ``gap_length``.

    Gaps are simulated by imputing the interior of each run of known prices in the unrepaired series.
    ``interpolated_mae`` is the error of the linear interpolation used in training, and ``carried_mae`` is the error of
    forward filling. All gap lengths are evaluated at the same positions, so the results are comparable.
    """
    prices = [F.col(name) for name in price_names(max_gap_length + 1)]

    def compute_errors(gap_length: int) -> Column:
        later = prices[0]
        earlier = prices[gap_length + 1]
        offsets = range(1, gap_length + 1)
        interpolation_errors = [
            F.abs((earlier - later) / (gap_length + 1) * i + later - prices[i])
            for i in offsets
        ]
        return F.struct(
            F.lit(gap_length).cast("long").alias("gap_length"),
            (sum(interpolation_errors) / gap_length).alias("interpolated"),
            (sum(F.abs(earlier - prices[i]) for i in offsets) / gap_length).alias(
                "carried"
            ),
        )

    lagged_prices = add_price_lags(complete_series, max_gap_length + 1).dropna(
        subset=price_names(max_gap_length + 1)
    )
    gap_errors = lagged_prices.select(
        "country", F.inline(F.array(*map(compute_errors, range(1, max_gap_length + 1))))
    )
    return gap_errors.groupBy("country", "gap_length").agg(
        F.count("*").alias("gaps"),
        *[
            F.avg(method).alias(f"{method}_mae")
            for method in ("interpolated", "carried")
        ],
    )


def departure_price_shift(complete_series: DataFrame) -> DataFrame:
    """Measure the relative change from the previous day's fare to the actual departure-day fare, per route.

    Training replaces the departure-day fare with the previous day's, but scoring does not. A large shift indicates
    training-serving skew: flights departing today are scored on price changes absent from the training data.
    """
    departure_price, previous_price = (F.get("data", index).price for index in (0, 1))
    relative_change = departure_price / previous_price - 1
    return (
        complete_series.where((departure_price > 0) & (previous_price > 0))
        .groupBy("country", "route")
        .agg(
            F.count("*").alias("flights"),
            F.count_if(departure_price != previous_price).alias("changed_flights"),
            F.avg(relative_change).alias("mean_change"),
            F.avg(F.abs(relative_change)).alias("mean_absolute_change"),
        )
    )


def superseded_fares(quotes: DataFrame, own_sources: DataFrame) -> DataFrame:
    """Return the own flight-days whose fare was changed by redelivered quotes.

    ``first_price`` uses only each quote's first delivery, and ``corrected_price`` only its latest. ``price``, the fare
    used by the jobs, is the maximum across all deliveries, so a correction can raise it but never lower it.
    """
    deliveries = quotes.groupBy("quote_id").agg(
        F.min("loaded_at").alias("first"), F.max("loaded_at").alias("latest")
    )
    redelivered = materialize(deliveries.where(F.col("first") < F.col("latest")))
    legs = explode_fare_legs(filter_own_quotes(quotes, own_sources), keep=["loaded_at"])
    if redelivered.count() <= MAX_BROADCAST_KEYS:
        legs = legs.join(F.broadcast(redelivered), "quote_id", "left")
    else:
        legs = salted_left_join(legs, redelivered, ["quote_id"])

    def max_price_for_delivery(timestamp_col: str) -> Column:
        return F.max(
            F.when(
                F.col("loaded_at") == F.coalesce(timestamp_col, "loaded_at"),
                F.col("price"),
            )
        )

    daily_fares = legs.groupBy(*OWN_FARE_DAY).agg(
        max_price_for_delivery("first").alias("first_price"),
        max_price_for_delivery("latest").alias("corrected_price"),
        F.max("price").alias("price"),
    )
    return daily_fares.where(~F.col("first_price").eqNullSafe(F.col("corrected_price")))
