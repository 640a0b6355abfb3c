"""Feature encoding: define the model's features and their order, and encode rows to match.

An encoded row stores its numeric features in ``numeric_inputs`` and the indices of its active one-hot indicators
in ``hot_slots``, so its size does not grow with the number of routes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatgauge.operators.features import numeric_names
from seatgauge.runtime import broadcast_if_small

# Maps each indicator kind to its categorical source column, in feature order.
INDICATORS = {"day": "day", "hr": "departure_hour", "month": "month", "route": "route"}
NUMBERED_KINDS = ("day", "hr")


def indicator_name(kind: str) -> Column:
    """Return the name of a row's active indicator for ``kind``, such as ``hr_7``, or null if the level is null."""
    return F.concat(F.lit(f"{kind}_"), F.col(INDICATORS[kind]).cast("string"))


def get_feature_kind(name: str) -> str:
    """Return the indicator kind of the named feature, or 'numeric' if it is not an indicator."""
    prefix = name.partition("_")[0]
    return prefix if prefix in INDICATORS else "numeric"


def indicator_levels(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Explode each row into one row per active indicator, with ``by``, ``kind``, ``name`` and sort key ``order``."""
    levels = []
    for rank, (kind, column) in enumerate(INDICATORS.items(), start=1):
        level_order = F.col(column) if kind in NUMBERED_KINDS else F.lit(0)
        sort_key = F.array(F.lit(rank), level_order.cast("int"))
        levels.append(
            F.struct(
                F.lit(kind).alias("kind"),
                indicator_name(kind).alias("name"),
                sort_key.alias("order"),
            )
        )
    return rows.select(*by, F.inline(F.array(*levels))).where(F.col("name").isNotNull())


def feature_columns(rows: DataFrame, lags: int, by: Sequence[str]) -> DataFrame:
    """List each group's features as ``slot``, ``kind`` and ``name``: numeric first, then one per observed level.

    A group's cardinality is bounded by its calendar values and airport pairs, regardless of row count, so names are
    built once per distinct combination of levels rather than once per row.
    """
    levels = indicator_levels(
        rows.select(*dict.fromkeys([*by, *INDICATORS.values()])).distinct(), by
    ).distinct()
    numeric = (
        levels.select(*by)
        .distinct()
        .select(*by, F.posexplode(F.lit(numeric_names(lags))).alias("at", "name"))
    )
    numeric = numeric.select(
        *by,
        F.lit("numeric").alias("kind"),
        "name",
        F.array(F.lit(0), "at").alias("order"),
    )
    slot = F.row_number().over(Window.partitionBy(*by).orderBy("order", "name")) - 1
    return numeric.unionByName(levels).select(
        *by, slot.cast("long").alias("slot"), "kind", "name"
    )


def attach_slots(rows: DataFrame, columns: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``width`` and ``hot_slots`` from materialized ``feature_columns``, dropping rows with no matching group.

    Levels are matched by value. A level unseen in training has no slot, so all indicators of that kind stay 0.
    """
    slots = F.map_from_entries(F.collect_list(F.struct("name", "slot")))
    lookup = (
        broadcast_if_small(columns)
        .groupBy(*by)
        .agg(slots.alias("slots"), F.count("*").alias("width"))
    )
    hot_slots = F.array_compact(
        F.array(
            *[F.try_element_at("slots", indicator_name(kind)) for kind in INDICATORS]
        )
    )
    return rows.join(lookup, list(by)).select(
        *rows.columns, "width", hot_slots.alias("hot_slots")
    )


def with_numeric_inputs(features: DataFrame, lags: int) -> DataFrame:
    """Pack the numeric features into ``numeric_inputs`` in slot order, also keeping ``ap`` and ``price`` as columns.

    A price delta that is undefined because the previous price was 0 is filled with 0.
    """
    numeric_cols = numeric_names(lags)
    passthrough_cols = [
        name
        for name in features.columns
        if name not in numeric_cols or name in ("ap", "price")
    ]
    values_sql = ", ".join(f"coalesce(double({name}), 0D)" for name in numeric_cols)
    return features.selectExpr(
        *passthrough_cols, f"array({values_sql}) AS numeric_inputs"
    )


def align_features(
    features: DataFrame, columns: DataFrame, lags: int, by: Sequence[str]
) -> DataFrame:
    """Encode feature rows to match the exact features and order of materialized ``feature_columns``."""
    return attach_slots(with_numeric_inputs(features, lags), columns, by)


def dense_inputs() -> Column:
    """Return an encoded row's features as a dense array, for tools that do not support sparse input."""
    indicator_slots = F.sequence(
        F.size("numeric_inputs").cast("long"), F.col("width") - 1
    )
    indicators = F.transform(
        indicator_slots, lambda slot: F.array_contains("hot_slots", slot).cast("double")
    )
    return F.concat("numeric_inputs", indicators)
