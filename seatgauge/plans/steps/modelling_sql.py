"""DuckDB queries for the deterministic steps in ``modelling``, which precede boosting's random sampling."""

from seatgauge.plans.fragments_sql import COMPETITOR_FLIGHT, OWN_FLIGHT
from seatgauge.plans.model_inputs_sql import (
    ENCODED_INLIERS,
    FLAG_OUTLIER_FLIGHTS,
    SCORING_MATRIX,
)

_DENSE_FEATURES = "numeric_inputs || [list_contains(hot_slots, slot)::DOUBLE FOR slot IN range(42, width)] AS inputs"

KNN_OUTLIER_SCORES = f"SELECT {OWN_FLIGHT}, score FROM ({FLAG_OUTLIER_FLIGHTS})"

OUTLIER_LABELS = f"SELECT {OWN_FLIGHT}, is_outlier FROM ({FLAG_OUTLIER_FLIGHTS})"

DROP_OUTLIER_FLIGHTS = (
    f"SELECT {OWN_FLIGHT} FROM ({FLAG_OUTLIER_FLIGHTS}) WHERE NOT is_outlier"
)

ONE_HOT = (
    f"SELECT DISTINCT {OWN_FLIGHT}, unnest(hot_slots) AS slot FROM ({ENCODED_INLIERS})"
)

ASSEMBLE_FEATURES = f"SELECT {OWN_FLIGHT}, pos, lf, {_DENSE_FEATURES} FROM ({ENCODED_INLIERS}) WHERE lf <> 0"

ALIGN_FEATURES = (
    f"SELECT {COMPETITOR_FLIGHT}, {_DENSE_FEATURES} FROM ({SCORING_MATRIX})"
)
