"""DuckDB SQL equivalents of the queries in ``model_inputs``. All-pairs comparison limits them to small datasets."""

from seatgauge.plans.competitor_flights_sql import SCORING_FEATURES
from seatgauge.plans.fragments_sql import (
    COMPETITOR_FLIGHT,
    NUMERIC_ARRAY,
    NUMERIC_INPUTS,
    OWN_FLIGHT,
    same,
)
from seatgauge.plans.own_flights_sql import BOOKING_CURVES, TRAINING_FEATURES

CURVE_OUTLIER_SCORES = f"""
WITH curves AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id FROM ({BOOKING_CURVES})
), nearest AS (
    SELECT one.id, min(list_distance(one.curve, other.curve), 1000) AS distances
    FROM curves one JOIN curves other ON one.country = other.country AND one.id <> other.id
    GROUP BY one.id
)
SELECT {OWN_FLIGHT}, coalesce(len(distances), 0) AS neighbours, list_avg(distances) AS mean_distance,
       list_median(distances) AS median_distance, list_max(distances) AS largest_distance
FROM curves LEFT JOIN nearest USING (id)
"""

FLAG_OUTLIER_FLIGHTS = f"""
SELECT {OWN_FLIGHT}, mean_distance AS score,
       quantile_cont(mean_distance, 0.999) OVER (PARTITION BY country) AS threshold,
       coalesce(score - threshold > 1e-9, false) AS is_outlier
FROM ({CURVE_OUTLIER_SCORES})
"""

INLIER_FEATURES = f"""
SELECT features.*
FROM ({TRAINING_FEATURES}) features JOIN ({FLAG_OUTLIER_FLIGHTS}) flags ON {same("features", "flags", OWN_FLIGHT)}
WHERE NOT is_outlier
"""

_FEATURE_COLUMNS_CTE = f"""
WITH inliers AS MATERIALIZED ({INLIER_FEATURES}), named AS (
    SELECT country, 'numeric' AS kind, unnest({NUMERIC_INPUTS}) AS name, 0 AS section, unnest(range(42)) AS number
    FROM (SELECT DISTINCT country FROM inliers)
    UNION SELECT country, 'day', 'day_' || day, 1, day FROM inliers
    UNION SELECT country, 'hr', 'hr_' || departure_hour, 2, departure_hour FROM inliers
    UNION SELECT country, 'month', 'month_' || month, 3, 0 FROM inliers
    UNION SELECT country, 'route', 'route_' || route, 4, 0 FROM inliers
), inputs AS (
    SELECT country, row_number() OVER (PARTITION BY country ORDER BY section, number, name) - 1 AS slot, kind, name
    FROM named
    WHERE name IS NOT NULL
), lists AS (
    SELECT country, list(name ORDER BY slot) AS names FROM inputs GROUP BY country
)
"""

_ONE_HOT_INDICES = """[
    (list_position(names, name) - 1)::BIGINT
    FOR name IN ['day_' || day, 'hr_' || departure_hour, 'month_' || month, 'route_' || route]
    IF list_contains(names, name)
]"""

FEATURE_COLUMNS = f"{_FEATURE_COLUMNS_CTE} SELECT * FROM inputs"

ENCODED_INLIERS = f"""{_FEATURE_COLUMNS_CTE}
SELECT {OWN_FLIGHT}, pos, lf, len(names) AS width, {NUMERIC_ARRAY} AS numeric_inputs, {_ONE_HOT_INDICES} AS hot_slots
FROM inliers JOIN lists USING (country)
"""

TRAINING_MATRIX = f"SELECT * EXCLUDE (width) FROM ({ENCODED_INLIERS}) WHERE lf <> 0"

SCORING_MATRIX = f"""{_FEATURE_COLUMNS_CTE}
SELECT {COMPETITOR_FLIGHT}, len(names) AS width, {NUMERIC_ARRAY} AS numeric_inputs, {_ONE_HOT_INDICES} AS hot_slots
FROM ({SCORING_FEATURES}) JOIN lists USING (country)
"""
