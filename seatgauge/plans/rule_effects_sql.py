"""DuckDB SQL equivalents of the queries in ``rule_effects``."""

from seatgauge.plans.competitor_flights_sql import FARE_LEGS_WITH_LOAD_TIME
from seatgauge.plans.fragments_sql import OWN_FLIGHT
from seatgauge.plans.own_flights_sql import COMPLETE_OBSERVATIONS

UNREPAIRED_PRICE_LISTS = f"""
SELECT {OWN_FLIGHT}, list(price ORDER BY pos) AS p FROM ({COMPLETE_OBSERVATIONS}) GROUP BY ALL
"""

PRICE_REPAIR_ERROR = f"""
WITH filled AS (
    SELECT country, gap_length, step, p[pos] AS later, p[pos + step] AS actual, p[pos + gap_length + 1] AS earlier
    FROM ({UNREPAIRED_PRICE_LISTS}), range(1, 30) places(pos), range(1, 7) lengths(gap_length), range(1, 7) steps(step)
    WHERE step <= gap_length AND list_count(p[pos:pos + 7]) = 8
)
SELECT country, gap_length, count(*) // gap_length AS gaps,
       avg(abs(later + (earlier - later) * step / (gap_length + 1) - actual)) AS interpolated_mae,
       avg(abs(earlier - actual)) AS carried_mae
FROM filled
GROUP BY country, gap_length
"""

DEPARTURE_PRICE_SHIFT = f"""
SELECT country, route, count(*) AS flights, count(*) FILTER (p[1] <> p[2]) AS changed_flights,
       avg(p[1] / p[2] - 1) AS mean_change, avg(abs(p[1] / p[2] - 1)) AS mean_absolute_change
FROM ({UNREPAIRED_PRICE_LISTS})
WHERE p[1] > 0 AND p[2] > 0
GROUP BY ALL
"""

SUPERSEDED_FARES = f"""
WITH deliveries AS (
    SELECT quote_id, min(loaded_at) AS first_load, max(loaded_at) AS latest_load FROM fare_history GROUP BY ALL
), days AS (
    SELECT country, route, departure_date, flight_no, observation_date,
           max(price) FILTER (loaded_at = first_load) AS first_price,
           max(price) FILTER (loaded_at = latest_load) AS corrected_price, max(price) AS price
    FROM ({FARE_LEGS_WITH_LOAD_TIME}) JOIN deliveries USING (quote_id)
    WHERE family = 'history' AND source IN (SELECT source FROM own_sources)
    GROUP BY ALL
)
SELECT * FROM days WHERE first_price IS DISTINCT FROM corrected_price
"""
