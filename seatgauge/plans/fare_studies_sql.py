"""DuckDB SQL equivalents of the queries in ``fare_studies`` that have a deterministic result."""

from seatgauge.plans.competitor_flights_sql import FARE_LEGS
from seatgauge.plans.own_flights_sql import (
    OWN_LEGS,
    PRICED_INVENTORY,
    TRAINING_FEATURES,
)

INTRADAY_FARE_SPREAD = f"""
WITH days AS (
    SELECT country, route, max(price) / min(price) - 1 AS spread, count(DISTINCT price) > 1 AS varies
    FROM ({OWN_LEGS})
    WHERE family = 'history' AND price > 0 AND route IS NOT NULL AND flight_no IS NOT NULL AND ap IS NOT NULL
    GROUP BY country, route, departure_date, flight_no, observation_date
)
SELECT country, route, count(*) AS flight_days, count(*) FILTER (varies) AS varied_days,
       avg(spread) AS mean_spread, max(spread) AS max_spread
FROM days
GROUP BY ALL
"""

FARE_LOAD_CORRELATION = f"""
WITH groups AS (
    SELECT country, route, ap, count(*) AS row_count, avg(price) AS mean_price, avg(lf) AS mean_lf,
           corr(lf, ln(price)) AS correlation, regr_slope(lf, ln(price)) AS slope,
           count(*) >= 3 AND stddev_pop(lf) >= 1e-9 AND stddev_pop(ln(price)) >= 1e-9 AS is_defined
    FROM ({TRAINING_FEATURES})
    WHERE price > 0 AND lf <> 0
    GROUP BY ALL
)
SELECT * EXCLUDE (is_defined)
         REPLACE (if(is_defined, correlation, NULL) AS correlation, if(is_defined, slope, NULL) AS slope)
FROM groups
"""

# Max-min formula for isotonic regression: the fit at a price is the maximum, over all start points at or below it,
# of the minimum weighted mean over intervals from that start point to an end point at or above it.
MONOTONE_FARE_LOAD_CURVE = f"""
WITH prices AS (
    SELECT country, route, price, count(*) AS row_count, avg(lf) AS mean_lf
    FROM ({PRICED_INVENTORY})
    WHERE ap BETWEEN 1 AND 15 AND price > 0 AND lf <> 0
    GROUP BY ALL
), stretches AS (
    SELECT ends.*, starts.price AS start,
           sum(ends.row_count * ends.mean_lf) OVER stretch / sum(ends.row_count) OVER stretch AS mean
    FROM prices starts JOIN prices ends USING (country, route)
    WHERE starts.price <= ends.price
    WINDOW stretch AS (PARTITION BY country, route, starts.price ORDER BY ends.price)
), least_means AS (
    SELECT *, min(mean) OVER (PARTITION BY country, route, start ORDER BY price DESC) AS least_mean FROM stretches
)
SELECT country, route, price, row_count, mean_lf, max(least_mean) AS fitted_lf FROM least_means GROUP BY ALL
"""

# Exact counts. The sketch estimates match them as long as a source's weekly flights stay within sketch capacity.
APPROX_FLIGHT_TURNOVER = f"""
WITH quoted AS (
    SELECT DISTINCT country, source, date_trunc('week', observation_date)::DATE AS week,
           route, departure_date, flight_no
    FROM ({FARE_LEGS})
    WHERE source IS NOT NULL AND observation_date IS NOT NULL
      AND route IS NOT NULL AND departure_date IS NOT NULL AND flight_no IS NOT NULL
), compared AS (
    SELECT country, source, week + shift AS judged_week, departure_date,
           bool_or(shift = 0) AS is_quoted, bool_or(shift = 7) AS was_quoted
    FROM (SELECT *, unnest([0, 7]) AS shift, max(week) OVER (PARTITION BY country) AS last_week FROM quoted)
    WHERE week + shift <= last_week
    GROUP BY country, source, judged_week, route, departure_date, flight_no
)
SELECT country, source, judged_week AS week, count(*) FILTER (is_quoted) AS flights,
       count(*) FILTER (is_quoted AND NOT was_quoted) AS gained,
       count(*) FILTER (was_quoted AND departure_date >= judged_week + 7) AS expected,
       count(*) FILTER (was_quoted AND departure_date >= judged_week + 7 AND NOT is_quoted) AS lost
FROM compared GROUP BY ALL
"""
