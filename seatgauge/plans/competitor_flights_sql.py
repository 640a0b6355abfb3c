"""DuckDB SQL equivalents of the queries in ``competitor_flights``."""

from seatgauge.plans.fragments_sql import (
    ALL_QUOTES,
    BUSINESS_DATE_EXPR,
    COMPETITOR_FLIGHT,
    DELTA_COLUMNS,
    FLIGHT_ATTRIBUTES,
    HOUR_BUCKET,
    LAG_COLUMNS,
    TIME_PATTERN,
)

FARE_LEGS_WITH_LOAD_TIME = f"""
WITH nonstop AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(price_exc) THEN price_exc END AS price_exc,
        CASE WHEN isfinite(price_outbound) THEN price_outbound END AS price_outbound,
        CASE WHEN isfinite(price_inbound) THEN price_inbound END AS price_inbound)
    FROM ({ALL_QUOTES})
    WHERE coalesce(outbound_travel_stop_over, inbound_travel_stop_over) IS NULL
), kinds (leg, is_one_way, is_return) AS (
    VALUES ('oneway', 1, false), ('outbound', 0, false), ('inbound', 0, true)
), legs AS (
    SELECT family, quote_id, leg, country, source, observation_date, loaded_at,
           if(is_return, destination, origin) AS leg_origin,
           if(is_return, origin, destination) AS leg_destination,
           if(is_return, inbound_flight_no, outbound_flight_no) AS flight_no,
           if(is_return, inbound_departure_date, outbound_departure_date) AS departure_date,
           if(is_return, inbound_departure_time, outbound_departure_time) AS departure_time,
           if(leg = 'oneway', price_exc, if(is_return, price_inbound, price_outbound)) AS price
    FROM nonstop JOIN kinds USING (is_one_way)
    WHERE if(leg = 'oneway', price_exc, if(is_return, price_outbound, price_inbound)) IS NOT NULL
)
SELECT family, quote_id, leg, country, source, observation_date, leg_origin AS origin, leg_destination AS destination,
       leg_origin || leg_destination AS route, flight_no, departure_date, departure_time,
       departure_date - observation_date AS ap, price, loaded_at
FROM legs
"""

FARE_LEGS = f"SELECT * EXCLUDE (loaded_at) FROM ({FARE_LEGS_WITH_LOAD_TIME})"

COMPETITOR_LEGS = f"""
SELECT legs.*, competitor
FROM ({FARE_LEGS_WITH_LOAD_TIME}) legs JOIN (SELECT DISTINCT country, competitor FROM competitors) USING (country)
WHERE family = 'feed' AND contains(source, competitor)
  AND coalesce(regexp_full_match(departure_time, {TIME_PATTERN}), true)
"""

DAILY_COMPETITOR_FARES = f"""
SELECT {COMPETITOR_FLIGHT}, observation_date, ap, max(price) AS price FROM ({COMPETITOR_LEGS}) GROUP BY ALL
"""

UPCOMING_COMPETITOR_FARES = f"""
SELECT * FROM ({DAILY_COMPETITOR_FARES})
WHERE observation_date BETWEEN DATE '2024-01-11' AND DATE '2024-01-31'
  AND departure_date BETWEEN DATE '2024-01-31' AND DATE '2024-02-15'
"""

EXTRACT_COMPETITOR_SERIES = f"""
SELECT sha256(to_json([country, competitor, route, departure_date::VARCHAR, departure_time, flight_no])::VARCHAR)
           AS flight_id,
       {COMPETITOR_FLIGHT}, {HOUR_BUCKET} AS departure_hour, list(struct_pack(ap, price) ORDER BY ap) AS data
FROM ({UPCOMING_COMPETITOR_FARES})
GROUP BY {COMPETITOR_FLIGHT}
"""

SCORING_FEATURES = f"""
WITH lagged AS (
    SELECT {COMPETITOR_FLIGHT}, ap, price, {LAG_COLUMNS}
    FROM ({UPCOMING_COMPETITOR_FARES})
    WHERE price IS NOT NULL
    WINDOW history AS (PARTITION BY {COMPETITOR_FLIGHT} ORDER BY ap)
)
SELECT *, {DELTA_COLUMNS}, {FLIGHT_ATTRIBUTES} FROM lagged WHERE price_20 IS NOT NULL
"""

BACKFILL_SCORING_FEATURES = f"""
WITH runs AS (
    SELECT DATE '2024-01-25' + range::INT AS run_date FROM range(7)
), daily AS (
    SELECT run_date, {COMPETITOR_FLIGHT}, ap, max(price) AS price
    FROM ({COMPETITOR_LEGS}) JOIN runs
      ON {BUSINESS_DATE_EXPR} <= run_date
     AND observation_date BETWEEN run_date - 20 AND run_date
     AND departure_date BETWEEN run_date AND run_date + 15
    GROUP BY ALL
), lagged AS (
    SELECT *, {LAG_COLUMNS}
    FROM daily
    WHERE price IS NOT NULL
    WINDOW history AS (PARTITION BY run_date, {COMPETITOR_FLIGHT} ORDER BY ap)
)
SELECT *, {DELTA_COLUMNS}, {FLIGHT_ATTRIBUTES} FROM lagged WHERE price_20 IS NOT NULL
"""
