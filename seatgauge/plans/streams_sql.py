"""DuckDB queries for the expected contents of the tables in ``streams`` after all input has been processed."""

from seatgauge.plans.competitor_flights_sql import (
    DAILY_COMPETITOR_FARES,
    FARE_LEGS_WITH_LOAD_TIME,
)
from seatgauge.plans.fragments_sql import (
    COMPETITOR_FLIGHT,
    DELTA_COLUMNS,
    FLIGHT_ATTRIBUTES,
    LAG_COLUMNS,
    same,
)
from seatgauge.plans.own_flights_sql import PRICED_INVENTORY
from seatgauge.plans.replays_sql import MERGED_INVENTORY

STREAM_DAILY_COMPETITOR_FARES = DAILY_COMPETITOR_FARES

STREAM_PRICED_INVENTORY = PRICED_INVENTORY

STREAM_FARE_INGEST = """
SELECT country, source, observation_date, count(*) AS versions, count(DISTINCT quote_id) AS quotes
FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM fare_feed)
GROUP BY ALL
"""

STREAM_FEED_VOLUME = f"""
WITH events AS (
    SELECT loaded_at, country, source, 1 AS quote,
           (coalesce(outbound_travel_stop_over, inbound_travel_stop_over) IS NULL)::INT AS nonstop, 0 AS leg
    FROM fare_feed
    UNION ALL
    SELECT loaded_at, country, source, 0, 0, 1
    FROM ({FARE_LEGS_WITH_LOAD_TIME})
    WHERE family = 'feed' AND price IS NOT NULL
), windowed AS (
    SELECT *, to_timestamp((floor(epoch(loaded_at) / 21600) - unnest(range(4))) * 21600) AS window_start FROM events
)
SELECT window_start, country, source,
       sum(quote)::BIGINT AS quotes, sum(nonstop)::BIGINT AS nonstop_quotes, sum(leg)::BIGINT AS priced_legs
FROM windowed
GROUP BY ALL
"""

STREAM_DELIVERY_SESSIONS = """
WITH gaps AS (
    SELECT *, epoch_us(loaded_at) - epoch_us(lag(loaded_at) OVER arrivals) > 1800e6 AS is_first
    FROM fare_feed
    WINDOW arrivals AS (PARTITION BY country, source ORDER BY loaded_at)
), numbered AS (
    SELECT *, count(*) FILTER (is_first) OVER (PARTITION BY country, source ORDER BY loaded_at) AS delivery FROM gaps
)
SELECT country, source, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at, count(*) AS quotes,
       min(observation_date) AS oldest_observation, max(observation_date) AS newest_observation
FROM numbered
GROUP BY country, source, delivery
"""

STREAM_FARE_JUMPS = f"""
WITH days AS (SELECT * FROM ({DAILY_COMPETITOR_FARES}) WHERE price > 0)
SELECT today.* EXCLUDE (ap, price), yesterday.price AS previous_price, today.price,
       today.price / yesterday.price AS price_ratio, if(today.price > yesterday.price, 'up', 'down') AS direction
FROM days today JOIN days yesterday
  ON {same("today", "yesterday", COMPETITOR_FLIGHT)} AND today.observation_date = yesterday.observation_date + 1
WHERE today.price >= 1.25 * yesterday.price OR today.price <= 0.75 * yesterday.price
"""

STREAM_SCORING_FEATURES = f"""
WITH lagged AS (
    SELECT *, {LAG_COLUMNS}
    FROM ({DAILY_COMPETITOR_FARES})
    WHERE price IS NOT NULL
    WINDOW history AS (PARTITION BY {COMPETITOR_FLIGHT} ORDER BY ap)
    QUALIFY ap BETWEEN 0 AND 15 AND lead(ap, 20) OVER history = ap + 20
)
SELECT *, {DELTA_COLUMNS}, {FLIGHT_ATTRIBUTES} FROM lagged
"""

STREAM_CURRENT_LOAD = f"""
SELECT route, departure_date, flight_no, observation_date, departure_time, ap, capacity, booked, lf
FROM ({MERGED_INVENTORY})
QUALIFY observation_date = max(observation_date) OVER (PARTITION BY route, departure_date, flight_no)
"""

STREAM_SILENCE_ALARMS = """
SELECT country, source, loaded_at AS last_heard_at, loaded_at + INTERVAL 30 HOUR AS alarm_at,
       lead(loaded_at) OVER (PARTITION BY country, source ORDER BY loaded_at) AS resumed_at
FROM (SELECT DISTINCT country, source, loaded_at FROM fare_feed)
QUALIFY alarm_at < coalesce(resumed_at, max(loaded_at) OVER ())
"""
