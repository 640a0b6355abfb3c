"""DuckDB SQL equivalents of the queries in ``competition``."""

from seatgauge.plans.competitor_flights_sql import (
    DAILY_COMPETITOR_FARES,
    SCORING_FEATURES,
    UPCOMING_COMPETITOR_FARES,
)
from seatgauge.plans.fragments_sql import (
    COMPETITOR_FLIGHT,
    DESIGNATOR_PARTS,
    MINUTE_OF_DAY,
    ROUTE_PARTS,
    TIME_PATTERN,
    same,
)
from seatgauge.plans.own_flights_sql import OWN_LEGS
from seatgauge.plans.replays_sql import MERGED_INVENTORY, UPSERT_ESTIMATES

_TIMETABLE_ORDER = "route NULLS FIRST, departure_date, departure_time NULLS FIRST, flight_no NULLS FIRST"

COMPETITOR_SCHEDULE = f"""
SELECT {COMPETITOR_FLIGHT}, row_number() OVER (PARTITION BY country, competitor ORDER BY {_TIMETABLE_ORDER}) AS seq,
       {DESIGNATOR_PARTS}, {ROUTE_PARTS}, count(*) AS days_seen
FROM ({UPCOMING_COMPETITOR_FARES})
GROUP BY {COMPETITOR_FLIGHT}
"""

COMPETITOR_FARE_SPELLS = f"""
WITH days AS (
    SELECT *, observation_date - (row_number() OVER at_one_price)::INT AS spell
    FROM ({DAILY_COMPETITOR_FARES})
    WHERE price IS NOT NULL AND observation_date IS NOT NULL
    WINDOW at_one_price AS (PARTITION BY {COMPETITOR_FLIGHT}, price ORDER BY observation_date)
), spells AS (
    SELECT {COMPETITOR_FLIGHT}, min(observation_date) AS valid_from, max(observation_date) AS valid_to,
           count(*) AS days, price
    FROM days
    GROUP BY {COMPETITOR_FLIGHT}, price, spell
)
SELECT *, lag(price) OVER history AS previous_price, lead(price) OVER history IS NULL AS is_latest
FROM spells
WINDOW history AS (PARTITION BY {COMPETITOR_FLIGHT} ORDER BY valid_from)
"""

TOP_FARE_MOVERS = f"""
SELECT {COMPETITOR_FLIGHT}, if(price > price_7, 'up', 'down') AS direction,
       row_number() OVER (
           PARTITION BY country, competitor, price > price_7
           ORDER BY sign(price_7 - price) * (price / price_7), {_TIMETABLE_ORDER}) AS place,
       price, price_7, price / price_7 AS price_ratio
FROM ({SCORING_FEATURES})
WHERE price > 0 AND price_7 > 0 AND price <> price_7
QUALIFY place <= 10
"""

WITHDRAWN_COMPETITOR_FLIGHTS = f"""
WITH flights AS (
    SELECT {COMPETITOR_FLIGHT}, count(*) AS days_priced, max(observation_date) AS last_seen,
           arg_max(price, observation_date) AS last_price
    FROM ({UPCOMING_COMPETITOR_FARES})
    WHERE price IS NOT NULL
    GROUP BY ALL
)
SELECT *, EXISTS (
    FROM flights other
    WHERE {same("other", "gone", "country, competitor, route, departure_date, flight_no")}
      AND other.last_seen > gone.last_seen) AS retimed
FROM flights gone
WHERE days_priced >= 3 AND last_seen <= DATE '2024-01-29'
"""

ROUTE_FARE_POSITION = f"""
WITH own_days AS (
    SELECT country, route, departure_date, observation_date, flight_no, max(price) AS price
    FROM ({OWN_LEGS})
    WHERE family = 'feed'
    GROUP BY ALL
), own AS (
    SELECT country, route, departure_date, observation_date, count(*) AS flights, min(price) AS own_lowest
    FROM own_days
    WHERE price > 0
    GROUP BY ALL
), rivals AS (
    SELECT country, competitor, route, departure_date, observation_date,
           count(*) AS competitor_flights, min(price) AS competitor_lowest
    FROM ({DAILY_COMPETITOR_FARES})
    WHERE price > 0 AND route IS NOT NULL AND ap IS NOT NULL
    GROUP BY ALL
)
SELECT rivals.*, coalesce(flights, 0) AS own_flights, own_lowest, competitor_lowest / own_lowest AS fare_ratio
FROM rivals LEFT JOIN own USING (country, route, departure_date, observation_date)
"""

_MARKET_KEY = "country, competitor, route, departure_date"

FARE_MOVE_RESPONSES = f"""
WITH fares AS (
    SELECT {_MARKET_KEY}, observation_date AS day,
           unnest(['own', 'competitor']) AS side, unnest([own_lowest, competitor_lowest]) AS fare
    FROM ({ROUTE_FARE_POSITION})
    WHERE own_lowest IS NOT NULL
), moves AS (
    SELECT today.*, if(today.fare > yesterday.fare, 'up', 'down') AS direction
    FROM fares today JOIN fares yesterday
      ON {same("today", "yesterday", _MARKET_KEY + ", side")} AND today.day = yesterday.day + 1
    WHERE today.fare <> yesterday.fare
), answered AS (
    SELECT led.*, min(reply.day - led.day) AS lag_days
    FROM moves led LEFT JOIN moves reply
      ON {same("led", "reply", _MARKET_KEY + ", direction")} AND led.side <> reply.side
     AND reply.day BETWEEN led.day + 1 AND led.day + 3
    GROUP BY ALL
)
SELECT country, competitor, side AS leader, direction, count(*) AS moves, count(lag_days) AS followed,
       count(lag_days) / count(*) AS follow_rate, avg(lag_days) AS mean_lag_days
FROM answered
GROUP BY ALL
"""

UNDERCUT_SPELLS = f"""
WITH timed AS (
    SELECT * REPLACE (right('0' || departure_time, 5) AS departure_time)
    FROM ({OWN_LEGS})
    WHERE family = 'feed' AND flight_no IS NOT NULL AND price > 0 AND departure_time SIMILAR TO {TIME_PATTERN}
), own AS (
    SELECT country, route, departure_date, departure_time, flight_no, observation_date, max(price) AS price,
           departure_date + to_minutes({MINUTE_OF_DAY}) AS departure
    FROM timed
    GROUP BY ALL
), rivals AS (
    SELECT *, departure_date + to_minutes({MINUTE_OF_DAY}) AS departure FROM ({DAILY_COMPETITOR_FARES}) WHERE price > 0
), gaps AS (
    SELECT own.* EXCLUDE (price, departure), competitor, max(own.price - rivals.price) AS gap
    FROM own JOIN rivals USING (country, route, observation_date)
    WHERE rivals.price < own.price AND abs(date_diff('minute', own.departure, rivals.departure)) <= 120
    GROUP BY ALL
), runs AS (
    SELECT *, observation_date - (row_number() OVER contest)::INT AS run
    FROM gaps
    WINDOW contest AS (PARTITION BY {COMPETITOR_FLIGHT} ORDER BY observation_date)
)
SELECT country, route, departure_date, departure_time, flight_no, competitor, min(observation_date) AS first_day,
       max(observation_date) AS last_day, count(*) AS days, max(gap) AS max_gap, avg(gap) AS mean_gap
FROM runs
GROUP BY {COMPETITOR_FLIGHT}, run
"""

NEAREST_COMPETITOR_FARE = f"""
WITH timed AS (
    SELECT * REPLACE (right('0' || departure_time, 5) AS departure_time)
    FROM ({OWN_LEGS})
    WHERE family = 'feed' AND flight_no IS NOT NULL AND price IS NOT NULL AND departure_time SIMILAR TO {TIME_PATTERN}
), own AS (
    SELECT country, route, departure_date, departure_time, flight_no, observation_date, max(price) AS price,
           {MINUTE_OF_DAY} AS minute
    FROM timed
    GROUP BY ALL
), rivals AS (
    SELECT *, {MINUTE_OF_DAY} AS minute
    FROM ({DAILY_COMPETITOR_FARES})
    WHERE price IS NOT NULL AND departure_time IS NOT NULL
)
SELECT own.* EXCLUDE (minute), competitor, rivals.flight_no AS competitor_flight_no,
       rivals.departure_time AS competitor_time, rivals.price AS competitor_price,
       abs(own.minute - rivals.minute) AS minutes_apart
FROM own JOIN rivals USING (country, route, departure_date, observation_date)
QUALIFY row_number() OVER (
    PARTITION BY country, route, departure_date, own.departure_time, own.flight_no, observation_date
    ORDER BY minutes_apart, competitor_price, competitor, competitor_flight_no NULLS FIRST, competitor_time) = 1
"""

_PUBLISHED_FLIGHT = (
    "carrier, origin, destination, flight, departure_date, departure_time"
)

ESTIMATE_REVISIONS = f"""
WITH runs AS (
    SELECT *, lag(predicted_load_factor) OVER (PARTITION BY {_PUBLISHED_FLIGHT} ORDER BY observation_date) AS previous
    FROM ({UPSERT_ESTIMATES})
)
SELECT {_PUBLISHED_FLIGHT}, count(*) AS runs, min(observation_date) AS first_date, max(observation_date) AS last_date,
       arg_min(predicted_load_factor, observation_date) AS first_estimate,
       arg_max(predicted_load_factor, observation_date) AS last_estimate,
       max(abs(predicted_load_factor - previous)) AS largest_revision
FROM runs
GROUP BY ALL
"""

ESTIMATE_CONVERGENCE = f"""
WITH estimates AS (SELECT *, departure_date - observation_date AS ap FROM ({UPSERT_ESTIMATES}))
SELECT early.carrier, early.ap, count(*) AS flights,
       avg(final.predicted_load_factor - early.predicted_load_factor) AS mean_change,
       avg(abs(final.predicted_load_factor - early.predicted_load_factor)) AS mean_absolute_change
FROM estimates early
JOIN estimates final ON {same("early", "final", _PUBLISHED_FLIGHT)}
WHERE early.ap > 0 AND final.ap = 0
GROUP BY ALL
"""

MARKET_LOAD_COMPARISON = f"""
WITH rivals AS (
    SELECT origin, destination, departure_date, observation_date,
           count(*) AS competitor_flights, avg(predicted_load_factor) AS competitor_lf
    FROM ({UPSERT_ESTIMATES})
    WHERE origin IS NOT NULL AND destination IS NOT NULL
    GROUP BY ALL
), own AS (
    SELECT * FROM ({MERGED_INVENTORY}) WHERE capacity > 0 AND booked IS NOT NULL
)
SELECT rivals.*, count(booked) AS own_flights, sum(booked) / sum(capacity) AS own_lf
FROM rivals LEFT JOIN own USING (origin, destination, departure_date, observation_date)
GROUP BY ALL
"""
