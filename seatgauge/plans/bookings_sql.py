"""DuckDB SQL equivalents of the queries in ``bookings``."""

from seatgauge.plans.replays_sql import MERGED_INVENTORY

KNOWN_LOADS = (
    f"SELECT * FROM ({MERGED_INVENTORY}) WHERE capacity > 0 AND booked IS NOT NULL"
)

SCHEDULE_CHANGES = f"""
WITH pairs AS (
    SELECT route, departure_date, flight_no, observation_date, lag(observation_date) OVER history AS previous_date,
           lag(departure_time) OVER history AS old_time, departure_time AS new_time,
           lag(capacity) OVER history AS old_capacity, capacity AS new_capacity
    FROM ({MERGED_INVENTORY})
    WINDOW history AS (PARTITION BY route, departure_date, flight_no ORDER BY observation_date)
)
SELECT *, coalesce(old_time <> new_time, false) AS retimed,
       coalesce(old_capacity > 0 AND new_capacity > 0 AND old_capacity <> new_capacity, false) AS resized
FROM pairs
WHERE retimed OR resized
"""

CANCELLATION_RATES = f"""
WITH flights AS (
    SELECT route, departure_date, flight_no, NOT bool_or(ap = 0) AS is_cancelled,
           arg_max(coalesce(booked, 0), observation_date) AS booked
    FROM ({MERGED_INVENTORY})
    WHERE departure_date < DATE '2024-01-31'
    GROUP BY ALL
)
SELECT route, date_trunc('month', departure_date)::DATE AS departure_month, count(*) AS flights,
       count(*) FILTER (is_cancelled) AS cancelled, avg(is_cancelled::INT) AS cancellation_rate,
       sum(if(is_cancelled, booked, 0))::BIGINT AS affected_bookings
FROM flights
GROUP BY ALL
"""

FLOWN_LOAD_ROLLUP = f"""
WITH flown AS (
    SELECT *, date_trunc('month', departure_date)::DATE AS departure_month FROM ({KNOWN_LOADS}) WHERE ap = 0
)
SELECT CASE grouping(origin, destination, departure_month)
           WHEN 0 THEN 'route_month' WHEN 1 THEN 'route' WHEN 3 THEN 'origin' WHEN 6 THEN 'month' ELSE 'total'
       END AS level,
       origin, destination, departure_month, count(*) AS flights, sum(capacity)::BIGINT AS seats,
       sum(booked)::BIGINT AS booked, sum(booked) / sum(capacity) AS load_factor,
       count(*) FILTER (booked > capacity) AS overbooked_flights
FROM flown
GROUP BY GROUPING SETS (ROLLUP (origin, destination, departure_month), (departure_month))
HAVING count(*) > 0
"""

ROUTE_BOOKING_PROFILE = f"""
SELECT route, ap, count(*) AS flights, avg(lf) AS mean_lf,
       quantile_cont(lf, 0.1) AS p10_lf, quantile_cont(lf, 0.5) AS p50_lf, quantile_cont(lf, 0.9) AS p90_lf
FROM ({KNOWN_LOADS})
WHERE departure_date BETWEEN DATE '2023-01-31' AND DATE '2024-01-30' AND ap BETWEEN 0 AND 35
GROUP BY ALL
"""

BOOKING_PACE = f"""
WITH loads AS ({KNOWN_LOADS}), past AS (
    SELECT route, peer.ap, peer.lf AS peer_lf, flown.lf - peer.lf AS pickup
    FROM loads peer LEFT JOIN (FROM loads WHERE ap = 0) flown USING (route, departure_date, flight_no)
    WHERE departure_date BETWEEN DATE '2023-01-31' AND DATE '2024-01-30'
)
SELECT route, departure_date, flight_no, ap, lf, count(peer_lf) AS peers, avg((peer_lf < lf)::INT) AS pace,
       lf + avg(pickup) AS projected_lf
FROM loads LEFT JOIN past USING (route, ap)
WHERE observation_date = DATE '2024-01-31' AND ap BETWEEN 0 AND 15
GROUP BY route, departure_date, flight_no, ap, lf
"""
