"""DuckDB SQL equivalents of the queries in ``own_flights``."""

from seatgauge.plans.competitor_flights_sql import FARE_LEGS
from seatgauge.plans.fragments_sql import (
    DELTA_COLUMNS,
    FLIGHT_ATTRIBUTES,
    HOUR_BUCKET,
    LAG_COLUMNS,
    OWN_FLIGHT,
    TIME_PATTERN,
)


def _date(column: str) -> str:
    parts = ", ".join(f"split_part({column}, '-', {part})::INT" for part in (1, 2, 3))
    is_valid_format = f"regexp_full_match({column}, '[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?') AND {column} >= '0001'"
    return f"CASE WHEN {is_valid_format} THEN try(make_date({parts})) END"


VALIDATED_INVENTORY = f"""
SELECT *, concat_ws(',',
    CASE WHEN scheffdate IS NOT NULL AND observation_date IS NULL THEN 'scheffdate' END,
    CASE WHEN dept_date IS NOT NULL AND departure_date IS NULL THEN 'dept_date' END,
    CASE WHEN NOT regexp_full_match(dept_time, {TIME_PATTERN}) THEN 'dept_time' END) AS bad_fields
FROM (SELECT *, {_date("scheffdate")} AS observation_date, {_date("dept_date")} AS departure_date FROM inventory)
"""

INVENTORY_QUARANTINE = f"""
SELECT * EXCLUDE (observation_date, departure_date) FROM ({VALIDATED_INVENTORY}) WHERE bad_fields <> ''
"""

TYPED_INVENTORY = f"""
SELECT orgn AS origin, dstn AS destination, orgn || dstn AS route, observation_date, departure_date,
       right('0' || dept_time, 5) AS departure_time, {HOUR_BUCKET} AS departure_hour, flt AS flight_no,
       departure_date - observation_date AS ap, cap AS capacity, tot_bkd AS booked,
       if(cap > 0, tot_bkd / cap, 0) AS lf, loaded_at
FROM ({VALIDATED_INVENTORY})
WHERE bad_fields = ''
"""

DOMESTIC_ROUTES = """
SELECT DISTINCT country_code AS country, one.airport_code AS origin, other.airport_code AS destination
FROM airports one JOIN airports other USING (country_code)
"""

DOMESTIC_INVENTORY = f"""
SELECT {OWN_FLIGHT}, departure_hour, observation_date, ap, lf
FROM ({TYPED_INVENTORY}) JOIN ({DOMESTIC_ROUTES}) USING (origin, destination)
WHERE departure_date BETWEEN DATE '2023-01-31' AND DATE '2024-01-30'
"""

OWN_LEGS = (
    f"SELECT * FROM ({FARE_LEGS}) WHERE source IN (SELECT source FROM own_sources)"
)

DAILY_OWN_FARES = f"""
SELECT country, route, departure_date, flight_no, observation_date, max(price) AS price, count(*) AS legs
FROM ({OWN_LEGS})
WHERE family = 'history'
GROUP BY ALL
"""

FLIGHT_JOIN_CONDITION = """
    seats.country = fares.country AND seats.route = fares.route AND seats.departure_date = fares.departure_date
    AND seats.flight_no::VARCHAR = fares.flight_no[3:]
"""

PRICED_INVENTORY = f"""
SELECT seats.*, price
FROM ({DOMESTIC_INVENTORY}) seats
LEFT JOIN ({DAILY_OWN_FARES}) fares ON {FLIGHT_JOIN_CONDITION} AND seats.observation_date = fares.observation_date
WHERE ap <= 35
"""

LAST_KNOWN_FARES = f"""
WITH seats AS (
    SELECT * EXCLUDE (departure_hour), row_number() OVER () AS snapshot FROM ({DOMESTIC_INVENTORY}) WHERE ap <= 35
)
SELECT seats.* EXCLUDE (snapshot), price, fares.observation_date AS fare_date,
       seats.observation_date - fares.observation_date AS age_days
FROM seats
LEFT JOIN ({DAILY_OWN_FARES}) fares
  ON {FLIGHT_JOIN_CONDITION} AND fares.observation_date <= seats.observation_date AND price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY snapshot ORDER BY fares.observation_date DESC, price DESC) = 1
"""

NUMBERED_OBSERVATIONS = f"""
SELECT {OWN_FLIGHT},
       row_number() OVER (PARTITION BY {OWN_FLIGHT} ORDER BY ap, price NULLS FIRST, lf NULLS FIRST) AS pos,
       ap, price, lf
FROM ({PRICED_INVENTORY})
"""

EXTRACT_TRAINING_SERIES = f"""
SELECT {OWN_FLIGHT}, {HOUR_BUCKET} AS departure_hour, list(struct_pack(ap, price, lf) ORDER BY pos) AS data
FROM ({NUMBERED_OBSERVATIONS})
GROUP BY {OWN_FLIGHT}
"""

IMPORT_TRAINING_SERIES = f"SELECT *, {FLIGHT_ATTRIBUTES} FROM ({NUMBERED_OBSERVATIONS})"

COMPLETE_OBSERVATIONS = f"""
SELECT * FROM ({NUMBERED_OBSERVATIONS})
WINDOW flight AS (PARTITION BY {OWN_FLIGHT})
QUALIFY count(*) OVER flight = 36 AND bool_or(ap = 0) OVER flight
"""

REPLACED_DEPARTURE_PRICES = f"""
SELECT *, if(pos = 1, lead(price) OVER (PARTITION BY {OWN_FLIGHT} ORDER BY pos), price) AS replaced
FROM ({COMPLETE_OBSERVATIONS})
"""

REPAIRED_PRICES = f"""
WITH anchored AS (
    SELECT *,
           max(pos) FILTER (replaced IS NOT NULL) OVER backwards AS p0, arg_max(replaced, pos) OVER backwards AS v0,
           min(pos) FILTER (replaced IS NOT NULL) OVER forwards AS p1, arg_min(replaced, pos) OVER forwards AS v1
    FROM ({REPLACED_DEPARTURE_PRICES})
    WINDOW backwards AS (PARTITION BY {OWN_FLIGHT} ORDER BY pos),
           forwards AS (PARTITION BY {OWN_FLIGHT} ORDER BY pos DESC)
)
SELECT {OWN_FLIGHT}, pos, ap, lf, price AS raw_price,
       CASE WHEN replaced IS NOT NULL THEN replaced
            WHEN pos - p0 <= 3 THEN if(p1 IS NULL, v0, (v1 - v0) / (p1 - p0) * (pos - p0) + v0) END AS price
FROM anchored
"""

LAGGED_PRICES = f"""
SELECT {OWN_FLIGHT}, pos, lf, ap, price, {LAG_COLUMNS}
FROM ({REPAIRED_PRICES})
WINDOW history AS (PARTITION BY {OWN_FLIGHT} ORDER BY pos)
QUALIFY count(price) OVER (PARTITION BY {OWN_FLIGHT}) = 36 AND pos <= 16
"""

TRAINING_FEATURES = f"SELECT *, {DELTA_COLUMNS}, {FLIGHT_ATTRIBUTES} FROM ({LAGGED_PRICES}) WHERE lf IS NOT NULL"

BOOKING_CURVES = f"""
SELECT {OWN_FLIGHT}, list(lf ORDER BY pos) AS curve FROM ({TRAINING_FEATURES}) GROUP BY ALL HAVING count(*) = 16
"""
