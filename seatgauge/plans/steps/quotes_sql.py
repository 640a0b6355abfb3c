"""DuckDB queries for the steps in ``quotes``."""

from seatgauge.plans.competitor_flights_sql import (
    COMPETITOR_LEGS,
    FARE_LEGS,
    UPCOMING_COMPETITOR_FARES,
)
from seatgauge.plans.fragments_sql import (
    ALL_QUOTES,
    BUSINESS_DATE_EXPR,
    DESIGNATOR_PARTS,
    ROUTE_PARTS,
)
from seatgauge.plans.own_flights_sql import DAILY_OWN_FARES, FLIGHT_JOIN_CONDITION
from seatgauge.plans.steps.snapshots_sql import DOMESTIC_FLIGHTS

SCAN_FARES = f"SELECT * FROM ({ALL_QUOTES}) WHERE country IN ('CL', 'EC', 'PE', 'AR', 'CO', 'BR')"

BUSINESS_DATE = (
    f"SELECT quote_id, loaded_at, {BUSINESS_DATE_EXPR} AS business_date FROM fare_feed"
)

OWN_QUOTES = (
    "SELECT * FROM fare_history WHERE source IN (SELECT source FROM own_sources)"
)

COMPETITOR_QUOTES = """
SELECT fare_feed.*, competitor
FROM fare_feed JOIN (SELECT DISTINCT country, competitor FROM competitors) USING (country)
WHERE contains(source, competitor)
"""

NONSTOP_QUOTES = f"""
SELECT * FROM ({ALL_QUOTES}) WHERE coalesce(outbound_travel_stop_over, inbound_travel_stop_over) IS NULL
"""

ONEWAY_LEGS = f"SELECT * FROM ({FARE_LEGS}) WHERE leg = 'oneway'"

OUTBOUND_LEGS = f"SELECT * FROM ({FARE_LEGS}) WHERE leg = 'outbound'"

INBOUND_LEGS = f"SELECT * FROM ({FARE_LEGS}) WHERE leg = 'inbound'"

FLIGHT_JOIN_KEY = f"""
SELECT quote_id, leg, flight_no,
       CASE WHEN flight_no[3:] SIMILAR TO '0|-?[1-9][0-9]*' THEN try_cast(flight_no[3:] AS BIGINT) END AS number
FROM ({FARE_LEGS})
"""

SPLIT_FLIGHT_NO = (
    f"SELECT quote_id, leg, flight_no, {DESIGNATOR_PARTS} FROM ({FARE_LEGS})"
)

SPLIT_ROUTE = f"SELECT quote_id, leg, route, {ROUTE_PARTS} FROM ({FARE_LEGS})"

DAILY_OWN_FARE = f"""
SELECT * FROM ({DAILY_OWN_FARES})
WHERE departure_date BETWEEN DATE '2023-01-31' AND DATE '2024-01-30' AND observation_date >= departure_date - 35
"""

ATTACH_FARES = f"""
SELECT seats.*, price
FROM ({DOMESTIC_FLIGHTS}) seats
LEFT JOIN ({DAILY_OWN_FARES}) fares ON {FLIGHT_JOIN_CONDITION} AND seats.observation_date = fares.observation_date
"""

SCORING_WINDOW = f"""
SELECT competitor, loaded_at, * EXCLUDE (family, competitor, loaded_at)
FROM ({COMPETITOR_LEGS})
WHERE observation_date BETWEEN DATE '2024-01-11' AND DATE '2024-01-31'
  AND departure_date BETWEEN DATE '2024-01-31' AND DATE '2024-02-15'
"""

DAILY_COMPETITOR_FARE = UPCOMING_COMPETITOR_FARES
