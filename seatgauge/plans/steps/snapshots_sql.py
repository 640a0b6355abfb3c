"""DuckDB queries for the steps in ``snapshots``."""

from seatgauge.plans.fragments_sql import MINUTE_OF_DAY, OWN_FLIGHT
from seatgauge.plans.own_flights_sql import (
    DOMESTIC_INVENTORY,
    DOMESTIC_ROUTES,
    TYPED_INVENTORY,
)

_SNAPSHOT_KEY = "route, departure_date, flight_no, observation_date"

SCAN_INVENTORY = "SELECT * FROM inventory"

TYPED_SCHEDULE = f"SELECT {_SNAPSHOT_KEY}, departure_time, {MINUTE_OF_DAY} AS minute_of_day FROM ({TYPED_INVENTORY})"

ROUTE_KEY = f"SELECT origin, destination, {_SNAPSHOT_KEY} FROM ({TYPED_INVENTORY})"

ADVANCE_PURCHASE = f"SELECT {_SNAPSHOT_KEY}, ap FROM ({TYPED_INVENTORY})"

DEPARTURE_HOUR = (
    f"SELECT {_SNAPSHOT_KEY}, departure_time, departure_hour FROM ({TYPED_INVENTORY})"
)

LOAD_FACTOR = f"SELECT {_SNAPSHOT_KEY}, capacity, booked, lf FROM ({TYPED_INVENTORY})"

CALENDAR_FEATURES = f"""
SELECT {_SNAPSHOT_KEY}, isodow(departure_date) AS day, strftime(departure_date, '%m') AS month FROM ({TYPED_INVENTORY})
"""

COUNTRY_AIRPORTS = """
SELECT DISTINCT country_code AS country, airport_code AS airport,
       (SELECT count(*) FROM inventory WHERE orgn = airport_code) AS snapshots
FROM airports
WHERE country_code IS NOT NULL AND airport_code IS NOT NULL
"""

DOMESTIC_FLIGHTS = f"""
SELECT {OWN_FLIGHT}, observation_date, lf FROM ({TYPED_INVENTORY}) JOIN ({DOMESTIC_ROUTES}) USING (origin, destination)
"""

TRAINING_WINDOW = f"""
SELECT * FROM ({TYPED_INVENTORY}) WHERE departure_date BETWEEN DATE '2023-01-31' AND DATE '2024-01-30'
"""

HISTORY_HORIZON = f"SELECT * FROM ({DOMESTIC_INVENTORY}) WHERE ap <= 35"
