"""DuckDB SQL for the expected table contents after the scenarios in ``replays``."""

from seatgauge.plans.fragments_sql import ALL_QUOTES, OWN_FLIGHT, same
from seatgauge.plans.own_flights_sql import TRAINING_FEATURES, TYPED_INVENTORY
from seatgauge.plans.steps.quotes_sql import ATTACH_FARES

COLOCATED_PRICED_INVENTORY = ATTACH_FARES

APPEND_ESTIMATES = """
SELECT * EXCLUDE (loaded_at) FROM estimate_log
UNION ALL
SELECT * EXCLUDE (loaded_at) FROM estimate_log WHERE observation_date >= DATE '2024-01-24'
"""

UPSERT_ESTIMATES = """
SELECT * FROM estimate_log
QUALIFY row_number() OVER (
    PARTITION BY observation_date, carrier, origin, destination, flight, departure_date, departure_time
    ORDER BY loaded_at DESC, predicted_load_factor DESC) = 1
"""

MERGED_INVENTORY = f"""
SELECT * FROM ({TYPED_INVENTORY})
WHERE route IS NOT NULL AND flight_no IS NOT NULL AND ap IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY route, departure_date, flight_no, observation_date
    ORDER BY loaded_at DESC, booked DESC NULLS LAST, capacity DESC NULLS LAST, departure_time DESC NULLS LAST,
             origin DESC) = 1
"""

ARCHIVE_FARE_FEED = f"""
SELECT quote_id,
       CASE WHEN family = 'history' THEN 'kept'
            WHEN bool_or(family = 'history') OVER (PARTITION BY quote_id) THEN 'updated'
            ELSE 'inserted' END AS action,
       loaded_at, price_exc, price_outbound, price_inbound
FROM ({ALL_QUOTES})
QUALIFY row_number() OVER (
    PARTITION BY quote_id
    ORDER BY loaded_at DESC, price_exc DESC NULLS LAST, price_outbound DESC NULLS LAST,
             price_inbound DESC NULLS LAST, family = 'history' DESC) = 1
"""

ROLL_TRAINING_FEATURES = f"""
WITH early_inventory AS (
    SELECT * FROM inventory WHERE epoch_us(loaded_at) < epoch_us(TIMESTAMP '2024-01-24 12:00:00')
), early_fares AS (
    SELECT * FROM fare_history WHERE epoch_us(loaded_at) < epoch_us(TIMESTAMP '2024-01-24 12:00:00')
), first_table AS (
    WITH inventory AS (FROM early_inventory), fare_history AS (FROM early_fares)
    SELECT DISTINCT {OWN_FLIGHT} FROM ({TRAINING_FEATURES}) WHERE departure_date < DATE '2024-01-24'
)
SELECT {OWN_FLIGHT}, pos,
       NOT EXISTS (FROM first_table WHERE {same("first_table", "rolled", OWN_FLIGHT)}) AS is_new,
       * EXCLUDE ({OWN_FLIGHT}, pos)
FROM ({TRAINING_FEATURES}) rolled
"""
