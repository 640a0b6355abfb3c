"""DuckDB queries for the steps in ``histories``."""

from seatgauge.plans.competitor_flights_sql import (
    EXTRACT_COMPETITOR_SERIES,
    UPCOMING_COMPETITOR_FARES,
)
from seatgauge.plans.fragments_sql import (
    COMPETITOR_FLIGHT,
    DELTA_COLUMNS,
    FLIGHT_ATTRIBUTES,
    OWN_FLIGHT,
    PRICES,
)
from seatgauge.plans.own_flights_sql import (
    COMPLETE_OBSERVATIONS,
    EXTRACT_TRAINING_SERIES,
    LAGGED_PRICES,
    NUMBERED_OBSERVATIONS,
    REPAIRED_PRICES,
    REPLACED_DEPARTURE_PRICES,
    TRAINING_FEATURES,
)

TRAINING_SERIES = f"SELECT {OWN_FLIGHT}, data FROM ({EXTRACT_TRAINING_SERIES})"

SEQUENCE_OBSERVATIONS = NUMBERED_OBSERVATIONS

COMPLETE_TRAINING_SERIES = COMPLETE_OBSERVATIONS

REPLACE_DEPARTURE_PRICE = f"SELECT {OWN_FLIGHT}, pos, ap, replaced AS price, lf FROM ({REPLACED_DEPARTURE_PRICES})"

INTERPOLATE_PRICES = f"SELECT {OWN_FLIGHT}, pos, ap, price, lf FROM ({REPAIRED_PRICES})"

FULLY_PRICED_SERIES = f"""
SELECT * FROM ({INTERPOLATE_PRICES}) QUALIFY bool_and(price IS NOT NULL) OVER (PARTITION BY {OWN_FLIGHT})
"""

PRICE_LAGS = f"SELECT {OWN_FLIGHT}, pos, ap, price, lf, {', '.join(PRICES[1:])} FROM ({LAGGED_PRICES})"

COMPLETE_FEATURE_ROWS = f"SELECT * FROM ({PRICE_LAGS}) WHERE lf IS NOT NULL"

PRICE_DELTAS = f"SELECT *, {DELTA_COLUMNS} FROM ({COMPLETE_FEATURE_ROWS})"

NONZERO_LABELS = f"SELECT * FROM ({TRAINING_FEATURES}) WHERE lf <> 0"

COMPETITOR_SERIES = (
    f"SELECT {COMPETITOR_FLIGHT}, data FROM ({EXTRACT_COMPETITOR_SERIES})"
)

UNNEST_SERIES = f"""
SELECT {COMPETITOR_FLIGHT}, row_number() OVER (PARTITION BY {COMPETITOR_FLIGHT} ORDER BY ap) AS pos, ap, price
FROM ({UPCOMING_COMPETITOR_FARES})
"""

COMPLETE_SCORING_SERIES = f"""
SELECT * FROM ({UNNEST_SERIES}) QUALIFY count(*) OVER (PARTITION BY {COMPETITOR_FLIGHT}) = 21
"""

_FLIGHTS = f"SELECT DISTINCT {COMPETITOR_FLIGHT} FROM ({UPCOMING_COMPETITOR_FARES})"

ATTACH_FLIGHT_ATTRIBUTES = f"SELECT *, {FLIGHT_ATTRIBUTES} FROM ({_FLIGHTS})"

FLIGHT_ID = f"SELECT {COMPETITOR_FLIGHT}, flight_id FROM ({EXTRACT_COMPETITOR_SERIES})"

ORDER_FLIGHTS = f"""
SELECT * FROM ({_FLIGHTS})
ORDER BY route NULLS FIRST, departure_date, departure_time NULLS FIRST, flight_no NULLS FIRST, country, competitor
"""
