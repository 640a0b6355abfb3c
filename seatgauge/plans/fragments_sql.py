"""Shared DuckDB SQL fragments. All assume default settings and the run date 2024-01-31."""

OWN_FLIGHT = "country, route, departure_date, departure_time, flight_no"
COMPETITOR_FLIGHT = (
    "country, competitor, route, departure_date, departure_time, flight_no"
)

TIME_PATTERN = "'([01]?[0-9]|2[0-3]):[0-5][0-9]'"

PRICES = ["price", *(f"price_{lag}" for lag in range(1, 21))]
DELTAS = [f"price_delta_{lag}" for lag in range(19, -1, -1)]
NUMERIC_INPUTS = ["ap", *PRICES, *DELTAS]

LAG_COLUMNS = ", ".join(
    f"lead(price, {lag}) OVER history AS price_{lag}" for lag in range(1, 21)
)
DELTA_COLUMNS = ", ".join(
    f"{PRICES[lag]} / nullif({PRICES[lag + 1]}, 0) - 1 AS price_delta_{lag}"
    for lag in range(19, -1, -1)
)
NUMERIC_ARRAY = (
    "[" + ", ".join(f"coalesce({name}, 0)::DOUBLE" for name in NUMERIC_INPUTS) + "]"
)

DEPARTURE_HOUR_EXPR = "try_cast(split_part(departure_time, ':', 1) AS BIGINT)"
MINUTE_OF_DAY = f"({DEPARTURE_HOUR_EXPR} * 60 + try_cast(split_part(departure_time, ':', 2) AS BIGINT))"
HOUR_BUCKET = (
    f"CASE WHEN {DEPARTURE_HOUR_EXPR} < 2 THEN 1 ELSE {DEPARTURE_HOUR_EXPR} END"
)
FLIGHT_ATTRIBUTES = f"""
    isodow(departure_date) AS day, strftime(departure_date, '%m') AS month, {HOUR_BUCKET} AS departure_hour
"""

BUSINESS_DATE_EXPR = "(make_timestamp(epoch_us(loaded_at)) - INTERVAL 4 HOUR)::DATE"

DESIGNATOR_PARTS = """
    left(flight_no, 2) AS carrier,
    CASE WHEN regexp_full_match(flight_no[3:], '[0-9]{1,18}') THEN flight_no[3:]::BIGINT END AS flight
"""
ROUTE_PARTS = "left(route, 3) AS origin, route[4:] AS destination"

ALL_QUOTES = """
SELECT 'history' AS family, * FROM fare_history
UNION ALL BY NAME
SELECT 'feed' AS family, * FROM fare_feed
"""


def same(left: str, right: str, columns: str) -> str:
    """Build a null-safe equality join condition on the comma-separated columns."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}"
        for name in columns.split(", ")
    )
