"""Input table schemas, declared as mappings from column name to Spark type."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

AIRPORTS_SCHEMA = {"airport_code": "string", "country_code": "string"}

COMPETITORS_SCHEMA = {"country": "string", "competitor": "string"}

OWN_SOURCES_SCHEMA = {"source": "string"}

INVENTORY_SCHEMA = {
    "orgn": "string",
    "dstn": "string",
    "scheffdate": "string",
    "dept_date": "string",
    "dept_time": "string",
    "flt": "bigint",
    "cap": "bigint",
    "tot_bkd": "bigint",
    "loaded_at": "timestamp",
}

FARE_QUOTES_SCHEMA = {
    "quote_id": "bigint",
    "country": "string",
    "source": "string",
    "observation_date": "date",
    "origin": "string",
    "destination": "string",
    "is_one_way": "bigint",
    "outbound_flight_no": "string",
    "outbound_departure_date": "date",
    "outbound_departure_time": "string",
    "outbound_travel_stop_over": "string",
    "inbound_flight_no": "string",
    "inbound_departure_date": "date",
    "inbound_departure_time": "string",
    "inbound_travel_stop_over": "string",
    "price_exc": "double",
    "price_outbound": "double",
    "price_inbound": "double",
    "loaded_at": "timestamp",
}

# Deduplication key: rows that match on all of these columns are the same version of a quote.
QUOTE_CONTENT_COLUMNS = tuple(
    name for name in FARE_QUOTES_SCHEMA if name != "loaded_at"
)

ESTIMATES_SCHEMA = {
    "observation_date": "date",
    "carrier": "string",
    "origin": "string",
    "destination": "string",
    "flight": "bigint",
    "departure_date": "date",
    "departure_time": "string",
    "predicted_load_factor": "double",
}

ESTIMATE_LOG_SCHEMA = {**ESTIMATES_SCHEMA, "loaded_at": "timestamp"}

# Output schema of every run. ``country`` identifies the run that wrote a row and is null for rows imported from a log.
STORED_ESTIMATES_SCHEMA = {"country": "string", **ESTIMATE_LOG_SCHEMA}

FARE_TABLES = ("fare_history", "fare_feed")

INPUT_SCHEMAS = {
    "airports": AIRPORTS_SCHEMA,
    "competitors": COMPETITORS_SCHEMA,
    "own_sources": OWN_SOURCES_SCHEMA,
    "inventory": INVENTORY_SCHEMA,
    "fare_history": FARE_QUOTES_SCHEMA,
    "fare_feed": FARE_QUOTES_SCHEMA,
    "estimate_log": ESTIMATE_LOG_SCHEMA,
}


class SchemaMismatch(ValueError):
    """Raised when data does not match its table's declared schema."""


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema mapping to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def validate_required_columns(table: str, actual_columns: Iterable[str]) -> None:
    """Raise if an input table lacks a declared column, which Spark would silently read as nulls."""
    present = {name.lower() for name in actual_columns}
    missing = [name for name in INPUT_SCHEMAS[table] if name not in present]
    if missing:
        raise SchemaMismatch(f"{table} lacks the columns {', '.join(missing)}")


def validate_schema_match(
    dataset_name: str, actual: Iterable[tuple[str, str]], expected: Mapping[str, str]
) -> None:
    """Raise unless the column names and types exactly match the expected schema, ignoring order."""
    if sorted(actual := list(actual)) != sorted(expected.items()):
        raise SchemaMismatch(
            f"{dataset_name} has the columns {to_ddl(dict(actual))}; expected {to_ddl(expected)}"
        )
