"""Flight identifiers: routes, designators and key columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPETITOR_KEY = ("country", "competitor")

# Flight keys use null-safe equality, because a flight with no departure time is still valid.
OWN_FLIGHT_KEY = ("country", "route", "departure_date", "departure_time", "flight_no")
COMPETITOR_FLIGHT_KEY = (
    "country",
    "competitor",
    "route",
    "departure_date",
    "departure_time",
    "flight_no",
)

CARRIER_LENGTH = 2
AIRPORT_LENGTH = 3


def route_key(origin: Column | str, destination: Column | str) -> Column:
    """Concatenate origin and destination without a separator. Return null if either is null."""
    return F.concat(origin, destination)


def split_route(route: Column | str) -> dict[str, Column]:
    """Split a route into ``origin`` and ``destination``."""
    return {
        "origin": F.substring(route, 1, AIRPORT_LENGTH),
        "destination": F.substr(route, F.lit(AIRPORT_LENGTH + 1)),
    }


def designator_suffix(designator: Column) -> Column:
    """Strip the carrier code from a flight designator."""
    return F.substr(designator, F.lit(CARRIER_LENGTH + 1))


def parse_canonical_int(text: Column) -> Column:
    """Parse a canonical decimal integer. Return null for anything else, including zero-padded strings."""
    number = text.try_cast("long")
    return F.when(number.cast("string") == text, number)


def flight_join_key(designator: Column) -> Column:
    """Return the flight number used to join fares to seat snapshots, or null if it is zero-padded."""
    return parse_canonical_int(designator_suffix(designator))


def split_flight_no(designator: Column) -> dict[str, Column]:
    """Split a designator into ``carrier`` and ``flight`` number. The number is null unless it is all digits."""
    number = designator_suffix(designator)
    return {
        "carrier": F.substring(designator, 1, CARRIER_LENGTH),
        "flight": F.when(number.rlike(r"\A[0-9]{1,18}\z"), number.try_cast("long")),
    }


def serialize_key(columns: Sequence[str]) -> Column:
    """Serialize key columns to JSON. Two results are equal if and only if all columns match, including nulls."""
    return F.to_json(F.array(*[F.col(name).cast("string") for name in columns]))


def flight_id(key_columns: Sequence[str]) -> Column:
    """Hash the key columns into a deterministic id that is stable across reruns and task retries."""
    return F.sha2(serialize_key(key_columns), 256)
