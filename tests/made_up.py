"""Builders for small test input tables. All airlines, airports, fares and corrupted values are synthetic."""

import math
import random
from datetime import date, datetime, time, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from seatgauge.sources.schemas import INPUT_SCHEMAS

RUN_DATE = date(2024, 1, 31)

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def utc_timestamp(day, hour=12, minute=0, microsecond=0):
    return datetime.combine(day, time(hour, minute, 0, microsecond), timezone.utc)


def to_arrow_table(table_name, rows):
    schema = pa.schema(
        {
            column: ARROW_TYPES[dtype]
            for column, dtype in INPUT_SCHEMAS[table_name].items()
        }
    )
    return pa.Table.from_pylist(rows, schema)


def to_spark_df(spark, table_name, rows):
    return spark.createDataFrame(to_arrow_table(table_name, rows))


def write_tables(data_dir, tables):
    """Write each input table to a single Parquet file. Tables missing from ``tables`` are written empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def read_tables(data_dir):
    return {
        name: pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()
        for name in INPUT_SCHEMAS
    }


def make_snapshot(**overrides):
    row = {
        "orgn": "AAA",
        "dstn": "BBB",
        "scheffdate": "2023-06-01",
        "dept_date": "2023-06-10",
        "dept_time": "08:00",
    }
    return (
        row
        | {
            "flt": 1,
            "cap": 100,
            "tot_bkd": 50,
            "loaded_at": utc_timestamp(date(2023, 6, 1)),
        }
        | overrides
    )


def make_quote(**overrides):
    return {
        "quote_id": 1,
        "country": "CL",
        "source": "Home",
        "observation_date": date(2024, 1, 20),
        "origin": "AAA",
        "destination": "BBB",
        "is_one_way": 1,
        "outbound_flight_no": "HM1",
        "outbound_departure_date": date(2024, 2, 3),
        "outbound_departure_time": "08:00",
        "price_exc": 100.0,
        "loaded_at": utc_timestamp(date(2024, 1, 20)),
    } | overrides


def make_round_trip_quote(**overrides):
    inbound_leg = {
        "inbound_flight_no": "HM2",
        "inbound_departure_date": date(2024, 2, 5),
        "inbound_departure_time": "18:00",
    }
    return (
        make_quote(
            is_one_way=0,
            price_exc=180.0,
            price_outbound=100.0,
            price_inbound=80.0,
            **inbound_leg,
        )
        | overrides
    )


def estimate(**overrides):
    return {
        "observation_date": date(2024, 1, 20),
        "carrier": "RV",
        "origin": "AAA",
        "destination": "BBB",
        "flight": 1,
        "departure_date": date(2024, 1, 25),
        "departure_time": "08:00",
        "predicted_load_factor": 0.5,
        "loaded_at": utc_timestamp(date(2024, 1, 20)),
    } | overrides


class FlightDataBuilder:
    """Build input tables one flight at a time. Fares rise with bookings to give the model a signal to learn."""

    def __init__(self):
        self.tables = {name: [] for name in INPUT_SCHEMAS}
        self.tables["own_sources"].append({"source": "Home"})
        self.random = random.Random(0)
        self.next_quote_id = 1000
        self.add_country("CL", "AAA", "BBB")

    def add_country(self, country, *airports):
        self.tables["airports"] += [
            {"airport_code": code, "country_code": country} for code in airports
        ]
        self.tables["competitors"].append({"country": country, "competitor": "Rival"})

    def add_quote(self, table_name, row):
        self.next_quote_id += 1
        self.tables[table_name].append(row | {"quote_id": self.next_quote_id})

    def own_flight(
        self,
        number,
        departure_date=date(2023, 6, 10),
        days=range(36),
        seats=None,
        prices=None,
        **flight,
    ):
        """Add a flight's snapshots and fares, overridden per ``ap`` by ``seats`` and ``prices``; None omits a fare."""
        country = flight.pop("country", "CL")
        designator = flight.pop("designator", f"HM{number}")
        final_bookings = self.random.randint(55, 100)
        for ap in days:
            observation_date = departure_date - timedelta(days=ap)
            bookings = final_bookings - ap - self.random.randint(0, 3)
            row = make_snapshot(
                scheffdate=str(observation_date),
                dept_date=str(departure_date),
                flt=number,
                tot_bkd=bookings,
            )
            row |= {"loaded_at": utc_timestamp(observation_date)} | flight
            self.tables["inventory"].append(row | (seats or {}).get(ap, {}))
            price = (prices or {}).get(ap, 20.0 + bookings)
            if price is not None:
                fare = make_quote(
                    country=country,
                    origin=row["orgn"],
                    destination=row["dstn"],
                    price_exc=price,
                )
                fare |= {
                    "observation_date": observation_date,
                    "outbound_departure_date": departure_date,
                    "loaded_at": utc_timestamp(observation_date),
                }
                self.add_quote(
                    "fare_history", fare | {"outbound_flight_no": designator}
                )

    def rival_flight(self, designator, days=range(-1, 28), prices=None, **flight):
        """Add a competitor quote for each of ``days`` before the run date; ``prices`` overrides fares per day."""
        for days_ago in days:
            observation_date = RUN_DATE - timedelta(days=days_ago)
            price = (prices or {}).get(days_ago, 90.0 + 5 * self.random.randint(0, 2))
            row = make_quote(
                source="Rival",
                outbound_flight_no=designator,
                observation_date=observation_date,
                price_exc=price,
            )
            self.add_quote(
                "fare_feed",
                row | {"loaded_at": utc_timestamp(observation_date)} | flight,
            )


def _add_edge_case_own_flights(world):
    world.own_flight(1)
    world.own_flight(2, prices=dict.fromkeys([5, 6, 7]))
    world.own_flight(3, prices=dict.fromkeys([5, 6, 7, 8]))
    world.own_flight(4, prices={1: None})
    world.own_flight(5, prices=dict.fromkeys([0, 33, 34, 35]))
    world.own_flight(6, prices=dict.fromkeys(range(36)))
    world.own_flight(
        7, prices={3: 0.0, 9: -5.0, 12: math.nan, 20: math.inf, 25: -math.inf}
    )
    world.own_flight(8, days=range(1, 37))
    world.own_flight(9, days=range(-1, 35))
    world.own_flight(10, days=[*range(35), 4], prices={4: None})
    world.own_flight(11, days=range(-30, 36))
    world.own_flight(
        12,
        seats={2: {"cap": 0}, 3: {"cap": None}, 4: {"cap": -1}, 20: {"tot_bkd": None}},
    )
    world.own_flight(13, seats={2: {"tot_bkd": None}})
    world.own_flight(14, dept_time=None)
    world.own_flight(
        15,
        dept_time="0:05",
        seats={7: {"dept_time": "00:05", "dept_date": "2023-6-10"}},
    )
    world.own_flight(
        16, seats={ap: {"dept_time": "09:30", "cap": 120} for ap in range(10)}
    )
    world.own_flight(17, designator="HM017")
    world.own_flight(18, days=range(35))
    code_share = {
        "observation_date": date(2023, 6, 5),
        "outbound_departure_date": date(2023, 6, 10),
    }
    world.add_quote("fare_history", make_quote(outbound_flight_no="4Ñ18", **code_share))
    world.add_quote(
        "fare_history",
        make_round_trip_quote(
            outbound_flight_no="HM2", price_outbound=None, **code_share
        ),
    )
    for number in (0, -5, None):
        world.own_flight(number)
    for number in (20, 21, 22):
        world.own_flight(number, tot_bkd=100)
    for number, day in enumerate(
        [date(2023, 1, 24), date(2023, 1, 30), date(2023, 1, 31), date(2024, 1, 30)], 30
    ):
        world.own_flight(number, day)
    late_load = {"loaded_at": utc_timestamp(date(2024, 1, 28))}
    world.own_flight(40, seats={9: late_load})
    world.own_flight(41, days=range(-1, 36), seats={-1: late_load})
    world.own_flight(42, date(2024, 2, 3), days=range(3, 36))
    world.own_flight(43, date(2024, 2, 3), days=range(3, 36), orgn="BBB", dstn="AAA")

    world.add_country("", "EEE", "FFF")
    world.own_flight(50, country="", orgn="EEE", dstn="FFF")
    world.add_country("ZERO", "GGG", "HHH")
    world.own_flight(51, country="ZERO", orgn="GGG", dstn="HHH", cap=0)
    world.add_country("a/b=ç", "EEE", "FFF")
    for number in (52, 53):
        world.own_flight(number, country="a/b=ç", orgn="EEE", dstn="FFF")


def _add_edge_case_snapshots(world):
    dates = [
        "",
        " 2023-06-01",
        "2023-06-01\n",
        "2023-02-30",
        "0000-01-01",
        "0001-1-1",
        "2023-06",
        "2023-06-01T00",
    ]
    times = ["", "24:00", "7:5", "07:05:00", "07:05\n", "０7:05", "007:05", "23:59"]
    rows = [
        make_snapshot(flt=60, **{field: value})
        for field in ("scheffdate", "dept_date")
        for value in dates
    ]
    rows += [make_snapshot(flt=61, dept_time=value) for value in times]
    rows += [
        make_snapshot(flt=62, **{field: None})
        for field in ("orgn", "dstn", "scheffdate", "dept_date")
    ]
    rows += [
        make_snapshot(flt=63, scheffdate="?", dept_date="?", dept_time="?"),
        make_snapshot(flt=63, orgn="aaa"),
    ]
    rows += [
        make_snapshot(flt=64),
        make_snapshot(flt=64, orgn="AAAB", dstn="BB"),
        make_snapshot(flt=64, tot_bkd=None),
    ]
    world.tables["inventory"] += rows


def _add_edge_case_competitor_flights(world):
    world.tables["competitors"] += [
        {"country": "CL", "competitor": name} for name in ("Rival", "Añil/Air", "R_v%")
    ]
    world.rival_flight("RV1")
    world.rival_flight(
        "RV2", prices={0: 0.0, 3: 0.0, 4: -1.0, 9: 400.0, 10: 320.0, 11: 240.0}
    )
    world.rival_flight("RV3", prices={5: math.nan})
    world.rival_flight("RV0004", outbound_departure_time="7:05")
    world.rival_flight("RV0004", outbound_departure_time="07:05")
    world.rival_flight("RV5A", outbound_departure_time=None)
    world.rival_flight(None, outbound_departure_time="08:55")
    world.rival_flight("RV" + "9" * 19, origin=None)
    world.rival_flight("RV6", source="Agency: Rival / Añil/Air", destination="ZZZ")
    world.rival_flight("RV7", source="RIVAL")
    world.rival_flight("RV8", outbound_departure_time="24:00")
    world.rival_flight("RV9", days=range(5, 21))
    world.rival_flight("RV9", days=range(5), outbound_departure_time="10:00")
    world.rival_flight("RV10", days=range(2, 21), outbound_departure_date=RUN_DATE)
    world.rival_flight("RV11", outbound_departure_date=date(2024, 2, 16))
    world.rival_flight(
        "RV12",
        **{
            key: make_round_trip_quote()[key] for key in ("is_one_way", "price_inbound")
        },
    )
    world.rival_flight("RV13", days=range(1, 28))
    world.rival_flight("RV13", days=[0], loaded_at=utc_timestamp(date(2024, 2, 1), 4))
    world.rival_flight("HM70", source="Home", outbound_departure_time="8:00")
    for country in ("", "ZERO", "a/b=ç"):
        world.rival_flight("RV14", country=country, origin="EEE", destination="FFF")


def _add_edge_case_quotes(world):
    overrides = [
        {field: None}
        for field in make_quote()
        if field not in ("quote_id", "country", "loaded_at")
    ]
    overrides += [
        {"is_one_way": 2},
        {"outbound_travel_stop_over": ""},
        {"inbound_travel_stop_over": "CCC"},
    ]
    overrides += [
        {"price_inbound": None},
        {"price_outbound": math.inf},
        {"origin": "AAA\n"},
        {"source": "Home "},
    ]
    for table_name, source in (("fare_history", "Home"), ("fare_feed", "Rival")):
        for override in overrides:
            world.add_quote(
                table_name,
                make_round_trip_quote(source=source, outbound_flight_no="XX80")
                | override,
            )

    day = date(2024, 1, 20)
    for minute, microsecond in ((0, 0), (30, 0), (60, 1)):
        world.add_quote(
            "fare_feed",
            make_quote(
                source="Gaps",
                loaded_at=utc_timestamp(day, *divmod(minute, 60), microsecond),
            ),
        )

    corrected_at = utc_timestamp(date(2024, 1, 22))
    world.tables["fare_history"] += [
        make_quote(quote_id=quote_id) for quote_id in (1, 1, 2, 3, 4)
    ]
    for quote_id, correction in enumerate(
        [{"price_exc": 80.0}, {"price_exc": 120.0}, {"source": "Rival"}], 5
    ):
        original = make_quote(quote_id=quote_id, outbound_flight_no=f"HM9{quote_id}")
        world.tables["fare_history"] += [
            original,
            original | correction | {"loaded_at": corrected_at},
        ]
    world.tables["fare_feed"] += [
        make_quote(
            quote_id=1,
            country="PE",
            observation_date=date(2023, 12, 1),
            loaded_at=corrected_at,
        ),
        make_quote(quote_id=2, price_exc=math.nan),
        make_quote(quote_id=2, price_exc=math.nan, loaded_at=utc_timestamp(day, 11)),
        make_quote(quote_id=3, price_exc=None),
        make_quote(quote_id=4),
    ]
    world.tables["estimate_log"] += [
        estimate(),
        estimate(),
        estimate(predicted_load_factor=0.4, loaded_at=corrected_at),
        estimate(predicted_load_factor=0.3, loaded_at=corrected_at),
        estimate(
            flight=None, departure_time=None, loaded_at=utc_timestamp(date(2024, 1, 10))
        ),
        estimate(flight=None, departure_time=None, predicted_load_factor=0.1),
        estimate(origin=None, observation_date=date(2024, 1, 27)),
    ]


def make_edge_case_tables():
    """Build input tables in which nearly every row is an edge case."""
    builder = FlightDataBuilder()
    for add_edge_cases in (
        _add_edge_case_own_flights,
        _add_edge_case_snapshots,
        _add_edge_case_competitor_flights,
        _add_edge_case_quotes,
    ):
        add_edge_cases(builder)
    return builder.tables
