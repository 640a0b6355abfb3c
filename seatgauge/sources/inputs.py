"""The input tables of a run, read with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatgauge.operators.keyed import union_all
from seatgauge.runtime import broadcast_if_small, create_local_df
from seatgauge.sources.files import Location, parse_catalog_table_name
from seatgauge.sources.schemas import INPUT_SCHEMAS, to_ddl, validate_required_columns

# Maximum on-disk size for broadcasting a lookup table. Larger tables use a shuffle join.
MAX_BROADCAST_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class Inputs:
    """Input table locations and read filters for a run.

    Each table is read from the Parquet file or directory ``<folder>/<table>.parquet``, unless ``overrides`` supplies a
    DataFrame for it, such as a catalog table. Fares stored per country, without a country column, are configured in
    ``country_tables``, which maps table and country to a path or a 'table:<name>' catalog reference.

    The ``countries``, ``loaded_before`` and ``departures`` filters are pushed down to the scans, and per-country tables
    for excluded countries are never opened. Jobs write unparseable rows under ``quarantine``, which defaults to the
    shared directory. Streams read at most ``files_per_batch`` files per micro-batch.
    """

    spark: SparkSession
    folder: str
    overrides: Mapping[str, DataFrame] = field(default_factory=dict)
    countries: tuple[str, ...] | None = None
    loaded_before: datetime | None = None
    quarantine: str | None = None
    files_per_batch: int = 1000
    country_tables: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    departures: tuple[date, ...] | None = None

    def for_countries(self, *countries: str) -> Inputs:
        """Return a copy with airports, competitors and quotes filtered to the given countries."""
        return replace(self, countries=countries)

    def with_tables(self, **tables: DataFrame) -> Inputs:
        """Return a copy with the given tables overridden."""
        country_tables = {
            name: sources
            for name, sources in self.country_tables.items()
            if name not in tables
        }
        return replace(
            self, overrides={**self.overrides, **tables}, country_tables=country_tables
        )

    def known_before(self, cutoff: datetime | None) -> Inputs:
        """Return a copy filtered to rows loaded before ``cutoff``. Pass None to clear the filter."""
        return replace(self, loaded_before=cutoff)

    def departing_on(self, dates: Iterable[date]) -> Inputs:
        """Return a copy with snapshots and quotes filtered to the given departure dates."""
        return replace(self, departures=tuple(sorted(set(dates))))

    @cached_property
    def airports(self) -> DataFrame:
        """Airport codes and their countries."""
        return self._lookup("airports")

    @cached_property
    def competitors(self) -> DataFrame:
        """Competitor names to match against each country's quote sources."""
        return self._lookup("competitors")

    @cached_property
    def own_sources(self) -> DataFrame:
        """The home airline's own sites."""
        return self._lookup("own_sources")

    @cached_property
    def inventory(self) -> DataFrame:
        """Raw seat inventory snapshots, one per home airline flight and observation date."""
        return self.read("inventory")

    @cached_property
    def fare_history(self) -> DataFrame:
        """Historical itinerary quotes, used for training."""
        return self.read("fare_history")

    @cached_property
    def fare_feed(self) -> DataFrame:
        """Recent itinerary quotes, used for scoring."""
        return self.read("fare_feed")

    @cached_property
    def all_quotes(self) -> DataFrame:
        """Union of both fare tables, with a ``family`` column set to 'history' or 'feed'."""
        history_df = self.fare_history.select(F.lit("history").alias("family"), "*")
        return history_df.unionByName(
            self.fare_feed.select(F.lit("feed").alias("family"), "*")
        )

    @cached_property
    def estimate_log(self) -> DataFrame:
        """Estimates published by previous runs."""
        return self.read("estimate_log")

    def read(self, table: str) -> DataFrame:
        """Read a table's declared columns, raising if any are missing."""
        if table in self.country_tables:
            sources = self.country_tables[table]
            countries = [
                country
                for country in sources
                if self.countries is None or country in self.countries
            ]
            dfs = [
                self._declared(table, sources[country], country=F.lit(country))
                for country in countries
            ]
            return self._visible(
                union_all(
                    [
                        create_local_df(self.spark, [], to_ddl(INPUT_SCHEMAS[table])),
                        *dfs,
                    ]
                )
            )
        return self._visible(
            self._declared(table, self.overrides.get(table, self._location(table).path))
        )

    def stream(self, table: str) -> DataFrame:
        """Read a table as a file stream. Its directory may initially be empty."""
        if table in self.overrides or table in self.country_tables:
            raise ValueError(f"{table} can be streamed only from the data folder")
        location = self._location(table)
        if location.size():
            validate_required_columns(
                table, self.spark.read.parquet(location.path).columns
            )
        schema = INPUT_SCHEMAS[table]
        reader = self.spark.readStream.schema(to_ddl(schema)).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        # Spark only streams from directories and glob patterns, so address a single file with a glob.
        path = (
            f"{self.folder}/{{{table}.parquet}}"
            if location.is_file()
            else location.path
        )
        return self._visible(reader.parquet(path).select(*schema))

    def _location(self, table: str) -> Location:
        return Location(self.spark, str(self.folder)) / f"{table}.parquet"

    def _declared(
        self, table: str, source: DataFrame | str, **extra_cols: Column
    ) -> DataFrame:
        schema = INPUT_SCHEMAS[table]
        if isinstance(source, str) and not parse_catalog_table_name(source):
            source_cols = self.spark.read.parquet(source).columns
            df = self.spark.read.schema(to_ddl(schema)).parquet(source)
        else:
            df = (
                self.spark.table(parse_catalog_table_name(source))
                if isinstance(source, str)
                else source
            )
            source_cols = df.columns
        validate_required_columns(table, [*source_cols, *extra_cols])
        cast_exprs = [
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items()
        ]
        return df.withColumns(extra_cols).selectExpr(*cast_exprs)

    def _lookup(self, table: str) -> DataFrame:
        df = self.read(table)
        if table in self.overrides:
            return broadcast_if_small(df)
        return (
            F.broadcast(df)
            if self._location(table).size() <= MAX_BROADCAST_BYTES
            else df
        )

    def _visible(self, df: DataFrame) -> DataFrame:
        if self.countries is not None:
            for name in {"country", "country_code"}.intersection(df.columns):
                df = df.where(F.col(name).isin(list(self.countries)))
        if self.loaded_before is not None and "loaded_at" in df.columns:
            df = df.where(F.col("loaded_at") < self.loaded_before)
        if self.departures is not None and "dept_date" in df.columns:
            df = df.where(
                F.col("dept_date").isin(
                    [
                        text
                        for day in self.departures
                        for text in _get_date_string_variants(day)
                    ]
                )
            )
        if self.departures is not None and "outbound_departure_date" in df.columns:
            dates = list(self.departures)
            df = df.where(
                F.col("outbound_departure_date").isin(dates)
                | F.col("inbound_departure_date").isin(dates)
            )
        return df


def _get_date_string_variants(day: date) -> set[str]:
    """Return all zero-padded and unpadded string forms of a date.

    Filtering on these strings allows predicate pushdown, whereas filtering on the parsed date does not.
    """
    return {
        f"{day.year:04}-{day.month:0{month_width}}-{day.day:0{day_width}}"
        for month_width in (1, 2)
        for day_width in (1, 2)
    }
