"""Run configuration: run date, training window and model hyperparameters."""

from __future__ import annotations

import calendar
import logging
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime, timedelta, timezone

log = logging.getLogger(__name__)

# The business date rolls over at midnight in this fixed UTC offset (no daylight saving time).
BUSINESS_UTC_OFFSET = timedelta(hours=-4)

OUTLIER_MEASURES = ("mean", "median", "largest")

# Maximum vectors per task in the nearest-neighbour search. Larger cells cost more to replicate to every task that
# needs them, while smaller cells force more queries to probe a second cell.
SEARCH_CELL_SIZE = 40_000


def business_today() -> date:
    """Return the current business date, independent of the system time zone."""
    return datetime.now(timezone(BUSINESS_UTC_OFFSET)).date()


def subtract_months(day: date, months: int) -> date:
    """Subtract ``months`` from a date, clamping to the last day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


@dataclass(frozen=True)
class TreeSettings:
    """Gradient-boosted tree hyperparameters for one country."""

    max_depth: int
    column_share: float
    row_share: float
    learning_rate: float
    rounds: int

    def as_tuned(self) -> dict[str, float]:
        """Return the hyperparameters to save after a tuning run.

        ``rounds`` is saved as the informational ``tuned_with_rounds``, so a short trial cannot reduce the number of
        trees in later models.
        """
        params = asdict(self)
        params["tuned_with_rounds"] = params.pop("rounds")
        return params


# Tuned hyperparameters for each country that is modelled by default.
COUNTRY_TREE_SETTINGS: Mapping[str, TreeSettings] = {
    "CL": TreeSettings(
        max_depth=3, column_share=0.8, row_share=0.5, learning_rate=0.05, rounds=1500
    ),
    "EC": TreeSettings(
        max_depth=3, column_share=0.6, row_share=0.6, learning_rate=0.05, rounds=1050
    ),
    "PE": TreeSettings(
        max_depth=3, column_share=0.5, row_share=0.5, learning_rate=0.01, rounds=1100
    ),
    "AR": TreeSettings(
        max_depth=3, column_share=0.6, row_share=0.6, learning_rate=0.01, rounds=1300
    ),
    "CO": TreeSettings(
        max_depth=3, column_share=0.8, row_share=0.5, learning_rate=0.05, rounds=1400
    ),
    "BR": TreeSettings(
        max_depth=3, column_share=0.5, row_share=0.4, learning_rate=0.2, rounds=200
    ),
}


@dataclass(frozen=True)
class OutlierSettings:
    """Settings for k-nearest-neighbour outlier detection on booking curves.

    Each curve is scored by aggregating the distances to its ``neighbours`` nearest other curves with ``measure``.
    The top ``share`` of scores are flagged as outliers. ``cell_size`` caps the number of curves searched per task;
    it does not affect exact scores or flags, and only changes approximate scores within their error bound.
    """

    neighbours: int = 1000
    share: float = 0.001
    measure: str = "mean"
    cell_size: int = SEARCH_CELL_SIZE

    def __post_init__(self) -> None:
        if self.neighbours < 1:
            raise ValueError("neighbours must be at least 1")
        if not 0 <= self.share <= 1:
            raise ValueError("share must lie between 0 and 1")
        if self.measure not in OUTLIER_MEASURES:
            raise ValueError(f"measure must be one of {', '.join(OUTLIER_MEASURES)}")


@dataclass(frozen=True)
class RunSettings:
    """Settings that, together with the input tables, determine a run's results.

    ``horizon`` is the number of days before departure at which estimates begin, ``lags`` is the number of lagged
    prices per estimate, and ``fill_limit`` is the maximum number of consecutive missing prices imputed for training.
    ``training_from`` overrides the start of the training window. One model is trained per country in ``trees``.
    """

    run_date: date = field(default_factory=business_today)
    horizon: int = 15
    lags: int = 20
    training_years: int = 1
    training_months: int = 0
    training_from: date | None = None
    fill_limit: int = 3
    outliers: OutlierSettings = OutlierSettings()
    trees: Mapping[str, TreeSettings] = field(
        default_factory=lambda: dict(COUNTRY_TREE_SETTINGS)
    )

    def __post_init__(self) -> None:
        if self.horizon < 0 or self.lags < 1:
            raise ValueError("horizon must not be negative and lags must be at least 1")
        if 12 * self.training_years + self.training_months < 1:
            raise ValueError("the training span must be at least one month")

    @property
    def history_days(self) -> int:
        """Number of days before departure at which a training flight's history starts."""
        return self.horizon + self.lags

    @property
    def training_span(self) -> tuple[date, date]:
        """First and last departure dates of the training window, inclusive."""
        months = 12 * self.training_years + self.training_months
        return self.training_from or subtract_months(
            self.run_date, months
        ), self.run_date - timedelta(days=1)

    def recipe(self, country: str) -> dict[str, object]:
        """Return all settings a country's model depends on, as serializable values to save with the model."""
        outlier_params = {
            name: value
            for name, value in asdict(self.outliers).items()
            if name != "cell_size"
        }
        return {
            "training_span": [day.isoformat() for day in self.training_span],
            "horizon": self.horizon,
            "lags": self.lags,
            "fill_limit": self.fill_limit,
            "outliers": outlier_params,
            **asdict(self.trees[country]),
        }

    def on(self, run_date: date) -> RunSettings:
        """Return a copy with the given run date."""
        return replace(self, run_date=run_date)

    def for_countries(self, countries: Iterable[str]) -> RunSettings:
        """Return a copy that models only the given countries."""
        countries = list(countries)
        unknown_countries = [
            country for country in countries if country not in self.trees
        ]
        if unknown_countries:
            raise ValueError(f"no tree settings for {', '.join(unknown_countries)}")
        return replace(
            self, trees={country: self.trees[country] for country in countries}
        )

    def with_country_trees(
        self, country_overrides: Mapping[str, Mapping[str, float]]
    ) -> RunSettings:
        """Return a copy with per-country hyperparameter overrides. A new country must specify every hyperparameter."""
        trees = dict(self.trees)
        for country, params in country_overrides.items():
            overrides = {
                name: value
                for name, value in params.items()
                if name != "tuned_with_rounds"
            }
            trees[country] = (
                replace(trees[country], **overrides)
                if country in trees
                else TreeSettings(**overrides)
            )
            rounds = trees[country].rounds
            if (tuned_rounds := params.get("tuned_with_rounds", rounds)) != rounds:
                log.warning(
                    "%s: settings that were tuned with %d trees may not suit %d",
                    country,
                    tuned_rounds,
                    rounds,
                )
        return replace(self, trees=trees)

    def with_trees(self, **overrides: float) -> RunSettings:
        """Return a copy with the hyperparameter overrides applied to every country."""
        return replace(
            self,
            trees={
                country: replace(trees, **overrides)
                for country, trees in self.trees.items()
            },
        )
