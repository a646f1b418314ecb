"""Forecast configuration: target, covariates and horizon."""

from dataclasses import asdict, dataclass, fields
from typing import Self

TARGET = "emissionfactor"
WEEKEND = "weekend"
KNOWN_COVARIATES = ("volume_green", WEEKEND, "air_temperature")
FREQUENCY = "1h"

PRODUCTION_VOLUMES = ("volume_sun", "volume_land_wind", "volume_sea_wind")
MEASURES = ("total_volume", TARGET, *PRODUCTION_VOLUMES, "air_temperature")

# Column names that are known to be safe to use in expressions.
_RESERVED_COLUMNS = {*MEASURES, *KNOWN_COVARIATES, "volume_wind"}

HORIZON_DAYS = 7
LOOKBACK_DAYS = 28
WEATHER_DAYS_AHEAD = 10

# Durations in hours.
SEASONAL_PERIOD = 24
HORIZON = HORIZON_DAYS * SEASONAL_PERIOD
RUNUP = LOOKBACK_DAYS * SEASONAL_PERIOD
MIN_HISTORY = 2 * SEASONAL_PERIOD

# Maps each quantile column of a probabilistic forecast to its quantile level.
DECILES = {f"q{percent}": percent / 100 for percent in range(10, 100, 10)}


@dataclass(frozen=True)
class ForecastSpec:
    """Specification of a forecasting task: the target column, the horizon in hours and the covariate columns.

    Known covariates are also available over the horizon; ``weekend`` is derived from the calendar. Past
    covariates are measured like the target, so a forecast only uses them lagged by one horizon. Column
    names are unrestricted.
    """

    target: str = TARGET
    horizon: int = HORIZON
    known_covariates: tuple[str, ...] = KNOWN_COVARIATES
    past_covariates: tuple[str, ...] = ()

    def __post_init__(self):
        columns = [self.target, *self.known_covariates, *self.past_covariates]
        if (
            self.horizon < 1
            or len(set(columns)) < len(columns)
            or WEEKEND in (self.target, *self.past_covariates)
        ):
            raise ValueError(
                f"A task needs a positive horizon and one fitting role for each column: {self}"
            )

    @property
    def announced_covariates(self) -> tuple[str, ...]:
        """The known covariates whose future values must be supplied for the horizon."""
        return tuple(name for name in self.known_covariates if name != WEEKEND)

    @property
    def delivered_covariates(self) -> tuple[str, ...]:
        """All covariates that are read from the input data."""
        return (*self.announced_covariates, *self.past_covariates)

    @property
    def internal(self) -> "ForecastSpec":
        """The same spec with a panel's internal column names, which avoid collisions with user-defined names."""
        aliases = {
            name: f"covariate_{index}"
            for index, name in enumerate(self.delivered_covariates)
        }
        known, past = (
            tuple(
                name if name in _RESERVED_COLUMNS else aliases[name]
                for name in covariates
            )
            for covariates in (self.known_covariates, self.past_covariates)
        )
        return ForecastSpec("target", self.horizon, known, past)

    def to_settings(self) -> dict:
        """Serialize the spec to the settings dict that is saved with a model."""
        return {
            **asdict(self),
            "frequency": FREQUENCY,
            "quantile_levels": list(DECILES.values()),
        }

    @classmethod
    def from_settings(cls, settings: dict) -> Self:
        values = {
            field.name: settings.get(field.name, field.default) for field in fields(cls)
        }
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in values.items()
            }
        )


WEEK_AHEAD = ForecastSpec()
WITHOUT_COVARIATES = ForecastSpec(known_covariates=())
