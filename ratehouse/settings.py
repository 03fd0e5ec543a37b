"""Warehouse settings and their defaults."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

EURO = "EUR"
MAJOR_CURRENCIES = ("USD", "GBP", "JPY", "CHF")
FILE_PREFIX = "rates_"
FIRST_DATE = date(2026, 1, 1)
LOOKBACK_DAYS = 7
VOLATILITY_WINDOW = 20
DAYS_PER_YEAR = 252
EXTREME_MOVE = 0.10
WARN_AFTER_DAYS = 4
ERROR_AFTER_DAYS = 6


@dataclass(frozen=True)
class Settings:
    """Job configuration. Operators take the same values as plain arguments."""

    currencies: tuple[str, ...] = MAJOR_CURRENCIES
    first_date: date = FIRST_DATE
    lookback_days: int = LOOKBACK_DAYS
    volatility_window: int = VOLATILITY_WINDOW
    days_per_year: int = DAYS_PER_YEAR
    extreme_move: float = EXTREME_MOVE
    warn_after_days: int = WARN_AFTER_DAYS
    error_after_days: int = ERROR_AFTER_DAYS
    retry_delay_seconds: float = 120
    file_prefix: str = FILE_PREFIX
    # Defaults for the CLI path options, keyed by option name.
    paths: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "currencies", tuple(code.upper() for code in self.currencies)
        )
        if self.lookback_days < 0:
            raise ValueError("lookback_days must not be negative")
        if self.volatility_window < 2:
            raise ValueError("volatility_window must be at least 2")
        if self.warn_after_days > self.error_after_days:
            raise ValueError("warn_after_days must not exceed error_after_days")

    @classmethod
    def from_file(cls, path: str) -> Settings:
        """Read a TOML file whose keys are the field names; missing keys keep their defaults."""
        with open(path, "rb") as file:
            values = tomllib.load(file)
        if isinstance(values.get("first_date"), str):
            values["first_date"] = date.fromisoformat(values["first_date"])
        return cls(**values)


DEFAULTS = Settings()
