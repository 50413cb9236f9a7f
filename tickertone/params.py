"""Run parameters and the documented defaults."""

from __future__ import annotations

import dataclasses
import datetime as dt

from tickertone.functions.timeparse import as_utc, run_id_for, window_bounds

DEFAULT_NEWS_LIMIT = 20  # articles per ticker
DEFAULT_LOOKBACK_DAYS = 7  # days of news before the run date
DEFAULT_LIST = "default"  # watchlist used when a run names none


def resolve_default(value: int | None, default: int, name: str) -> int:
    """None or 0 means the default; a negative value is an error."""
    if value is None or value == 0:
        return default
    if value < 0:
        raise ValueError(f"{name} must not be negative, got {value}")
    return int(value)


@dataclasses.dataclass(frozen=True)
class RunParams:
    """Parameters of one analysis run."""

    as_of: dt.datetime
    lookback_days: int | None = DEFAULT_LOOKBACK_DAYS
    news_limit: int | None = DEFAULT_NEWS_LIMIT
    list_name: str = DEFAULT_LIST

    def __post_init__(self) -> None:
        object.__setattr__(self, "as_of", as_utc(self.as_of))
        object.__setattr__(
            self, "lookback_days", resolve_default(self.lookback_days, DEFAULT_LOOKBACK_DAYS, "lookback_days")
        )
        object.__setattr__(
            self, "news_limit", resolve_default(self.news_limit, DEFAULT_NEWS_LIMIT, "news_limit")
        )

    @property
    def window(self) -> tuple[dt.datetime, dt.datetime]:
        return window_bounds(self.as_of, self.lookback_days)

    @property
    def run_id(self) -> str:
        return run_id_for(self.as_of)
