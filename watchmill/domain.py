"""Domain definitions for the TV service: content types, genres and reporting periods."""

from __future__ import annotations

import calendar
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta

from watchmill.errors import ConfigurationError

# Maps app codes to content types. Ties for the most-watched type go to the one listed first.
APP_TYPES = {
    "CHANNEL": "Truyen Hinh",
    "FIMS": "Phim Truyen",
    "VOD": "Phim Truyen",
    "KPLUS": "The Thao",
    "SPORT": "The Thao",
    "CHILD": "Thieu Nhi",
    "RELAX": "Giai Tri",
}

# Valid genre labels for search keywords.
GENRES = (
    "Action",
    "Animation",
    "C Drama",
    "Comedy",
    "Drama",
    "Horror",
    "K Drama",
    "Music",
    "News",
    "Reality Show",
    "Romance",
    "Sports",
    "TV Channel",
)

# Placeholder shown in reports for keywords without a genre.
UNLABELLED = "Unlabelled"

# Substrings that imply a genre when found in a lowercased keyword. The first match wins.
GENRE_HINTS = {
    "TV Channel": ("vtv", "htv", "channel"),
    "Reality Show": ("running", "master key", "reality"),
    "Romance": ("sex", "romantic", "love"),
    "Drama": ("potter", "hogwarts"),
}

# Separates the keyword from its category in each line of a model response.
LABEL_DELIMITER = "###"


def type_column_name(measure: str, content_type: str) -> str:
    """Return the column name for a measure and content type, such as ``Total_The_Thao``."""
    return f"{measure}_{content_type.replace(' ', '_')}"


@dataclass(frozen=True)
class ViewingRules:
    """Business rules for validating viewing records and classifying contracts as highly active."""

    app_types: Mapping[str, str] = field(default_factory=APP_TYPES.copy)
    placeholder_contracts: tuple[str, ...] = ("0",)
    active_threshold: int = 4

    @property
    def types_by_priority(self) -> list[str]:
        return list(dict.fromkeys(self.app_types.values()))

    @property
    def types(self) -> list[str]:
        return sorted(self.types_by_priority)

    @property
    def total_columns(self) -> list[str]:
        return [type_column_name("Total", content_type) for content_type in self.types]


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of dates from ``start`` to ``end``."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ConfigurationError(
                f"The date range {self.start} to {self.end} is reversed"
            )

    @classmethod
    def month(cls, year: int, month: int) -> DateRange:
        return cls(
            date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])
        )

    @property
    def length(self) -> int:
        return (self.end - self.start).days + 1

    def days(self) -> list[date]:
        return [self.start + timedelta(days=offset) for offset in range(self.length)]


@dataclass(frozen=True)
class Period:
    """A reporting period: ``prefix`` selects search log folders and ``label`` prefixes its columns."""

    prefix: str
    label: str


DEFAULT_RULES = ViewingRules()

# Default reporting periods.
APRIL = DateRange.month(2022, 4)
MAY = DateRange.month(2022, 5)
JUNE = Period("202206", "June")
JULY = Period("202207", "July")
PERIOD_LABELS = (JUNE.label, JULY.label)
