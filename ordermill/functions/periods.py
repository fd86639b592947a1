"""Date ranges and monthly, quarterly or yearly calendars."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, date_format, floor, get, lit

from ordermill.functions.arrays import nested_literal
from ordermill.validation import require, require_choice

MONTHS_PER_PERIOD = {"M": 1, "Q": 3, "Y": 12}
MONTHS_PER_YEAR = 12

# Label for a row, column or series that holds totals.
TOTAL_LABEL = "Total"

_LABEL_FORMATS = {"M": "yyyy-MM", "Q": "yyyy'Q'Q", "Y": "yyyy"}


def period_label(date_col: Column | str, period: str) -> Column:
    """Format a date as a month, quarter or year label, such as 2020-07, 2020Q3 or 2020."""
    require_choice("period", period, MONTHS_PER_PERIOD)
    return date_format(date_col, _LABEL_FORMATS[period])


def _month_index(date: dt.date) -> int:
    return date.year * MONTHS_PER_YEAR + date.month - 1


def _first_day_of_month(month_index: int) -> dt.date:
    year, month = divmod(month_index, MONTHS_PER_YEAR)
    return dt.date(year, month + 1, 1)


@dataclass(frozen=True)
class DateRange:
    """A date range from `start` to `end`, inclusive."""

    start: dt.date
    end: dt.date

    def __post_init__(self) -> None:
        require(
            type(self.start) is dt.date and type(self.end) is dt.date,
            "a date range takes two dates",
        )
        require(
            self.start <= self.end,
            f"the date range ends ({self.end}) before it starts ({self.start})",
        )

    @classmethod
    def of(cls, start: str, end: str) -> DateRange:
        return cls(dt.date.fromisoformat(start), dt.date.fromisoformat(end))

    @property
    def months_apart(self) -> int:
        return _month_index(self.end) - _month_index(self.start)

    def contains(self, column: str) -> Column:
        return col(column).between(self.start, self.end)

    def without_last_months(self, months: int) -> DateRange:
        """Return the range without its last `months` calendar months. The result ends on the last day of a month."""
        return DateRange(
            self.start,
            _first_day_of_month(_month_index(self.end) - months + 1) - dt.timedelta(1),
        )

    def shifted(self, days: int) -> DateRange:
        return DateRange(self.start + dt.timedelta(days), self.end + dt.timedelta(days))


@dataclass(frozen=True)
class Calendar:
    """The periods that overlap a date range, including partial periods. Positions are zero-based."""

    dates: DateRange
    period: str = "M"

    def __post_init__(self) -> None:
        require_choice("period", self.period, MONTHS_PER_PERIOD)

    def __len__(self) -> int:
        return _month_index(self.dates.end) // self._months - self._first + 1

    def labels(self, ahead: int = 0) -> list[str]:
        """Return the labels of all periods, followed by those of the next `ahead` periods."""
        return [self._label(position) for position in range(len(self) + ahead)]

    def label_at(self, position: Column, ahead: int = 0) -> Column:
        return get(nested_literal(self.labels(ahead), "array<string>"), position)

    def position_of(self, column: str) -> Column:
        month_index = F.year(column) * MONTHS_PER_YEAR + F.month(column) - 1
        return (floor(month_index / self._months) - self._first).cast("int")

    def first_day_at(self, position: Column) -> Column:
        return add_months(
            lit(_first_day_of_month(self._first * self._months)),
            position * self._months,
        )

    @property
    def _months(self) -> int:
        return MONTHS_PER_PERIOD[self.period]

    @property
    def _first(self) -> int:
        return _month_index(self.dates.start) // self._months

    def _label(self, position: int) -> str:
        year, month = divmod((self._first + position) * self._months, MONTHS_PER_YEAR)
        suffixes = {"M": f"-{month + 1:02d}", "Q": f"Q{month // 3 + 1}", "Y": ""}
        return f"{year:04d}{suffixes[self.period]}"
