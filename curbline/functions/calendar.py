"""Calendar keys derived from wall-clock (TIMESTAMP_NTZ) timestamps.

`date_format`, `unix_timestamp` and `timestampdiff` convert a TIMESTAMP_NTZ through the session time zone, which
shifts values around daylight-saving transitions. The expressions here are independent of the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, element_at, expr, lit

MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


@dataclass(frozen=True)
class YearRange:
    """An inclusive range of calendar years from `first` to `last`."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if not 1 <= self.first <= self.last < 9999:
            raise ValueError(
                f"{self.first} through {self.last} is not a range of calendar years"
            )

    def __iter__(self) -> Iterator[int]:
        return iter(range(self.first, self.last + 1))

    def __len__(self) -> int:
        return self.last - self.first + 1

    def holds(self, timestamp_col: str) -> Column:
        """Return a predicate for timestamps in this range. It compares the raw column to allow predicate pushdown."""
        return expr(
            f"{timestamp_col} >= TIMESTAMP_NTZ '{self.first:04d}-01-01'"
            f" AND {timestamp_col} < TIMESTAMP_NTZ '{self.last + 1:04d}-01-01'"
        )


def in_years(timestamp_col: str, years: Iterable[int]) -> Column:
    """Return a predicate for timestamps in any of the given years, in a form that allows predicate pushdown."""
    return reduce(
        or_, (YearRange(year, year).holds(timestamp_col) for year in years), lit(False)
    )


def year_month(timestamp_col: str) -> Column:
    """Format the timestamp as `yyyy-MM`."""
    return expr(
        f"concat(lpad(string(year({timestamp_col})), 4, '0'), '-', lpad(string(month({timestamp_col})), 2, '0'))"
    )


def month_of(year_month_col: str) -> Column:
    """Extract the month number (1 to 12) from a `yyyy-MM` key."""
    return expr(f"int(right({year_month_col}, 2))")


def month_name(month_col: str) -> Column:
    """Return the abbreviated English name for a month number."""
    return element_at(lit(list(MONTH_NAMES)), col(month_col))


def calendar_months_between(start_col: str, end_col: str) -> Column:
    """Count the month boundaries crossed from `start_col` to `end_col`, ignoring the day of the month."""
    return expr(
        f"12 * (year({end_col}) - year({start_col})) + month({end_col}) - month({start_col})"
    )


def epoch_day(timestamp_col: str) -> Column:
    """Return the number of days since 1970-01-01."""
    return expr(f"unix_date(CAST({timestamp_col} AS DATE))")


def micros_since_midnight(timestamp_col: str) -> Column:
    """Return the number of microseconds since midnight."""
    seconds_sql = f"3600 * hour({timestamp_col}) + 60 * minute({timestamp_col}) + extract(SECOND FROM {timestamp_col})"
    return expr(f"bigint(({seconds_sql}) * {MICROS_PER_SECOND})")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the number of whole wall-clock seconds from `start_col` to `end_col`."""
    return expr(f"CAST({end_col} - {start_col} AS BIGINT)")
