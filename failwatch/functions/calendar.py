"""Trading-day arithmetic as column expressions, for dates of any year."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_REFERENCE_MONDAY = date(1970, 1, 5)


def is_weekday(day: Column) -> Column:
    """Return whether a date falls on Monday to Friday."""
    return F.weekday(day) < 5


class TradingCalendar:
    """Maps trading days to consecutive indices, so that trading-day offsets become integer addition.

    Weekdays are counted in closed form and holidays are subtracted with one array lookup. This needs no join or fixed
    date range, and indices are stable across streaming micro-batches.
    """

    def __init__(self, holidays: Iterable[date] = ()):
        self._holidays = sorted({day for day in holidays if day.weekday() < 5})
        self._closed = [
            (day - _REFERENCE_MONDAY).days // 7 * 5 + day.weekday()
            for day in self._holidays
        ]

    @classmethod
    def from_table(cls, holidays: DataFrame) -> TradingCalendar:
        """Build a calendar from a table with one row per ``holiday_date``, which is small enough to collect."""
        return cls(
            row.holiday_date for row in holidays.select("holiday_date").collect()
        )

    def is_open(self, day: Column) -> Column:
        """Return whether a date is a trading day."""
        return is_weekday(day) & ~day.isin(self._holidays)

    def index_of(self, day: Column) -> Column:
        """Return the index of the latest trading day on or before a date."""
        elapsed_days = F.datediff(day, F.lit(_REFERENCE_MONDAY))
        weekday_index = F.floor(elapsed_days / 7) * 5 + F.least(
            F.pmod(elapsed_days, F.lit(7)), F.lit(4)
        )
        return weekday_index - _count_at_or_below(weekday_index, self._closed)

    def date_of(self, index: Column) -> Column:
        """Return the date of the trading day at the given index."""
        next_open_indices = [
            holiday_index - prior_holidays
            for prior_holidays, holiday_index in enumerate(self._closed)
        ]
        weekday_index = index + _count_at_or_below(index, next_open_indices)
        return F.date_add(
            F.lit(_REFERENCE_MONDAY),
            (weekday_index + F.floor(weekday_index / 5) * 2).cast("int"),
        )

    def days_after(self, day: Column, num_days: Column) -> Column:
        """Add ``num_days`` trading days to a date, which need not be a trading day itself."""
        return self.date_of(self.index_of(day) + num_days)


WEEKDAYS = TradingCalendar()


def _count_at_or_below(number: Column, sorted_values: Sequence[int]) -> Column:
    """Count the elements of ``sorted_values`` that are less than or equal to ``number``."""
    if not sorted_values:
        return F.lit(0)
    lower_bound = sorted_values[0] - 1
    upper_bound = sorted_values[-1]
    counts = ",".join(
        str(bisect_right(sorted_values, value))
        for value in range(lower_bound, upper_bound + 1)
    )
    lookup = F.split(F.lit(counts), ",").cast("array<int>")
    return F.get(
        lookup,
        (
            F.least(F.greatest(number, F.lit(lower_bound)), F.lit(upper_bound))
            - lower_bound
        ).cast("int"),
    )
