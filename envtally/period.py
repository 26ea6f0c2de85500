"""Time ranges in UTC."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, timestamp_micros

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
ONE_MICROSECOND = timedelta(microseconds=1)


def utc_now() -> datetime:
    return datetime.now(UTC)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC, never as local time."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time.min, UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal. Unlike ``lit``, it is exact back to year 1 (an unset clock)."""
    return timestamp_micros(lit((as_utc(dt) - EPOCH) // ONE_MICROSECOND))


@dataclass(frozen=True)
class Period:
    """A time range with inclusive start and end."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", as_utc(self.start))
        object.__setattr__(self, "end", as_utc(self.end))

    @classmethod
    def last_days(cls, days: int = 30, end: datetime | None = None) -> Period:
        """Return the period of ``days`` days ending at ``end``, which defaults to now."""
        end = end or utc_now()
        return cls(end - timedelta(days=days), end)

    @classmethod
    def of_days(cls, first_day: date, days: int) -> Period:
        """Return the period covering ``days`` full UTC days starting on ``first_day``."""
        return cls(
            start_of_day(first_day),
            start_of_day(first_day) + (timedelta(days=days) - ONE_MICROSECOND),
        )

    @classmethod
    def month_of(cls, day: date) -> Period:
        return cls.of_days(day.replace(day=1), monthrange(day.year, day.month)[1])

    @classmethod
    def before(cls, cutoff: datetime) -> Period:
        return cls(datetime.min, as_utc(cutoff) - ONE_MICROSECOND)

    @classmethod
    def since(cls, start: datetime) -> Period:
        return cls(start, datetime.max)

    def whole_days(self) -> Period:
        """Return the period covering every full day whose starting midnight is in this range."""
        first_day = (self.start - ONE_MICROSECOND).date() + timedelta(days=1)
        return Period.of_days(first_day, (self.end.date() - first_day).days + 1)

    def contains(self, column: str) -> Column:
        return col(column).between(
            timestamp_literal(self.start), timestamp_literal(self.end)
        )


def covering_periods(days: Iterable[date], max_periods: int) -> list[Period]:
    """Cover all ``days`` with at most ``max_periods`` periods, splitting at the largest gaps."""
    sorted_days = sorted(days)
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(sorted_days)
        if (next_day - prev_day).days > 1
    ]
    largest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_periods - 1]
    )
    start_days = [sorted_days[0], *(next_day for _, next_day in largest_gaps)]
    end_days = [*(prev_day for prev_day, _ in largest_gaps), sorted_days[-1]]
    return [
        Period.of_days(start, (end - start).days + 1)
        for start, end in zip(start_days, end_days)
    ]
