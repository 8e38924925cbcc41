"""Half-open UTC time ranges."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col

from feedvitals.functions.clocks import MINUTE, to_naive_utc, floor_datetime, utc_lit

BUCKET_MINUTES = 5
LOOKBACK_HOURS = 48


@dataclass(frozen=True)
class TimeRange:
    """A time range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", to_naive_utc(self.start))
        object.__setattr__(self, "end", to_naive_utc(self.end))
        if self.start >= self.end:
            raise ValueError(
                f"A span must end after it starts, got {self.start} to {self.end}."
            )

    @classmethod
    def lookback(cls, run_time: datetime, hours: int = LOOKBACK_HOURS) -> TimeRange:
        """Return the lookback window of ``hours`` that ends at ``run_time`` truncated to the minute."""
        end = floor_datetime(run_time, MINUTE)
        return cls(end - timedelta(hours=hours), end)

    def contains(self, column: str) -> Column:
        """Return whether a UTC column falls within the range; null for a null timestamp."""
        return (col(column) >= utc_lit(self.start)) & (col(column) < utc_lit(self.end))

    def days(self) -> list[str]:
        """Return the ISO dates that overlap the range, in ascending order."""
        first_day = self.start.date()
        last_day = (self.end - timedelta.resolution).date()
        return [
            (first_day + timedelta(days=n)).isoformat()
            for n in range((last_day - first_day).days + 1)
        ]

    def bucket_count(self, minutes: int) -> int:
        """Return the number of buckets of ``minutes`` in the range, which they must divide evenly."""
        if minutes <= 0 or (self.end - self.start) % timedelta(minutes=minutes):
            raise ValueError(
                f"Buckets of {minutes} minutes do not fill {self.start} to {self.end}."
            )
        return (self.end - self.start) // timedelta(minutes=minutes)
