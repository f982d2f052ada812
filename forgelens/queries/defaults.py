"""Default query parameters, pinned to a snapshot as of 2024-04-01 06:00 UTC."""

from __future__ import annotations

from datetime import UTC, date, datetime

from forgelens.days import DayRange
from forgelens.plans.dashboard import View
from forgelens.plans.staging import Run

TODAY = date(2024, 4, 1)
DEFAULT_RUN = Run(TODAY, started_at=datetime(2024, 4, 1, 6, tzinfo=UTC))
DEFAULT_VIEW = View(TODAY)

SHARD_DAYS = DayRange(date(2024, 3, 18), TODAY)
WEEK_BEFORE_LAST = DayRange(date(2024, 3, 18), date(2024, 3, 24))
LAST_WEEK = DayRange(date(2024, 3, 25), date(2024, 3, 31))
OBSERVED_DAYS = DayRange(date(2023, 12, 1), date(2024, 3, 31))
