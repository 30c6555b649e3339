"""Run parameters shared by the daily products."""

from __future__ import annotations

import dataclasses
import datetime as dt


@dataclasses.dataclass(frozen=True)
class RunConfig:
    """The days a run covers.

    ``calendar_start``/``calendar_end`` bound the calendar; ``as_of`` is
    "today" (days after it are never produced by the as-of products);
    ``lookback`` is how many days before ``as_of`` an incremental refresh
    recomputes.  ``history_start`` is the first day of the full calendar when
    this run covers only a refresh window (rules that look at every calendar
    day, such as which landing pages ever belong to a community, use it).
    """

    calendar_start: dt.date = dt.date(2024, 1, 1)
    calendar_end: dt.date = dt.date(2024, 6, 30)
    as_of: dt.date = dt.date(2024, 6, 30)
    lookback: int = 5
    history_start: dt.date | None = None

    @property
    def to_today(self) -> dt.date:
        """Last day of products that stop at today."""
        return min(self.calendar_end, self.as_of)

    @property
    def window_start(self) -> dt.date:
        return self.as_of - dt.timedelta(days=self.lookback)

    @property
    def full_start(self) -> dt.date:
        return self.history_start or self.calendar_start

    def window(self) -> "RunConfig":
        """The same run restricted to the refresh window."""
        return dataclasses.replace(
            self,
            calendar_start=max(self.calendar_start, self.window_start),
            history_start=self.full_start,
        )


DEFAULT = RunConfig()
