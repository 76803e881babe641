"""Job configuration: thresholds, feature flags and the schedule."""

from __future__ import annotations

import json
from dataclasses import dataclass

MAX_RETRIES = 5
CIRCUIT_BREAKER_THRESHOLD = 3
BACKFILL_DAYS = 7

# Mass-delete thresholds: the percentage of deletes above which a batch is flagged, and the size above which it is blocked.
MASS_DELETE_PERCENT = 40
MASS_DELETE_ROWS = 50


@dataclass(frozen=True)
class Slot:
    """A scheduled daily run of one feed group, in local time."""

    feed_group: str
    label: str
    hour: int
    minute: int

    @property
    def second_of_day(self) -> int:
        return (self.hour * 60 + self.minute) * 60


# Matches the market's publication schedule: company master four times a day, results hourly, the rest at end of day.
DEFAULT_SLOTS = (
    *(
        Slot("company_master", f"company_master_{hour:02}", hour, 35)
        for hour in (10, 13, 16, 22)
    ),
    *(Slot("results", f"results_hourly_{hour:02}", hour, 5) for hour in range(9, 24)),
    Slot("results", "results_final_23", 23, 30),
    Slot("eod", "eod_primary", 22, 45),
    Slot("eod", "eod_retry", 23, 30),
)


@dataclass(frozen=True)
class Timetable:
    """The daily schedule slots and their time zone."""

    slots: tuple[Slot, ...] = DEFAULT_SLOTS
    zone: str = "Asia/Kolkata"


@dataclass(frozen=True)
class Settings:
    """Job settings. `request_date` (ddMMyyyy) is the default date to load when a job is not given one."""

    request_date: str | None = None
    skip_done_scopes: bool = True
    allow_mass_delete: bool = False
    circuit_breaker: bool = False
    breaker_limit: int = CIRCUIT_BREAKER_THRESHOLD
    fetch_waits: tuple[int, ...] = (2, 5)
    archive: bool = True
    cleanup: bool = True
    retention_days: int = 14
    replay: bool = True
    max_retries: int = MAX_RETRIES
    alerts: bool = True
    timetable: Timetable = Timetable()

    @property
    def fetch_tries(self) -> int:
        return len(self.fetch_waits) + 1

    @classmethod
    def from_json(cls, text: str) -> Settings:
        """Parse settings from a JSON object keyed by field name. Missing fields keep their defaults."""
        config = json.loads(text)
        if "fetch_waits" in config:
            config["fetch_waits"] = tuple(config["fetch_waits"])
        timetable = config.pop("timetable", {})
        if "slots" in timetable:
            timetable["slots"] = tuple(Slot(**slot) for slot in timetable["slots"])
        return cls(**config, timetable=Timetable(**timetable))


DEFAULTS = Settings()
