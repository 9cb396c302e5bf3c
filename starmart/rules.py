"""Business rules shared by all loads and reports."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

# Dimension placeholders for ids and text values that are missing from the source.
UNKNOWN_ID = -1
NOT_APPLICABLE = "NO APLICA"

# Service state ids in the operational database.
STARTED = 1
ASSIGNED = 2
INCIDENT = 3
PICKED_UP = 4
DELIVERED = 5
CLOSED = 6
FINISHED_STATES = (DELIVERED, CLOSED)

# Service stages in order, mapped to the timestamp column recording when each was first reached.
MILESTONES = {
    STARTED: "ts_iniciado",
    ASSIGNED: "ts_asignado",
    PICKED_UP: "ts_recogido",
    DELIVERED: "ts_entregado",
    CLOSED: "ts_cerrado",
}

# Phases between consecutive stages in order, mapped to their duration columns (in minutes).
PHASES = {
    "asignacion": "tiempo_fase_asignacion",
    "recogida": "tiempo_fase_recogida",
    "entrega": "tiempo_fase_entrega",
    "cierre": "tiempo_fase_cierre",
}
DURATIONS = {**PHASES, "total": "tiempo_total_minutos"}

# Maximum plausible value of each duration, in minutes.
DURATION_CAPS = {
    "asignacion": 1440,
    "recogida": 1440,
    "entrega": 1440,
    "cierre": 2880,
    "total": 4320,
}

# Time zone of the local timestamps in the operational database.
LOCAL_ZONE = "-05:00"


@dataclass(frozen=True)
class LoadRules:
    """Limits that determine which source rows and values are loaded into the fact tables.

    Attributes:
        first_day: First date of the calendar. Earlier services and incidents are dropped.
        last_day: Last date of the calendar, inclusive.
        caps: Minutes above which a duration is set to null. Omitted durations use their default.
        burst_limit: Maximum incidents per service and day. The rest count as duplicate submissions.
        incident_zone: Time zone used to derive the date and hour from an incident's timestamp.
        extra_holidays: ``(date, name)`` pairs to add to the public holidays.
    """

    first_day: date = date(2023, 1, 1)
    last_day: date = date(2025, 12, 31)
    caps: Mapping[str, int] = field(default_factory=dict)
    burst_limit: int = 7
    incident_zone: str = "UTC"
    extra_holidays: Sequence[tuple[date, str]] = ()

    def __post_init__(self) -> None:
        if self.first_day > self.last_day:
            raise ValueError(f"the calendar ends on {self.last_day}, before it starts")
        if unknown_measures := set(self.caps) - set(DURATIONS):
            raise ValueError(f"caps for unknown durations: {sorted(unknown_measures)}")
        if self.burst_limit < 1:
            raise ValueError("burst_limit must be at least 1")

    def cap(self, measure: str) -> int:
        """Return the outlier threshold in minutes for a measure in ``DURATIONS``."""
        return self.caps.get(measure, DURATION_CAPS[measure])


DEFAULT_RULES = LoadRules()
