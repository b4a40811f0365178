"""Domain constants and business rules for courier services."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# State names, as spelled in the operational system.
REQUESTED = "Iniciado"
ASSIGNED = "Con mensajero asignado"
PICKED_UP = "Recogido en origen"
DELIVERED = "Entregado en Destino"
FINISHED = "Terminado completo"
CANCELLED = "Anulado"
MAIN_FLOW = (REQUESTED, ASSIGNED, PICKED_UP, DELIVERED, FINISHED)

# Default warehouse labels and keys for values missing from the sources.
BEFORE_FIRST_STATE = "Solicitado"
COUNTRY = "Colombia"
NO_VEHICLE = "No asignado"
NO_INCIDENT = "Sin Novedad"
NO_INCIDENT_CATEGORY = "Ninguna"
INCIDENT_CATEGORY = "General"
NO_INCIDENT_ID = -1
NO_INCIDENT_KEY = 1
UNKNOWN_KEY = -1

# Durations at or above these thresholds are recording errors and are excluded from means.
MAX_PHASE_HOURS = 500
MAX_DELIVERY_HOURS = 1000

# Urgency classes and the service level name keywords that match them, highest priority first.
HIGH_URGENCY = "Alta"
MEDIUM_URGENCY = "Media"
LOW_URGENCY = "Baja"
URGENCY_KEYWORDS = {
    HIGH_URGENCY: ("urgente", "urgencia", "vital"),
    MEDIUM_URGENCY: ("normal", "2-3", "comercial", "clínico", "clinico"),
}

# Parts of the day, mapped to their start hour.
DAY_PARTS = {"Madrugada": 0, "Mañana": 6, "Tarde": 12, "Noche": 18}

# Spanish calendar names; weeks begin on Monday.
MONTH_NAMES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)
WEEKDAY_NAMES = (
    "Lunes",
    "Martes",
    "Miércoles",
    "Jueves",
    "Viernes",
    "Sábado",
    "Domingo",
)


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range covered by the date dimension."""

    first: date = date(2023, 1, 1)
    last: date = date(2025, 12, 31)

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the calendar ends ({self.last}) before it begins ({self.first})"
            )

    @property
    def day_count(self) -> int:
        return (self.last - self.first).days + 1

    @property
    def months(self) -> list[tuple[int, int]]:
        """The ``(year, month)`` of every month that overlaps the date range, in order."""
        start, stop = (12 * day.year + day.month - 1 for day in (self.first, self.last))
        return [(index // 12, index % 12 + 1) for index in range(start, stop + 1)]
