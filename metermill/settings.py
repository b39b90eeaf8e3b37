"""Job settings: the rules of the trip job as one frozen object.

The defaults reproduce the established behaviour of the monthly job, including
choices that look odd (a Friday/Saturday weekend, zone 140 counted as an
airport, night running to 06:59:59). Each is a parameter so a team can change
its meaning deliberately.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from .schemas import MEASURES, PAYMENT_TYPE_LABELS, RATE_CODE_LABELS

# Spark numbers weekdays 1 = Sunday ... 7 = Saturday.
SUNDAY, MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY = range(1, 8)


@dataclass(frozen=True)
class TripRules:
    """Parameters of decoding, flagging, validation and publishing."""

    # Zone ids counted as airports: 1, 132 and 138 are airports; 140 is kept for continuity.
    airport_ids: tuple[int, ...] = (1, 132, 138, 140)
    # Pickup hours counted as night: 20:00-23:59 and 00:00-06:59.
    night_hours: tuple[int, ...] = (20, 21, 22, 23, 0, 1, 2, 3, 4, 5, 6)
    # Weekend days in Spark numbering; Friday and Saturday by default.
    weekend_days: tuple[int, ...] = (FRIDAY, SATURDAY)
    # Measures that must all be > 0 for a trip to be valid.
    measures: tuple[str, ...] = MEASURES
    # Columns that must be non-NULL.
    required: tuple[str, ...] = ("passenger_count",)
    # Scale of the raw epoch numbers: "s", "ms", "us" or "ns".
    epoch_unit: str = "us"
    data_version: str = "v1.0"
    payment_labels: dict = field(default_factory=lambda: dict(PAYMENT_TYPE_LABELS))
    rate_labels: dict = field(default_factory=lambda: dict(RATE_CODE_LABELS))
    # Zone dimensions above this many rows are joined without a broadcast.
    max_broadcast_rows: int = 1_000_000

    def __hash__(self) -> int:
        return hash((self.airport_ids, self.night_hours, self.weekend_days, self.measures, self.epoch_unit))


DEFAULT_RULES = TripRules()
