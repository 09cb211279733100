"""Table scans, the generated calendar and CSV uploads."""

from .calendar import build_calendar, on_calendar
from .tables import read_declarations, read_table, unique_declarations

__all__ = [
    "build_calendar",
    "on_calendar",
    "read_declarations",
    "read_table",
    "unique_declarations",
]
