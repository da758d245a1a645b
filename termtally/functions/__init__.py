"""Column expressions shared by every operator: text rules, counts and day codes."""

from termtally.functions.days import WEEK, day_code, meeting_days, week_position
from termtally.functions.rules import is_dept_located, is_located, is_scheduled
from termtally.functions.text import (
    ASCII_CONTROLS_AND_SPACE,
    WHITESPACE,
    building_of,
    compacted,
    count_of,
    field,
    field_count,
    room_of,
    strip_controls,
)

__all__ = [
    "ASCII_CONTROLS_AND_SPACE", "WHITESPACE", "WEEK", "building_of", "compacted",
    "count_of", "day_code", "field", "field_count", "is_dept_located", "is_located",
    "is_scheduled", "meeting_days", "room_of", "strip_controls", "week_position",
]
