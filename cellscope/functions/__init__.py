"""Column expressions used by the operators: time buckets, geography and raw-line fields."""

from cellscope.functions.geo import great_circle_km, in_box, hop_distance_km
from cellscope.functions.text import decimal_field, field, is_decimal, seconds_text_to_ms, split_line
from cellscope.functions.timecols import (
    floor_div,
    hour_of_day_fixed,
    local_wallclock,
    slot_of,
)

__all__ = [
    "decimal_field",
    "field",
    "floor_div",
    "great_circle_km",
    "hop_distance_km",
    "hour_of_day_fixed",
    "in_box",
    "is_decimal",
    "local_wallclock",
    "seconds_text_to_ms",
    "slot_of",
    "split_line",
]
