"""Column expressions shared by the operators: parsing, flags and draws."""

from blotter.functions.draws import uniform_draw
from blotter.functions.flags import binary_label, flag_text
from blotter.functions.timeparse import (
    hour_of_day,
    month_of,
    parse_incident_time,
)

__all__ = [
    "binary_label",
    "flag_text",
    "hour_of_day",
    "month_of",
    "parse_incident_time",
    "uniform_draw",
]
