"""Strict parsing of the 12-hour incident date text.

Incident dates arrive as text such as ``01/05/2020 12:30:00 PM``. Only the
exact form ``MM/dd/yyyy hh:mm:ss AM|PM`` is accepted: two-digit month and
day forming a real date, a four-digit year, hour 01-12, minute and second
00-59, single spaces, AM/PM in either case, and nothing around it.
Everything else becomes null.

The parse never raises and never depends on the session: the pattern is
checked first, the fields are cut out by position (the accepted form is
fixed-width), and ``try_make_timestamp_ntz`` builds a wall-clock timestamp
without a zone, so a time inside a daylight-saving gap keeps its hour and an
impossible date such as Feb 30 gives null under any strict-arithmetic mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted shape of an incident date text.
INCIDENT_TIME_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AaPp][Mm]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_incident_time(text: Column | str) -> Column:
    """Wall-clock ``timestamp_ntz`` of an incident date text, or null."""
    c = _col(text)

    def field(pos: int, length: int) -> Column:
        return F.substring(c, pos, length).try_cast("int")

    hour12 = field(12, 2)
    is_pm = F.upper(F.substring(c, 21, 2)) == F.lit("PM")
    hour24 = hour12 % 12 + F.when(is_pm, 12).otherwise(0)
    ts = F.try_make_timestamp_ntz(
        years=field(7, 4),
        months=field(1, 2),
        days=field(4, 2),
        hours=hour24,
        mins=field(15, 2),
        secs=field(18, 2),
    )
    return F.when(c.rlike(INCIDENT_TIME_PATTERN), ts)


def hour_of_day(text: Column | str) -> Column:
    """Hour 0-23 of an incident date text (12 AM is 0, 12 PM is 12), or null."""
    return F.hour(parse_incident_time(text)).cast("int")


def month_of(text: Column | str) -> Column:
    """First day of the month of an incident date text, or null."""
    return F.trunc(parse_incident_time(text).cast("date"), "month")
