"""Date and timestamp expressions that use wall-clock time, independent of the session time zone."""

from __future__ import annotations

SECONDS_PER_DAY = 86_400

# Match exactly yyyy-MM-dd HH:mm:ss. Year 0000 is not a valid calendar year.
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_timestamp(text: str) -> str:
    """Parse ``text`` as a timestamp, or return null if its format or value is invalid.

    The cast validates the date and time. The regex rejects input that the cast would accept, such
    as padding, a date with no time, or a time zone suffix.
    """
    return f"if({text} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({text} AS TIMESTAMP_NTZ), NULL)"


def month_start(timestamp: str) -> str:
    """Truncate ``timestamp`` to the first day of its month, as a date."""
    return f"trunc(date({timestamp}), 'month')"


def month_text(date: str) -> str:
    """Format ``date`` as ``yyyy-MM``."""
    return f"date_format({date}, 'yyyy-MM')"


def seconds_between(start: str, end: str) -> str:
    """Return the whole seconds from ``start`` to ``end``; negative if ``end`` is earlier.

    Subtraction uses wall-clock time, whereas ``timestampdiff`` converts through the session time
    zone and shifts timestamps that fall in a daylight saving gap.
    """
    return f"bigint({end} - {start})"
