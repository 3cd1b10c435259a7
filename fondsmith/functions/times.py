"""Expressions for source date and timestamp strings, independent of the session time zone."""

from datetime import UTC, date, datetime

from fondsmith.functions.values import matches

MICROS_PER_SECOND = 1_000_000

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SECOND_PATTERN = r"[0-5][0-9](?:\.[0-9]{1,6})?"
_TIMESTAMP_PATTERN = f"{_DATE_PATTERN}[T ]{_HOUR_MINUTE_PATTERN}:{_SECOND_PATTERN}(?:Z|[+-]{_HOUR_MINUTE_PATTERN})"
_MAX_EPOCH_MICROS = 2**63 - 1


def date_literal(value: date) -> str:
    return f"DATE '{value.isoformat()}'"


def timestamp_literal(value: datetime) -> str:
    return f"TIMESTAMP_LTZ '{value.astimezone(UTC).isoformat()}'"


def parse_date(text: str) -> str:
    """Parse a strict YYYY-MM-DD string, returning null if it is malformed or not a valid date."""
    return f"if({matches(text, _DATE_PATTERN)}, try_cast({text} AS DATE), NULL)"


def parse_epoch_micros(text: str) -> str:
    """Parse a full timestamp with a UTC offset into epoch microseconds, or null if invalid."""
    wall_clock = f"concat(substring({text}, 1, length({text}) - 6), 'Z')"
    offset_minutes = f"""
        if(substring({text}, -6, 1) = '-', -1, 1)
        * (int(substring({text}, -5, 2)) * 60 + int(substring({text}, -2, 2)))"""
    return f"""
        CASE WHEN {matches(text, _TIMESTAMP_PATTERN)} THEN if(
            endswith({text}, 'Z'),
            unix_micros(try_cast({text} AS TIMESTAMP_LTZ)),
            unix_micros(try_cast({wall_clock} AS TIMESTAMP_LTZ))
                - {offset_minutes} * {60 * MICROS_PER_SECOND}L)
        END"""


def timestamp_sort_key(text: str) -> str:
    """Build a sort key that orders timestamps chronologically, with unparseable values last."""
    return f"coalesce({parse_epoch_micros(text)}, {_MAX_EPOCH_MICROS}L)"


def local_date(text: str) -> str:
    """Extract the date part of a timestamp string without applying its UTC offset."""
    return f"substring({text}, 1, 10)"


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def format_long_date(iso_date: str) -> str:
    """Format a YYYY-MM-DD string for display with a space-padded day, e.g. `2000 May  3`."""
    month = f"date_format(try_cast({iso_date} AS DATE), 'MMMM')"
    day_of_month = f"regexp_replace(substring({iso_date}, 9, 2), '^0', ' ')"
    return f"concat(substring({iso_date}, 1, 4), ' ', {month}, ' ', {day_of_month})"


def millis_between(start: str, end: str) -> str:
    """Return the whole milliseconds elapsed between the `start` and `end` timestamps."""
    return f"((unix_micros({end}) - unix_micros({start})) DIV 1000)"
