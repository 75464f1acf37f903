"""Strict date parsing and formatting, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_US_DATE_PATTERN = "[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"

# Spreadsheet serial dates for 0001-01-01 and the last second of 9999-12-31.
_FIRST_SERIAL = -693_593
_LAST_SERIAL = 2_958_465.999_99


def signal_timestamp(text: str) -> Column:
    """Parse ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` or ``MM/dd/yyyy``. Other formats and invalid dates return null."""
    return F.expr(rf"""
        try_cast(CASE
            WHEN {text} RLIKE r'\A{ISO_DATE_PATTERN}( {_TIME_PATTERN})?\z' THEN {text}
            WHEN {text} RLIKE r'\A{_US_DATE_PATTERN}\z'
                THEN concat_ws('-', right({text}, 4), left({text}, 2), substr({text}, 4, 2))
        END AS timestamp_ntz)""")


def serial_timestamp(days: str) -> Column:
    """Convert a spreadsheet serial date to a timestamp rounded to the second, or null outside the years 1 to 9999."""
    return F.expr(f"""
        CASE WHEN {days} BETWEEN {_FIRST_SERIAL} AND {_LAST_SERIAL}
            THEN timestampadd(SECOND, cast(round({days} * 86400) AS bigint), timestamp_ntz'1899-12-30 00:00:00')
        END""")


def parse_date_prefix(text: Column | str) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, ignoring any time or offset. Return null if it is missing or invalid."""
    return F.regexp_extract(text, rf"\A{ISO_DATE_PATTERN}", 0).try_cast("date")


def week_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return F.trunc(F.to_date(timestamp), "week")


def format_iso_seconds(timestamp: str) -> Column:
    """Format a timestamp as ``2025-09-01 07:05:09``."""
    return F.expr(f"left(cast({timestamp} AS string), 19)")


def format_iso_microseconds(timestamp: str) -> Column:
    """Format a timestamp as ``2025-09-01T07:05:09.000000``."""
    text = f"replace(cast({timestamp} AS string), ' ', 'T')"
    return F.expr(f"concat(left({text}, 19), '.', rpad(substr({text}, 21), 6, '0'))")
