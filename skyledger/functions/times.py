"""Helpers for local timestamps and UTC instants, independent of the session time zone.

``date_format`` and ``timestampdiff`` are avoided because they convert a local (TIMESTAMP_NTZ) value
through the session time zone, where a daylight-saving gap shifts it by an hour. Arguments are
column names or SQL expressions.
"""

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr, timestamp_seconds

HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME_PATTERN = rf"^{DATE_PATTERN}T\d\d:\d\d\z"
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def parsed_time_sql(text: str) -> str:
    """Build SQL to parse ``text`` as a local timestamp; null unless a valid yyyy-MM-ddTHH:mm."""
    return (
        f"if({text} RLIKE r'{_TIME_PATTERN}', try_cast({text} AS TIMESTAMP_NTZ), NULL)"
    )


def valid_time_sql(text: str) -> str:
    """Build a null-safe SQL predicate that is true if ``parsed_time_sql`` accepts ``text``."""
    return f"({parsed_time_sql(text)} IS NOT NULL)"


def time_within_sql(text: str, start_date: date, end_date: date) -> str:
    """Build a SQL predicate that is true for valid times in the inclusive date range.

    Comparing strings lets Parquet skip row groups; '~' sorts after the 'T' separator.
    """
    return f"{text} BETWEEN '{start_date}' AND '{end_date}~'"


def format_feed_time(local_ts: str) -> Column:
    """Format a local timestamp in the feed's format, yyyy-MM-dd'T'HH:mm."""
    return expr(f"replace(left(CAST({local_ts} AS STRING), 16), ' ', 'T')")


def seconds_between(start: str, end: str) -> Column:
    """Return the number of whole seconds between two local timestamps."""
    return expr(f"CAST({end} - {start} AS BIGINT)")


def utc_date(instant: str) -> Column:
    """Return the UTC date of an instant."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({instant}) / {SECONDS_PER_DAY})))"
    )


def utc_midnight(day: date) -> datetime:
    """Return the start of ``day`` in UTC."""
    return datetime.combine(day, time.min, timezone.utc)


def format_utc_timestamp(instant: str) -> Column:
    """Format an instant in UTC as yyyyMMdd'T'HHmmss."""
    utc_ts = f"timestampadd(MICROSECOND, unix_micros({instant}), {_EPOCH})"
    return expr(f"translate(left(CAST({utc_ts} AS STRING), 19), ' -:', 'T')")


def to_instant(local_ts: str, offset_seconds: str = "0") -> Column:
    """Convert a local timestamp that is ``offset_seconds`` ahead of UTC to an instant."""
    return timestamp_seconds(seconds_between(_EPOCH, local_ts) - expr(offset_seconds))


def hour_bitmask(local_ts: str) -> Column:
    """Aggregate the observed hours of the day into a bitmask, with bit 0 for midnight."""
    return expr(f"bit_or(shiftleft(1, hour({local_ts})))")


def decode_hour_bitmask(mask: str) -> Column:
    """Return the hours whose bits are set in ``mask``, in ascending order."""
    return expr(f"filter(sequence(0, {HOURS_PER_DAY - 1}), h -> getbit({mask}, h) = 1)")


def dates_between(start_date: date, end_date: date) -> list[date]:
    """Return every date from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def date_ranges(dates: Iterable[date]) -> list[tuple[date, date]]:
    """Merge consecutive ``dates`` into inclusive (start, end) ranges."""
    ranges: list[tuple[date, date]] = []
    for day in sorted(set(dates)):
        is_consecutive = ranges and (day - ranges[-1][1]).days == 1
        ranges.append((ranges.pop()[0] if is_consecutive else day, day))
    return ranges


def date_array(dates: Iterable[date]) -> Column:
    """Build an array literal of dates."""
    literals = ", ".join(f"DATE'{day}'" for day in dates)
    return expr(f"CAST(array({literals}) AS ARRAY<DATE>)")


def days_since_epoch(local_ts: str) -> Column:
    """Convert a local timestamp to fractional days since 1970-01-01."""
    return seconds_between(_EPOCH, local_ts) / SECONDS_PER_DAY


def daily_harmonics(days: str) -> dict[str, Column]:
    """Return ``cosine`` and ``sine`` terms with a one-day period, at ``days`` after a midnight."""
    angle = f"2 * pi() * ({days} - floor({days}))"
    return {"cosine": expr(f"cos({angle})"), "sine": expr(f"sin({angle})")}
