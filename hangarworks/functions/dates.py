"""Date and TIMESTAMP_NTZ arithmetic.

`timestampdiff`, `date_format` and `unix_millis` convert TIMESTAMP_NTZ values through the session
time zone and return incorrect results around DST transitions, so these helpers avoid them.
"""

from datetime import UTC, date, datetime

MILLIS_PER_DAY = 86_400_000

_EPOCH = date(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(ts: datetime | None) -> str:
    """Return a TIMESTAMP_NTZ literal, or a typed null for None."""
    return (
        f"TIMESTAMP_NTZ '{ts.isoformat(' ')}'" if ts else "CAST(NULL AS timestamp_ntz)"
    )


def date_literal(day: date | None) -> str:
    """Return a DATE literal, or a typed null for None."""
    return f"DATE '{day.isoformat()}'" if day else "CAST(NULL AS date)"


def hours_between(start: str, end: str) -> str:
    """Return the fractional hours between two second-precision timestamps."""
    return f"(CAST(({end}) - ({start}) AS bigint) / 3600D)"


def days_between(start: str, end: str) -> str:
    """Return the fractional 24-hour days between two second-precision timestamps."""
    return f"(CAST(({end}) - ({start}) AS bigint) / 86400D)"


def date_key(ts: str) -> str:
    """Return the date as an integer key in yyyymmdd format."""
    return f"(year({ts}) * 10000 + month({ts}) * 100 + day({ts}))"


def month_start(ts: str) -> str:
    """Truncate to the first day of the month."""
    return f"trunc(CAST({ts} AS date), 'month')"


def week_start(ts: str) -> str:
    """Truncate to the first day of the week (Monday)."""
    return f"trunc(CAST({ts} AS date), 'week')"


def date_range(start: str, end: str, step_days: int = 1) -> str:
    """Return an array of dates from `start` to `end` inclusive, or null if either is null."""
    offsets = f"sequence(0, datediff({end}, {start}), {step_days})"
    return f"transform({offsets}, days -> date_add({start}, days))"


def date_from_epoch_millis(millis: str) -> str:
    """Convert epoch milliseconds to a UTC date, or null if outside the years 1 to 9999."""
    days = f"floor({millis} / {MILLIS_PER_DAY})"
    in_range = (
        f"{days} BETWEEN {(date.min - _EPOCH).days} AND {(date.max - _EPOCH).days}"
    )
    return f"IF({in_range}, date_from_unix_date(try_cast({days} AS int)), NULL)"


def epoch_millis(day: str) -> str:
    """Convert a date to epoch milliseconds at midnight UTC."""
    return f"unix_date({day}) * {MILLIS_PER_DAY}L"


def us_date_text(day: str) -> str:
    """Format a date as MM/dd/yyyy."""
    return f"format_string('%02d/%02d/%04d', month({day}), day({day}), year({day}))"
