"""Time windows: lookbacks, reporting periods and calendar buckets."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# A lookback is digits followed by one of these units.
LOOKBACK_PATTERN = r"[0-9]+(ms|s|m|h|d|w)"
# Length of each lookback unit in microseconds.
UNIT_MICROS = {
    "ms": 1_000,
    "s": 1_000_000,
    "m": 60 * 1_000_000,
    "h": 3_600 * 1_000_000,
    "d": 86_400 * 1_000_000,
    "w": 7 * 86_400 * 1_000_000,
}


def parse_lookback(text: str) -> timedelta:
    """Parse a lookback such as ``5h`` or ``90m``; any other text raises ``ValueError``."""
    if not isinstance(text, str) or not re.fullmatch(LOOKBACK_PATTERN, text):
        raise ValueError(
            f"invalid lookback {text!r}: expected digits followed by ms, s, m, h, d or w, e.g. 5h or 7d"
        )
    digits = re.match(r"[0-9]+", text).group(0)
    unit = text[len(digits):]
    return timedelta(microseconds=int(digits) * UNIT_MICROS[unit])


def lookback_micros(text: Column) -> Column:
    """Length of a lookback column in microseconds; null when the text is not a valid lookback."""
    unit = F.regexp_extract(text, r"^[0-9]+(ms|s|m|h|d|w)$", 1)
    digits = F.regexp_extract(text, r"^([0-9]+)(ms|s|m|h|d|w)$", 1).try_cast("bigint")
    factor = F.create_map(*[x for k, v in UNIT_MICROS.items() for x in (F.lit(k), F.lit(v))])[unit]
    return F.when(text.rlike(r"^[0-9]+(ms|s|m|h|d|w)$"), F.try_multiply(digits, factor))


def utc_text(instant: str) -> Column:
    """A timestamp as ISO text in UTC, whatever the session's zone."""
    micros = F.unix_micros(instant)
    clock = F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(secs=F.floor(micros / 1_000_000).cast("decimal(18,6)"))
    fraction = F.lpad(F.pmod(micros, F.lit(1_000_000)).cast("string"), 6, "0")
    return F.concat(F.translate(clock.cast("string"), " ", "T"), F.lit("."), fraction, F.lit("Z"))


def utc_now() -> datetime:
    """The current instant in UTC."""
    return datetime.now(timezone.utc)


def as_utc(instant: datetime | str) -> datetime:
    """An aware UTC datetime from a datetime or ISO-8601 text; naive values are read as UTC."""
    if isinstance(instant, str):
        instant = datetime.fromisoformat(instant.replace("Z", "+00:00"))
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=timezone.utc)
    return instant.astimezone(timezone.utc)


def previous_week(today: date) -> tuple[date, date]:
    """The full Monday-to-Sunday week before the week holding ``today``."""
    monday = today - timedelta(days=today.weekday() + 7)
    return monday, monday + timedelta(days=6)


def resolve_period(
    start: str | date | None = None, end: str | date | None = None, today: date | None = None
) -> tuple[date, date]:
    """Both bounds when both are given, as they are; otherwise the previous full week.

    A lone bound is ignored. ``today`` defaults to the current UTC day.
    """

    def _d(x):
        if x is None or (isinstance(x, str) and not x.strip()):
            return None
        return x if isinstance(x, date) else date.fromisoformat(x.strip())

    s, e = _d(start), _d(end)
    if s is not None and e is not None:
        return s, e
    return previous_week(today or utc_now().date())


def week_start(d: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", d).cast("date")


def floor_time(ts: Column, seconds: int) -> Column:
    """Start of the ``seconds``-long bucket holding a timestamp, buckets aligned to the epoch."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with microsecond fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
