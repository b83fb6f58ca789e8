"""Time conversions that do not depend on the session time zone.

Trades carry epoch milliseconds and news epoch seconds.  Dates, hours and
market-hours checks are computed from epoch arithmetic in UTC, so a session
configured for another zone still buckets the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(x: Column, n: int) -> Column:
    """``floor(x / n)`` in exact integer arithmetic (no detour through a double)."""
    return F.call_function("div", x - F.pmod(x, F.lit(n)), F.lit(n))


# Epoch seconds of 0001-01-01T00:00:00 and 9999-12-31T23:59:59 (UTC): the range of a timestamp.
FIRST_SECOND = -62135596800
LAST_SECOND = 253402300799


def epoch_ms_to_time(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp, exact to the millisecond.

    Null stays null, and so does a value outside years 1-9999: one corrupt
    record must not fail a job with an overflow.
    """
    c = _col(ms)
    return F.when(c.between(FIRST_SECOND * 1000, LAST_SECOND * 1000 + 999), F.timestamp_millis(c))


def epoch_s_to_time(seconds: Column | str) -> Column:
    """Epoch seconds to a timestamp; null stays null, 0 is 1970-01-01, out of range is null."""
    c = _col(seconds)
    return F.when(c.between(FIRST_SECOND, LAST_SECOND), F.timestamp_seconds(c))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_micros(_col(ts)), MICROS_PER_DAY).cast("int"))


def utc_floor(ts: Column | str, seconds: int) -> Column:
    """Truncate a timestamp to a multiple of ``seconds`` since the epoch (UTC)."""
    step = seconds * MICROS_PER_SECOND
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def _time_of_day(text: str) -> int:
    h, m, s = (int(part) for part in text.split(":"))
    return ((h * 60 + m) * 60 + s) * MICROS_PER_SECOND


def received_now() -> Column:
    """Processing time in epoch milliseconds, as a producer stamps ``received_at``."""
    return F.unix_millis(F.current_timestamp())


def in_market_hours(
    ts: Column | str, opens: str = "13:30:00", closes: str = "20:00:00", zone: str = "UTC"
) -> Column:
    """True on Monday to Friday between ``opens`` and ``closes`` (both inclusive) in ``zone``.

    The defaults are the regular US session written in UTC.  Fractions of a
    second count: with the default close, 20:00:00.001 is outside.  Holidays
    are not modelled; with a zone such as ``America/New_York`` (and opens
    09:30:00, closes 16:00:00) daylight saving is.  Null in, null out.
    """
    t = _col(ts)
    if zone != "UTC":
        t = F.from_utc_timestamp(t, zone)
    us = F.unix_micros(t)
    day = floor_div(us, MICROS_PER_DAY)
    # 1970-01-01 was a Thursday: (day + 3) mod 7 gives Monday = 0.
    weekday = F.pmod(day + 3, F.lit(7))
    tod = us - day * MICROS_PER_DAY
    return (weekday < 5) & tod.between(_time_of_day(opens), _time_of_day(closes))
