"""Text rendering: article text for scoring, alert messages and headlines.

Numbers are printed the way Python's ``format(x, ".2f")`` prints them: two
decimals nearest the double's exact binary value, ties to even (2.675 prints
as 2.67).  Spark's ``format_number`` with an explicit ``0.00`` pattern rounds
the same way, unlike ``format_string('%.2f')``, which rounds half up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickstream.functions.time import MICROS_PER_DAY, MICROS_PER_SECOND, floor_div

ALERT_PREFIX = "\U0001F6A8 "  # the siren emoji that opens every notification


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def article_text(headline: Column | str, summary: Column | str) -> Column:
    """Headline, a full stop and a space, then summary; a null part is the empty string."""
    return F.concat(F.coalesce(_col(headline), F.lit("")), F.lit(". "), F.coalesce(_col(summary), F.lit("")))


def python_fixed2(x: Column | str) -> Column:
    """A double with two decimals as Python prints it; null prints as ``None``."""
    v = _col(x)
    return (
        F.when(v.isNull(), F.lit("None"))
        .when(F.isnan(v), F.lit("nan"))
        .when(v == float("inf"), F.lit("inf"))
        .when(v == float("-inf"), F.lit("-inf"))
        .otherwise(F.call_function("format_number", v, F.lit("0.00")))
    )


def python_utc_text(ts: Column | str) -> Column:
    """A timestamp as Python prints an aware UTC datetime.

    ``YYYY-MM-DD HH:MM:SS+00:00``, with ``.ffffff`` before the offset when
    the microseconds are non-zero.
    """
    us = F.unix_micros(_col(ts))
    day = floor_div(us, MICROS_PER_DAY)
    tod = us - day * MICROS_PER_DAY
    secs = floor_div(tod, MICROS_PER_SECOND)
    frac = tod - secs * MICROS_PER_SECOND

    def two(n: Column) -> Column:
        return F.lpad(n.cast("string"), 2, "0")

    clock = F.concat_ws(":", two(floor_div(secs, 3600)), two(floor_div(secs, 60) % 60), two(secs % 60))
    micros = F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))).otherwise(F.lit(""))
    date = F.date_from_unix_date(day.cast("int")).cast("string")
    return F.when(us.isNotNull(), F.concat(date, F.lit(" "), clock, micros, F.lit("+00:00")))


def _or_none(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("None"))


def alert_message(
    ticker: Column | str, price: Column | str, headline: Column | str, event_time: Column | str
) -> Column:
    """Notification text of an alert, the same wording for every alert type."""
    return F.concat(
        F.lit(ALERT_PREFIX),
        _or_none(_col(ticker)),
        F.lit(" @ $"),
        python_fixed2(price),
        F.lit(' - possible news-driven move: "'),
        _or_none(_col(headline)),
        F.lit('" ('),
        F.coalesce(python_utc_text(event_time), F.lit("None")),
        F.lit(")"),
    )


def anomaly_headline(move: Column | str, z: Column | str) -> Column:
    """Headline of a statistical alert: the move in percent and its z-score."""
    return F.concat(
        F.lit("Statistical anomaly: "),
        python_fixed2(move),
        F.lit("% move (z-score "),
        python_fixed2(z),
        F.lit(")"),
    )
