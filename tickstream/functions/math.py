"""Move arithmetic for bars and anomaly scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct_move(open_: Column | str, close: Column | str) -> Column:
    """Change from ``open_`` to ``close`` as a percentage of the open.

    Null when the open is 0 or null or the close is null.
    """
    o, c = _col(open_), _col(close)
    return F.when(o != 0, (c - o) / o * 100)


def z_score(x: Column | str, mean: Column | str, sd: Column | str) -> Column:
    """Distance of ``x`` from ``mean`` in standard deviations; null when ``sd`` is 0 or null."""
    d = _col(sd)
    return F.when(d != 0, (_col(x) - _col(mean)) / d)
