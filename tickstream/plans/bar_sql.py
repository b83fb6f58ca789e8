"""DuckDB SQL stating what the bar and anomaly jobs return, used to test them."""

from tickstream.plans.feed_sql import TRADE_CTES


def _bars_sql(width_us: int, where: str = "TRUE") -> str:
    """OHLCV bars of ``width_us`` microseconds over decoded trades passing ``where``."""
    return f"""
WITH {TRADE_CTES},
kept AS (
    SELECT *, epoch_us(event_time) - (epoch_us(event_time) % {width_us} + {width_us}) % {width_us} AS w
    FROM decoded_trades WHERE ticker IS NOT NULL AND event_time IS NOT NULL AND ({where})
)
SELECT ticker, make_timestamp(w) AS window_start, make_timestamp(w + {width_us}) AS window_end,
       (list(price ORDER BY event_time, "partition", "offset"))[1] AS open,
       max(price) AS high, min(price) AS low,
       (list(price ORDER BY event_time DESC, "partition" DESC, "offset" DESC))[1] AS close,
       CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS trade_count
FROM kept GROUP BY ticker, w
"""


MINUTE_BARS_SQL = _bars_sql(60_000_000)
FIVE_MINUTE_BARS_SQL = _bars_sql(300_000_000)
REGULAR_SESSION_BARS_SQL = _bars_sql(
    60_000_000,
    "isodow(event_time) <= 5 AND CAST(event_time AS TIME) BETWEEN TIME '13:30:00' AND TIME '20:00:00'",
)
WATCHLIST_BARS_SQL = _bars_sql(60_000_000, "ticker IN (SELECT ticker FROM watchlist)")

BAR_PRICE_STDDEV_SQL = f"""
WITH {TRADE_CTES}
SELECT ticker, time_bucket(INTERVAL 1 MINUTE, event_time, TIMESTAMP '1970-01-01') AS window_start,
       count(price) AS n_prices, stddev_samp(price) AS price_stddev
FROM decoded_trades WHERE ticker IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
"""

# Stored bars with their percentage move; timestamps as UTC wall clock.
BAR_CTES = """
bars AS (
    SELECT ticker, timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end,
           open, high, low, close, total_volume, trade_count, timezone('UTC', updated_at) AS updated_at,
           CASE WHEN open <> 0 THEN (close - open) / open * 100 END AS pct_move
    FROM minute_bars
)
"""

BAR_MOVES_SQL = f"WITH {BAR_CTES} SELECT ticker, window_start, pct_move FROM bars"

LATEST_BAR_SQL = f"""
WITH {BAR_CTES}
SELECT ticker, window_start, close, pct_move FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY window_start DESC) AS rn FROM bars
) WHERE rn = 1
"""

BAR_SNAPSHOT_SQL = f"""
WITH {BAR_CTES}
SELECT ticker, window_start, window_end, open, high, low, close, total_volume, trade_count, updated_at
FROM bars WHERE window_start >= TIMESTAMP '2026-03-02 13:05:00' AND window_start < TIMESTAMP '2026-03-02 13:40:00'
"""

FIVE_MINUTE_CHANGE_SQL = f"""
WITH {BAR_CTES}
SELECT b.ticker, b.window_start, b.close, p.close AS prior_close,
       CASE WHEN p.close <> 0 THEN (b.close - p.close) / p.close * 100 END AS pct_change
FROM bars b LEFT JOIN bars p ON p.ticker = b.ticker AND p.window_start = b.window_start - INTERVAL 5 MINUTE
"""


def _at(as_of: str) -> str:
    """Latest bar and baseline of every ticker at one evaluation time."""
    return f"""
{BAR_CTES},
recent AS (
    SELECT * FROM bars WHERE window_start >= TIMESTAMP '{as_of}' - INTERVAL 35 MINUTE
                         AND window_start < TIMESTAMP '{as_of}'
),
stats AS (
    SELECT ticker, count(pct_move) AS n_moves, avg(pct_move) AS avg_move, stddev_samp(pct_move) AS stddev_move
    FROM recent WHERE window_start < TIMESTAMP '{as_of}' - INTERVAL 1 MINUTE GROUP BY ticker
),
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY window_start DESC) AS rn FROM recent)
    WHERE rn = 1
),
scored AS (
    SELECT l.ticker, l.window_start, l.close, l.pct_move, s.avg_move, s.stddev_move,
           CASE WHEN s.stddev_move <> 0 THEN (l.pct_move - s.avg_move) / s.stddev_move END AS z_score
    FROM latest l JOIN stats s USING (ticker)
)
"""


AS_OF = "2026-03-02 13:40:00"

MOVE_BASELINE_SQL = f"WITH {_at(AS_OF)} SELECT ticker, n_moves, avg_move, stddev_move FROM stats"

LATEST_ZSCORES_SQL = f"""
WITH {_at(AS_OF)}
SELECT *, coalesce(stddev_move > 0 AND abs(z_score) > 2, FALSE) AS is_anomaly FROM scored
"""

ANOMALY_ALERTS_SQL = f"""
WITH {_at(AS_OF)}
SELECT ticker, close AS price,
       'Statistical anomaly: ' || printf('%.2f', pct_move) || '% move (z-score ' || printf('%.2f', z_score) || ')'
           AS headline,
       TIMESTAMP '{AS_OF}' AS event_time, 'statistical_anomaly' AS alert_type
FROM scored WHERE stddev_move > 0 AND abs(z_score) > 2
"""


def _backfill(bars_cte: str) -> str:
    return f"""
{bars_cte},
framed AS (
    SELECT ticker, window_start, close, pct_move,
           avg(pct_move) OVER w AS avg_move, stddev_samp(pct_move) OVER w AS stddev_move
    FROM bars
    WINDOW w AS (PARTITION BY ticker ORDER BY window_start
                 RANGE BETWEEN INTERVAL 34 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
),
scored AS (
    SELECT *, CASE WHEN stddev_move <> 0 THEN (pct_move - avg_move) / stddev_move END AS z_score FROM framed
)
"""


BAR_BACKFILL_SQL = f"""
WITH {_backfill(BAR_CTES)}
SELECT *, coalesce(stddev_move > 0 AND abs(z_score) > 2, FALSE) AS is_anomaly FROM scored
"""

FEED_BACKFILL_SQL = f"""
WITH {_backfill("bars AS (SELECT *, CASE WHEN open <> 0 THEN (close - open) / open * 100 END AS pct_move FROM (" + MINUTE_BARS_SQL + "))")}
SELECT ticker, window_start, close, pct_move, avg_move, stddev_move, z_score
FROM scored WHERE stddev_move > 0 AND abs(z_score) > 2
"""

# Brute force: evaluate the check at every whole minute of the table's span.
PERIODIC_ALERTS_SQL = f"""
WITH {BAR_CTES},
span AS (SELECT min(window_start) AS lo, max(window_end) AS hi FROM bars),
grid AS (
    SELECT unnest(generate_series(
        time_bucket(INTERVAL 1 MINUTE, lo, TIMESTAMP '1970-01-01')
            + CASE WHEN lo = time_bucket(INTERVAL 1 MINUTE, lo, TIMESTAMP '1970-01-01')
                   THEN INTERVAL 0 MINUTE ELSE INTERVAL 1 MINUTE END,
        hi, INTERVAL 1 MINUTE)) AS as_of FROM span
),
recent AS (
    SELECT g.as_of, b.* FROM grid g JOIN bars b
      ON b.window_start >= g.as_of - INTERVAL 35 MINUTE AND b.window_start < g.as_of
),
stats AS (
    SELECT as_of, ticker, avg(pct_move) AS avg_move, stddev_samp(pct_move) AS stddev_move
    FROM recent WHERE window_start < as_of - INTERVAL 1 MINUTE GROUP BY as_of, ticker
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY as_of, ticker ORDER BY window_start DESC) AS rn FROM recent)
    WHERE rn = 1
),
flagged AS (
    SELECT l.as_of, l.ticker, l.window_start, l.close, l.pct_move,
           (l.pct_move - s.avg_move) / s.stddev_move AS z_score
    FROM latest l JOIN stats s USING (as_of, ticker)
    WHERE s.stddev_move > 0 AND abs((l.pct_move - s.avg_move) / s.stddev_move) > 2
),
first_flag AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, window_start ORDER BY as_of) AS rn FROM flagged)
    WHERE rn = 1
)
SELECT ticker, window_start, close AS price,
       'Statistical anomaly: ' || printf('%.2f', pct_move) || '% move (z-score ' || printf('%.2f', z_score) || ')'
           AS headline,
       as_of AS event_time, 'statistical_anomaly' AS alert_type
FROM first_flag
"""
