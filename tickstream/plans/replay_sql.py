"""DuckDB SQL stating what the hourly replays return, used to test them."""

from tickstream.plans.bar_sql import MINUTE_BARS_SQL
from tickstream.plans.feed_sql import NEWS_CTES, TRADE_CTES

# Trades by hour, each hour with the watermark that earlier hours set and the one that it leaves.
_BAR_RUN = f"""
{TRADE_CTES},
timed AS (SELECT *, date_trunc('hour', "timestamp") AS hour, date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end FROM decoded_trades),
hours AS (
    SELECT hour, row_number() OVER (ORDER BY hour) AS batch,
           max(latest) OVER (ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 MINUTE AS watermark,
           max(latest) OVER (ORDER BY hour) - INTERVAL 2 MINUTE AS next_watermark
    FROM (SELECT hour, max(event_time) FILTER (WHERE ticker IS NOT NULL) AS latest FROM timed GROUP BY hour)
),
usable AS (
    SELECT t.*, h.batch, coalesce(t.window_end <= h.watermark, FALSE) AS late
    FROM timed t JOIN hours h USING (hour) WHERE ticker IS NOT NULL AND event_time IS NOT NULL
),
written AS (SELECT DISTINCT batch, ticker, window_end FROM usable WHERE NOT late),
versions AS (
    SELECT w.batch, w.ticker, w.window_end - INTERVAL 1 MINUTE AS window_start, w.window_end,
           (list(u.price ORDER BY u.event_time, u."partition", u."offset"))[1] AS open, max(u.price) AS high, min(u.price) AS low,
           (list(u.price ORDER BY u.event_time DESC, u."partition" DESC, u."offset" DESC))[1] AS close,
           CAST(sum(u.volume) AS BIGINT) AS total_volume, count(*) AS trade_count
    FROM written w JOIN usable u ON u.ticker = w.ticker AND u.window_end = w.window_end AND u.batch <= w.batch AND NOT u.late
    GROUP BY w.batch, w.ticker, w.window_end
),
stored AS (
    SELECT 0 AS batch, ticker, timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end,
           open, high, low, close, total_volume, trade_count FROM minute_bars
)
"""

BAR_VERSIONS_SQL = f"""
WITH {_BAR_RUN}
SELECT *, FALSE AS closed FROM stored
UNION ALL
SELECT v.*, coalesce(v.window_end <= h.next_watermark, FALSE) AS closed FROM versions v JOIN hours h USING (batch)
"""

REPAIRED_BARS_SQL = f"""
WITH {_BAR_RUN},
lost AS (SELECT ticker, window_end, count(*) AS lost_trades FROM usable WHERE late GROUP BY ALL),
live AS (
    SELECT * FROM (SELECT * FROM stored UNION ALL SELECT * FROM versions)
    QUALIFY row_number() OVER (PARTITION BY ticker, window_start ORDER BY batch DESC) = 1
)
SELECT b.*, l.lost_trades, v.close AS live_close, v.trade_count AS live_trade_count
FROM ({MINUTE_BARS_SQL}) b JOIN lost l USING (ticker, window_end) LEFT JOIN live v ON v.ticker = b.ticker AND v.window_start = b.window_start
"""

PACED_ALERTS_SQL = f"""
WITH {TRADE_CTES}, {NEWS_CTES},
arrivals AS (
    SELECT date_trunc('hour', "timestamp") AS hour, CASE WHEN ticker IS NOT NULL THEN event_time END AS traded, NULL AS published FROM decoded_trades
    UNION ALL
    SELECT date_trunc('hour', "timestamp"), NULL, CASE WHEN ticker IS NOT NULL THEN news_time END FROM decoded_news
),
hours AS (
    SELECT hour, row_number() OVER w AS batch,
           max(traded) OVER earlier - INTERVAL 2 MINUTE AS by_trades, max(published) OVER earlier - INTERVAL 20 MINUTE AS by_news
    FROM (SELECT hour, max(traded) AS traded, max(published) AS published FROM arrivals GROUP BY hour)
    WINDOW w AS (ORDER BY hour), earlier AS (ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
marks AS (SELECT hour, batch, CASE WHEN by_trades IS NOT NULL AND by_news IS NOT NULL THEN least(by_trades, by_news) END AS watermark FROM hours),
kept_trades AS (SELECT t.*, m.batch FROM decoded_trades t JOIN marks m ON m.hour = date_trunc('hour', t."timestamp") WHERE watermark IS NULL OR event_time > watermark),
kept_news AS (SELECT n.*, m.batch FROM decoded_news n JOIN marks m ON m.hour = date_trunc('hour', n."timestamp") WHERE watermark IS NULL OR news_time > watermark)
SELECT CAST(greatest(t.batch, n.batch) AS INTEGER) AS batch, t."partition" AS trade_partition, t."offset" AS trade_offset,
       n."partition" AS news_partition, n."offset" AS news_offset, t.ticker, t.price, n.headline, t.event_time, 'news_correlated' AS alert_type
FROM kept_trades t JOIN kept_news n ON t.ticker = n.ticker AND n.news_time BETWEEN t.event_time - INTERVAL 15 MINUTE AND t.event_time
"""
