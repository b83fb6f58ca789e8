"""DuckDB SQL stating what the studies over both feeds return, used to test them."""

from tickstream.plans.alert_sql import CLEAN_ALERTS_SQL
from tickstream.plans.bar_sql import FEED_BACKFILL_SQL, MINUTE_BARS_SQL
from tickstream.plans.board_sql import PRICE_IMPACT_SQL
from tickstream.plans.feed_sql import NEWS_CTES, TRADE_CTES
from tickstream.plans.sentiment_sql import SCORE_CTES

_PRICED = """
priced AS (
    SELECT * FROM (
        SELECT * FROM decoded_trades WHERE value IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") = 1
    ) WHERE ticker IS NOT NULL AND price IS NOT NULL AND event_time IS NOT NULL
)
"""

MOVE_ALERTS_SQL = f"""
WITH {TRADE_CTES}, {NEWS_CTES}, {SCORE_CTES}, {_PRICED},
compared AS (
    SELECT t."partition", t."offset", t.ticker, t.price, t.event_time, arg_max(p.price, (p.event_time, p."partition", p."offset")) AS prior_price
    FROM priced t JOIN priced p ON p.ticker = t.ticker AND p.event_time BETWEEN t.event_time - INTERVAL 10 MINUTE AND t.event_time - INTERVAL 5 MINUTE
    GROUP BY ALL
),
moved AS (SELECT *, round((price - prior_price) / prior_price * 100, 6) AS pct_change FROM compared WHERE prior_price <> 0)
SELECT n.url, m."partition" AS trade_partition, m."offset" AS trade_offset, m.ticker, m.price, m.prior_price, m.pct_change,
       n.headline, s.score AS sentiment_score, m.event_time, 'news_correlated' AS alert_type
FROM first_news_per_url n JOIN scores s USING ("partition", "offset")
JOIN moved m ON m.ticker = n.ticker AND m.event_time BETWEEN n.news_time AND n.news_time + INTERVAL 15 MINUTE AND abs(m.pct_change) >= 0.5
QUALIFY row_number() OVER (PARTITION BY n.url ORDER BY m.event_time, m."partition", m."offset") = 1
"""

EPISODES_SQL = f"""
WITH both_kinds AS (
    SELECT ticker, event_time, price, url, headline, trade_partition, trade_offset, NULL AS z FROM ({CLEAN_ALERTS_SQL})
    UNION ALL
    SELECT ticker, window_start + INTERVAL 1 MINUTE, close, NULL, NULL, NULL, NULL, abs(z_score) FROM ({FEED_BACKFILL_SQL})
),
paused AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER (PARTITION BY ticker ORDER BY event_time) + INTERVAL 15 MINUTE, TRUE) AS opens FROM both_kinds
),
numbered AS (
    SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY ticker ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS episode FROM paused
)
SELECT ticker, min(event_time) AS started_at, max(event_time) AS ended_at, count(url) AS news_alerts, count(*) - count(url) AS anomalies,
       count(DISTINCT url) AS articles, min(price) AS low_price, max(price) AS high_price, max(z) AS max_abs_z,
       (list(headline ORDER BY event_time, trade_partition, trade_offset, url) FILTER (WHERE url IS NOT NULL))[1] AS headline
FROM numbered GROUP BY ticker, episode
"""

BACKTEST_SQL = f"""
WITH {TRADE_CTES}, {_PRICED},
moments AS (
    SELECT ticker, coalesce(alert_type, 'news_correlated') AS alert_type, timezone('UTC', event_time) AS t
    FROM (SELECT DISTINCT ticker, price, headline, event_time, alert_type FROM market_alerts)
    UNION ALL SELECT ticker, NULL, window_end FROM ({MINUTE_BARS_SQL})
),
asked AS (
    SELECT DISTINCT ticker, t + to_minutes(m) AS t FROM moments, (SELECT unnest([0, 5, 15, 60]) AS m)
),
prices AS (
    SELECT a.ticker, a.t, arg_max(p.price, (p.event_time, p."partition", p."offset")) AS price
    FROM asked a JOIN priced p ON p.ticker = a.ticker AND p.event_time BETWEEN a.t - INTERVAL 15 MINUTE AND a.t GROUP BY ALL
),
moves AS (
    SELECT m.ticker, m.alert_type, h.horizon, CASE WHEN p.price <> 0 THEN abs((q.price - p.price) / p.price) * 100 END AS move
    FROM moments m CROSS JOIN (SELECT unnest([5, 15, 60]) AS horizon) h
    LEFT JOIN prices p ON p.ticker = m.ticker AND p.t = m.t
    LEFT JOIN prices q ON q.ticker = m.ticker AND q.t = m.t + to_minutes(h.horizon)
),
usual AS (SELECT ticker, horizon, avg(move) AS usual_move FROM moves WHERE alert_type IS NULL GROUP BY ALL)
SELECT m.ticker, m.alert_type, m.horizon AS horizon_minutes, count(*) AS alerts, count(m.move) AS measured, avg(m.move) AS alert_move, u.usual_move
FROM moves m LEFT JOIN usual u ON u.ticker = m.ticker AND u.horizon = m.horizon WHERE m.alert_type IS NOT NULL GROUP BY ALL
"""

REACTION_WORDS_SQL = f"""
WITH {NEWS_CTES},
moved AS (SELECT url, pct_move > 0 AS up FROM ({PRICE_IMPACT_SQL}) WHERE pct_move <> 0),
words AS (
    SELECT DISTINCT n.url, m.up, lower(unnest(regexp_extract_all(coalesce(n.headline, '') || '. ' || coalesce(n.summary, ''), '\\p{{L}}+'))) AS word
    FROM first_news_per_url n JOIN moved m USING (url)
),
counted AS (SELECT word, count(*) FILTER (WHERE up) AS u, count(*) FILTER (WHERE NOT up) AS d FROM words GROUP BY word)
SELECT c.word, c.u AS up_articles, c.d AS down_articles,
       ln((c.u + 1) / ((SELECT count(*) FROM moved WHERE up) + 2)) - ln((c.d + 1) / ((SELECT count(*) FROM moved WHERE NOT up) + 2)) AS weight, l.valence
FROM counted c LEFT JOIN lexicon l USING (word)
"""

COMOVEMENT_SQL = f"""
WITH moves AS (SELECT ticker, window_start, (close - open) / open * 100 AS m FROM ({MINUTE_BARS_SQL}) WHERE open <> 0 AND close IS NOT NULL)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS minutes,
       CASE WHEN min(a.m) < max(a.m) AND min(b.m) < max(b.m) THEN corr(a.m, b.m) END AS correlation,
       avg(CASE WHEN a.m * b.m > 0 THEN 1.0 ELSE 0 END) AS same_direction
FROM moves a JOIN moves b ON a.window_start = b.window_start AND a.ticker < b.ticker
GROUP BY ALL HAVING count(*) >= 30
"""
