"""DuckDB SQL stating what the board and impact jobs return, used to test them."""

from tickstream.plans.feed_sql import NEWS_CTES, TRADE_CTES
from tickstream.plans.sentiment_sql import SCORE_CTES

_CLEAN_TRADES = """
clean_trades AS (
    SELECT * FROM decoded_trades WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") = 1
)
"""


def _last_price(condition: str) -> str:
    """The price of the last trade of article ``a``'s ticker that meets the condition."""
    return f"""
    SELECT a.url, arg_max(t.price, (t.event_time, t."partition", t."offset")) AS price
    FROM articles a JOIN clean_trades t ON t.ticker = a.ticker AND t.price IS NOT NULL AND {condition}
    GROUP BY a.url
    """


PRICE_IMPACT_SQL = f"""
WITH {TRADE_CTES}, {NEWS_CTES}, {SCORE_CTES}, {_CLEAN_TRADES},
articles AS (
    SELECT f.url, f.ticker, f.news_time, s.score
    FROM first_news_per_url f JOIN scores s USING ("partition", "offset")
    WHERE f.ticker IS NOT NULL AND f.news_time IS NOT NULL
),
before AS ({_last_price("t.event_time BETWEEN a.news_time - INTERVAL 15 MINUTE AND a.news_time")}),
after AS ({_last_price("t.event_time > a.news_time AND t.event_time <= a.news_time + INTERVAL 15 MINUTE")})
SELECT a.url, a.ticker, a.news_time, a.score AS sentiment_score, b.price AS price_before, c.price AS price_after,
       CASE WHEN b.price <> 0 THEN (c.price - b.price) / b.price * 100 END AS pct_move
FROM articles a LEFT JOIN before b USING (url) LEFT JOIN after c USING (url)
"""

DAY_BOARD_SQL = f"""
WITH {TRADE_CTES}, {NEWS_CTES}, {SCORE_CTES}, {_CLEAN_TRADES},
prices AS (
    SELECT ticker, count(*) AS trades, sum(volume) AS volume,
           arg_min(price, (trade_timestamp, "partition", "offset")) FILTER (WHERE price IS NOT NULL) AS first_price,
           arg_max(price, (trade_timestamp, "partition", "offset")) FILTER (WHERE price IS NOT NULL) AS last_price
    FROM clean_trades WHERE CAST(event_time AS DATE) = DATE '2026-03-02' GROUP BY ticker
),
articles AS (
    SELECT * FROM decoded_news WHERE url <> '' AND ticker IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, url ORDER BY received_at NULLS LAST, "partition", "offset") = 1
),
stories AS (
    SELECT a.ticker, count(*) AS articles, avg(s.score) AS avg_sentiment,
           last(a.headline ORDER BY a.published_at, a."partition", a."offset") AS latest_headline
    FROM articles a JOIN scores s USING ("partition", "offset")
    WHERE CAST(a.news_time AS DATE) = DATE '2026-03-02' GROUP BY a.ticker
),
warned AS (
    SELECT ticker, count(*) AS alerts FROM (
        SELECT DISTINCT ticker, price, headline, event_time, alert_type FROM market_alerts
        WHERE CAST(timezone('UTC', event_time) AS DATE) = DATE '2026-03-02'
    ) GROUP BY ticker
)
SELECT w.ticker, w.company, coalesce(p.trades, 0) AS trades, CAST(p.volume AS BIGINT) AS volume, p.first_price, p.last_price,
       CASE WHEN p.first_price <> 0 THEN (p.last_price - p.first_price) / p.first_price * 100 END AS pct_change,
       coalesce(s.articles, 0) AS articles, s.avg_sentiment, s.latest_headline, coalesce(a.alerts, 0) AS alerts
FROM watchlist w LEFT JOIN prices p USING (ticker) LEFT JOIN stories s USING (ticker) LEFT JOIN warned a USING (ticker)
"""
