"""DuckDB SQL stating what the lexicon sentiment jobs return, used to test them."""

from tickstream.plans.alert_sql import PAIRS_CTES
from tickstream.plans.feed_sql import NEWS_CTES

# Lexicon-sum score of every decoded news record, by (partition, offset).
SCORE_CTES = """
tokens AS (
    SELECT "partition", "offset",
           unnest(regexp_extract_all(coalesce(headline, '') || '. ' || coalesce(summary, ''), '\\p{L}+')) AS token
    FROM decoded_news
),
sums AS (
    SELECT t."partition", t."offset", sum(l.valence) AS s
    FROM tokens t JOIN lexicon l ON lower(t.token) = l.word GROUP BY 1, 2
),
scores AS (
    SELECT n."partition", n."offset", n.ticker, n.headline, n.published_at, n.url, n.news_time,
           coalesce(s.s, 0) / sqrt(coalesce(s.s, 0) * coalesce(s.s, 0) + 15) AS score
    FROM decoded_news n LEFT JOIN sums s USING ("partition", "offset")
)
"""

LEXICON_SCORES_SQL = f"""
WITH {NEWS_CTES}, {SCORE_CTES}
SELECT "partition", "offset", ticker, score FROM scores
"""

SCORED_NEWS_SQL = f"""
WITH {NEWS_CTES}, {SCORE_CTES}
SELECT "partition", "offset", ticker, headline, score AS sentiment_score, published_at FROM scores
"""

DAILY_TICKER_SENTIMENT_SQL = f"""
WITH {NEWS_CTES}, {SCORE_CTES}
SELECT s.ticker, CAST(s.news_time AS DATE) AS day, count(*) AS articles, avg(s.score) AS avg_score,
       count(*) FILTER (WHERE s.score > 0) AS positive, count(*) FILTER (WHERE s.score < 0) AS negative
FROM first_news_per_url f JOIN scores s USING ("partition", "offset")
WHERE f.published_at IS NOT NULL
GROUP BY 1, 2
"""

TAGGED_PAIRS_SQL = f"""
WITH {PAIRS_CTES}, {SCORE_CTES}
SELECT p.trade_partition, p.trade_offset, p.news_partition, p.news_offset, p.ticker, p.price, p.headline,
       p.event_time, s.score AS sentiment_score
FROM pairs p JOIN scores s ON s."partition" = p.news_partition AND s."offset" = p.news_offset
"""
