"""DuckDB SQL stating what the vendor-payload jobs return, used to test them."""

FRAME_TRADES_CTES = """
frames AS (SELECT DISTINCT frame_id, timezone('UTC', received_at) AS received_at, payload FROM vendor_frames),
envelopes AS (
    SELECT frame_id, received_at, payload FROM frames
    WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
      AND json_type(payload, '$.type') = 'VARCHAR' AND json_extract_string(payload, '$.type') = 'trade'
      AND json_type(payload, '$.data') = 'ARRAY'
),
elements AS (
    SELECT frame_id, received_at, CAST(g.i - 1 AS INTEGER) AS position,
           json_extract(payload, '$.data[' || (g.i - 1) || ']') AS e
    FROM envelopes, LATERAL (SELECT unnest(range(1, CAST(json_array_length(payload, '$.data') AS BIGINT) + 1)) AS i) g
),
flat AS (
    SELECT frame_id, position,
        CASE WHEN json_type(e, '$.s') = 'VARCHAR' THEN json_extract_string(e, '$.s') END AS ticker,
        CASE WHEN json_type(e, '$.p') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.p') AS DOUBLE) END AS price,
        CASE WHEN json_type(e, '$.v') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(e, '$.v') AS BIGINT) END AS volume,
        CASE WHEN json_type(e, '$.t') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(e, '$.t') AS BIGINT) END AS trade_timestamp,
        received_at
    FROM elements WHERE json_type(e) = 'OBJECT'
)
"""

FRAME_TRADES_SQL = f"WITH {FRAME_TRADES_CTES} SELECT * FROM flat"

FRAME_RECORDS_SQL = f"""
WITH {FRAME_TRADES_CTES}
SELECT frame_id, position, ticker, price, volume, trade_timestamp, epoch_us(received_at) // 1000 AS received_at,
       ticker AS key,
       json_object('ticker', ticker, 'price', price, 'volume', volume, 'trade_timestamp', trade_timestamp,
                   'received_at', epoch_us(received_at) // 1000) AS value
FROM flat WHERE ticker IN (SELECT ticker FROM watchlist)
"""

TRADES_PER_CAPTURE_WINDOW_SQL = f"""
WITH {FRAME_TRADES_CTES}
SELECT time_bucket(INTERVAL 30 SECOND, received_at, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 30 SECOND, received_at, TIMESTAMP '1970-01-01') + INTERVAL 30 SECOND AS window_end,
       count(*) AS trades, count(DISTINCT frame_id) AS frames
FROM flat GROUP BY 1, 2
"""

REPLY_ARTICLES_CTES = """
ok AS (
    SELECT response_id, ticker, timezone('UTC', requested_at) AS requested_at, body FROM news_responses
    WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
),
elements AS (
    SELECT response_id, ticker, requested_at, CAST(g.i - 1 AS INTEGER) AS position,
           json_extract(body, '$[' || (g.i - 1) || ']') AS e
    FROM ok, LATERAL (SELECT unnest(range(1, CAST(json_array_length(body) AS BIGINT) + 1)) AS i) g
),
articles AS (
    SELECT response_id, position, ticker, requested_at,
        CASE WHEN json_type(e, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(e, '$.id') AS BIGINT) END AS article_id,
        CASE WHEN json_type(e, '$.headline') = 'VARCHAR' THEN json_extract_string(e, '$.headline') END AS headline,
        CASE WHEN json_type(e, '$.summary') = 'VARCHAR' THEN json_extract_string(e, '$.summary') END AS summary,
        CASE WHEN json_type(e, '$.source') = 'VARCHAR' THEN json_extract_string(e, '$.source') END AS source,
        CASE WHEN json_type(e, '$.url') = 'VARCHAR' THEN json_extract_string(e, '$.url') END AS url,
        CASE WHEN json_type(e, '$.related') = 'VARCHAR' THEN json_extract_string(e, '$.related') END AS related,
        CASE WHEN json_type(e, '$.datetime') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(e, '$.datetime') AS BIGINT) END AS published_at
    FROM elements
),
fresh AS (
    SELECT * FROM articles
    WHERE CAST(make_timestamp(published_at * 1000000) AS DATE)
          BETWEEN CAST(requested_at AS DATE) - 1 AND CAST(requested_at AS DATE)
      AND url IS NOT NULL AND url <> ''
),
first_seen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY requested_at, response_id, position) AS rn FROM fresh
    ) WHERE rn = 1
)
"""

REPLY_ARTICLES_SQL = f"""
WITH {REPLY_ARTICLES_CTES}
SELECT response_id, position, ticker, article_id, headline, summary, source, url, related, published_at FROM articles
"""

NEW_POLL_ARTICLES_SQL = f"""
WITH {REPLY_ARTICLES_CTES}
SELECT url, ticker, headline, summary, source, published_at, epoch_us(requested_at) // 1000 AS received_at, response_id
FROM first_seen
"""

NEW_ARTICLES_PER_REPLY_SQL = f"""
WITH {REPLY_ARTICLES_CTES}
SELECT r.response_id, r.ticker, timezone('UTC', r.requested_at) AS requested_at,
       count(f.url) AS new_articles
FROM news_responses r LEFT JOIN first_seen f USING (response_id)
GROUP BY r.response_id, r.ticker, r.requested_at
"""

TOPIC_TRADES_SQL = f"SELECT key, ticker, price, volume, trade_timestamp, received_at FROM ({FRAME_RECORDS_SQL})"
