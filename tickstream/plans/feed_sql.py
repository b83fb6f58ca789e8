"""DuckDB SQL stating what the feed jobs return, used to test them.

The SQL runs over the tables registered as views under their own names and
restates each job independently of Spark: JSON values are decoded with
DuckDB's JSON functions, keeping a field only when its JSON type fits.
"""

# Decoded trade and news records (common table expressions shared by the queries below).
TRADE_CTES = """
trade_json AS (
    SELECT "partition", "offset", "timestamp", value,
           CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                THEN decode(value) ELSE '{}' END AS j,
           CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) = 'OBJECT' ELSE FALSE END AS is_object
    FROM trade_feed
),
trades AS (
    SELECT "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", value, is_object,
        CASE WHEN json_type(j, '$.ticker') = 'VARCHAR' THEN json_extract_string(j, '$.ticker') END AS ticker,
        CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
             THEN CAST(json_extract(j, '$.price') AS DOUBLE) END AS price,
        CASE WHEN json_type(j, '$.volume') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract(j, '$.volume') AS BIGINT) END AS volume,
        CASE WHEN json_type(j, '$.trade_timestamp') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract(j, '$.trade_timestamp') AS BIGINT) END AS trade_timestamp,
        CASE WHEN json_type(j, '$.received_at') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract(j, '$.received_at') AS BIGINT) END AS received_at
    FROM trade_json
),
decoded_trades AS (
    SELECT *, CASE WHEN trade_timestamp BETWEEN -62135596800000 AND 253402300799999
                   THEN epoch_ms(trade_timestamp) END AS event_time
    FROM trades
)
"""

NEWS_CTES = """
news_json AS (
    SELECT "partition", "offset", "timestamp",
           CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                THEN decode(value) ELSE '{}' END AS j
    FROM news_feed
),
news AS (
    SELECT "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
        CASE WHEN json_type(j, '$.ticker') = 'VARCHAR' THEN json_extract_string(j, '$.ticker') END AS ticker,
        CASE WHEN json_type(j, '$.headline') = 'VARCHAR' THEN json_extract_string(j, '$.headline') END AS headline,
        CASE WHEN json_type(j, '$.summary') = 'VARCHAR' THEN json_extract_string(j, '$.summary') END AS summary,
        CASE WHEN json_type(j, '$.source') = 'VARCHAR' THEN json_extract_string(j, '$.source') END AS source,
        CASE WHEN json_type(j, '$.url') = 'VARCHAR' THEN json_extract_string(j, '$.url') END AS url,
        CASE WHEN json_type(j, '$.published_at') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract(j, '$.published_at') AS BIGINT) END AS published_at,
        CASE WHEN json_type(j, '$.received_at') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract(j, '$.received_at') AS BIGINT) END AS received_at
    FROM news_json
),
decoded_news AS (
    SELECT *, CASE WHEN published_at BETWEEN -62135596800 AND 253402300799
                   THEN make_timestamp(published_at * 1000000) END AS news_time
    FROM news
),
first_news_per_url AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY url ORDER BY received_at ASC NULLS LAST, "partition", "offset") AS rn
        FROM decoded_news WHERE url IS NOT NULL AND url <> ''
    ) WHERE rn = 1
)
"""

DECODED_TRADES_SQL = f"""
WITH {TRADE_CTES}
SELECT "partition", "offset", ticker, price, volume, trade_timestamp, received_at, event_time
FROM decoded_trades
"""

DECODED_NEWS_SQL = f"""
WITH {NEWS_CTES}
SELECT "partition", "offset", ticker, headline, summary, source, url, published_at, received_at, news_time
FROM decoded_news
"""

BASKET_TRADES_SQL = f"""
WITH {TRADE_CTES}
SELECT "partition", "offset", ticker, price, volume, trade_timestamp
FROM decoded_trades WHERE ticker IN (SELECT ticker FROM watchlist)
"""

VALID_URL_NEWS_SQL = f"""
WITH {NEWS_CTES}
SELECT "partition", "offset", ticker, url, published_at
FROM decoded_news WHERE url IS NOT NULL AND url <> ''
"""

NEWS_LOOKBACK_SQL = f"""
WITH {NEWS_CTES}
SELECT "partition", "offset", ticker, url, published_at
FROM decoded_news
WHERE CAST(news_time AS DATE) BETWEEN DATE '2026-03-02' AND DATE '2026-03-03'
"""

MARKET_HOURS_FLAG_SQL = f"""
WITH {TRADE_CTES}
SELECT "partition", "offset", event_time,
       CASE WHEN event_time IS NULL THEN NULL
            ELSE isodow(event_time) <= 5
                 AND CAST(event_time AS TIME) BETWEEN TIME '13:30:00' AND TIME '20:00:00' END AS in_market_hours
FROM decoded_trades
"""

ENCODED_TRADES_SQL = f"""
WITH {TRADE_CTES}
SELECT "partition", "offset", ticker AS key,
       CAST(json_object('ticker', ticker, 'price', price, 'volume', volume,
                        'trade_timestamp', trade_timestamp, 'received_at', received_at) AS VARCHAR) AS value
FROM decoded_trades
"""

QUARANTINE_SQL = f"""
WITH {TRADE_CTES}
SELECT "partition", "offset", reason IS NULL AS valid, reason FROM (
    SELECT t."partition", t."offset",
        CASE WHEN t.value IS NULL THEN 'null_value'
             WHEN NOT t.is_object THEN 'unparseable'
             WHEN ticker IS NULL OR price IS NULL OR volume IS NULL OR trade_timestamp IS NULL
                  OR received_at IS NULL THEN 'null_field' END AS reason
    FROM decoded_trades t
)
"""

RETRIED_TRADES_SQL = """
WITH ranked AS (
    SELECT "partition", "offset",
           first_value("partition") OVER w AS original_partition,
           first_value("offset") OVER w AS original_offset
    FROM trade_feed WHERE value IS NOT NULL
    WINDOW w AS (PARTITION BY value ORDER BY "timestamp", "partition", "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT * FROM ranked WHERE NOT ("partition" = original_partition AND "offset" = original_offset)
"""

FIRST_TRADE_PER_VALUE_SQL = f"""
WITH {TRADE_CTES}
SELECT "partition", "offset", ticker, price, volume, trade_timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS rn
    FROM decoded_trades WHERE value IS NOT NULL
) WHERE rn = 1
"""

FIRST_NEWS_PER_URL_SQL = f"""
WITH {NEWS_CTES}
SELECT url, "partition", "offset", ticker, published_at, received_at FROM first_news_per_url
"""

FIRST_NEWS_PER_TICKER_URL_SQL = f"""
WITH {NEWS_CTES}
SELECT ticker, url, "partition", "offset", published_at, received_at FROM (
    SELECT *, row_number() OVER (
        PARTITION BY ticker, url ORDER BY received_at ASC NULLS LAST, "partition", "offset") AS rn
    FROM decoded_news WHERE url IS NOT NULL AND url <> '' AND ticker IS NOT NULL
) WHERE rn = 1
"""

ARTICLE_TEXT_SQL = f"""
WITH {NEWS_CTES}
SELECT "partition", "offset", coalesce(headline, '') || '. ' || coalesce(summary, '') AS text FROM decoded_news
"""

TRADES_PER_RECEIPT_WINDOW_SQL = f"""
WITH {TRADE_CTES}
SELECT make_timestamp(w) AS window_start, make_timestamp(w + 30000000) AS window_end, count(*) AS trades
FROM (SELECT received_at * 1000 - ((received_at * 1000) % 30000000 + 30000000) % 30000000 AS w
      FROM decoded_trades WHERE received_at IS NOT NULL)
GROUP BY w
"""

MARKET_HOURS_SUMMARY_SQL = f"""
WITH {TRADE_CTES},
flagged AS (
    SELECT *, isodow(event_time) <= 5
              AND CAST(event_time AS TIME) BETWEEN TIME '13:30:00' AND TIME '20:00:00' AS inside
    FROM decoded_trades WHERE ticker IS NOT NULL AND event_time IS NOT NULL
)
SELECT ticker, CAST(event_time AS DATE) AS day, count(*) AS trades,
       count(*) FILTER (WHERE NOT inside) AS outside_hours,
       CAST(sum(volume) FILTER (WHERE inside) AS BIGINT) AS volume
FROM flagged GROUP BY ticker, CAST(event_time AS DATE)
"""

ARTICLES_PER_TICKER_HOUR_SQL = f"""
WITH {NEWS_CTES}
SELECT ticker, date_trunc('hour', news_time) AS hour, count(*) AS articles
FROM first_news_per_url WHERE published_at IS NOT NULL
GROUP BY ticker, date_trunc('hour', news_time)
"""

LATE_TRADES_SQL = f"""
WITH {TRADE_CTES},
ordered AS (
    SELECT ticker, event_time,
           max(event_time) OVER (ORDER BY "timestamp", "partition", "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 MINUTE AS mark,
           time_bucket(INTERVAL 1 MINUTE, event_time, TIMESTAMP '1970-01-01') + INTERVAL 1 MINUTE AS window_end
    FROM decoded_trades WHERE ticker IS NOT NULL AND event_time IS NOT NULL
)
SELECT ticker, count(*) AS trades,
       count(*) FILTER (WHERE window_end <= mark) AS late_trades,
       max(CAST((epoch_us(mark) - epoch_us(window_end)) / 1000 AS BIGINT)) FILTER (WHERE window_end <= mark)
           AS max_delay_ms
FROM ordered GROUP BY ticker
"""

LATE_NEWS_SQL = f"""
WITH {NEWS_CTES},
ordered AS (
    SELECT source, news_time,
           max(news_time) OVER (ORDER BY "timestamp", "partition", "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 20 MINUTE AS mark
    FROM decoded_news WHERE news_time IS NOT NULL
)
SELECT source, count(*) AS records, count(*) FILTER (WHERE news_time < mark) AS late_records
FROM ordered GROUP BY source
"""
