"""DuckDB SQL stating what the alert and correlation jobs return, used to test them."""

from tickstream.plans.bar_sql import ANOMALY_ALERTS_SQL
from tickstream.plans.feed_sql import NEWS_CTES, TRADE_CTES

ALERT_CTES = """
alerts AS (
    SELECT alert_id, ticker, price, headline, timezone('UTC', event_time) AS event_time, alert_type
    FROM market_alerts
),
ordered AS (
    SELECT *, row_number() OVER (
        ORDER BY event_time DESC, ticker ASC NULLS LAST, alert_type ASC NULLS LAST,
                 headline ASC NULLS LAST, price ASC NULLS LAST, alert_id ASC) AS rk
    FROM alerts
),
rendered AS (
    SELECT *, '\U0001F6A8 ' || coalesce(ticker, 'None') || ' @ $'
              || coalesce(printf('%.2f', price), 'None')
              || ' - possible news-driven move: "' || coalesce(headline, 'None') || '" ('
              || strftime(event_time, '%Y-%m-%d %H:%M:%S')
              || CASE WHEN microsecond(event_time) % 1000000 <> 0
                      THEN '.' || lpad(CAST(microsecond(event_time) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
              || '+00:00)' AS message
    FROM ordered
)
"""

NEWEST_ALERT_SQL = f"""
WITH {ALERT_CTES}
SELECT alert_id, ticker, price, headline, event_time, alert_type FROM ordered WHERE rk = 1
"""

RECENT_ALERTS_SQL = f"""
WITH {ALERT_CTES}
SELECT alert_id, ticker, price, headline, event_time, alert_type,
       CAST((SELECT least(count(*), 20) FROM alerts) - rk + 1 AS INTEGER) AS position
FROM ordered WHERE rk <= 20
"""

ALERT_MESSAGES_SQL = f"WITH {ALERT_CTES} SELECT alert_id, message FROM rendered"

ALERT_PAYLOADS_SQL = f"WITH {ALERT_CTES} SELECT alert_id, json_object('text', message) AS payload FROM rendered"

NOTIFICATIONS_SQL = f"""
WITH {ALERT_CTES}
SELECT alert_id, message, json_object('text', message) AS payload FROM rendered WHERE alert_id > 0
"""

ALERT_DIGEST_SQL = f"""
WITH {ALERT_CTES}
SELECT CAST((SELECT least(count(*), 20) FROM alerts) - rk + 1 AS INTEGER) AS position,
       alert_id, ticker, price, headline, event_time, alert_type, message
FROM rendered WHERE rk <= 20
"""

ALERTS_WITHOUT_REPLAYS_SQL = f"""
WITH {ALERT_CTES}
SELECT min(alert_id) AS alert_id, ticker, price, headline, event_time, alert_type
FROM alerts GROUP BY ticker, price, headline, event_time, alert_type
"""

ALERTS_PER_DAY_SQL = f"""
WITH {ALERT_CTES}
SELECT ticker, CAST(event_time AS DATE) AS day, alert_type, count(*) AS alerts,
       count(DISTINCT event_time) AS distinct_events
FROM alerts GROUP BY ticker, CAST(event_time AS DATE), alert_type
"""

PAIRS_CTES = f"""
{TRADE_CTES},
{NEWS_CTES},
pairs AS (
    SELECT t."partition" AS trade_partition, t."offset" AS trade_offset,
           n."partition" AS news_partition, n."offset" AS news_offset,
           t.ticker, t.price, t.event_time, n.news_time, n.headline, n.summary
    FROM decoded_trades t JOIN decoded_news n
      ON t.ticker = n.ticker
     AND n.news_time BETWEEN t.event_time - INTERVAL 15 MINUTE AND t.event_time
)
"""

TRADE_NEWS_PAIRS_SQL = f"""
WITH {PAIRS_CTES}
SELECT trade_partition, trade_offset, news_partition, news_offset, ticker, event_time, news_time FROM pairs
"""

NEWS_CORRELATED_ALERTS_SQL = f"""
WITH {PAIRS_CTES}
SELECT ticker, price, headline, event_time, 'news_correlated' AS alert_type FROM pairs
"""

CLEAN_ALERTS_SQL = f"""
WITH {TRADE_CTES},
{NEWS_CTES},
clean_trades AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS rn
        FROM decoded_trades WHERE value IS NOT NULL
    ) WHERE rn = 1
)
SELECT t."partition" AS trade_partition, t."offset" AS trade_offset, n.url, t.ticker, t.price, n.headline,
       t.event_time, 'news_correlated' AS alert_type
FROM clean_trades t JOIN first_news_per_url n
  ON t.ticker = n.ticker AND n.news_time BETWEEN t.event_time - INTERVAL 15 MINUTE AND t.event_time
"""

UNION_ALERTS_SQL = f"""
({NEWS_CORRELATED_ALERTS_SQL})
UNION ALL
({ANOMALY_ALERTS_SQL})
"""
