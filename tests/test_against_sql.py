"""Every job with an SQL statement of its result, run on Spark and on DuckDB over sf0.01."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows, duckdb_for
from tests.conftest import tables_dir
from tickstream.plans import (
    alert_sql,
    alerts,
    bar_sql,
    bars,
    feed_sql,
    feeds,
)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    root = tables_dir(request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no {request.param} tables")
    c = duckdb_for(root)
    yield root, c
    c.close()


ZONE_SENSITIVE = [
    (feeds.market_hours_summary, feed_sql.MARKET_HOURS_SUMMARY_SQL),
    (feeds.news_per_ticker_hour, feed_sql.ARTICLES_PER_TICKER_HOUR_SQL),
    (feeds.filter_news_lookback, feed_sql.NEWS_LOOKBACK_SQL),
    (alerts.alert_counts_daily, alert_sql.ALERTS_PER_DAY_SQL),
    (alerts.format_alert_messages, alert_sql.ALERT_MESSAGES_SQL),
    (bars.ohlcv_five_minute_bars, bar_sql.FIVE_MINUTE_BARS_SQL),
]


@pytest.mark.parametrize("job,sql", ZONE_SENSITIVE, ids=[c[0].__name__ for c in ZONE_SENSITIVE])
def test_results_do_not_depend_on_session_zone(spark, sf001, job, sql):
    con = duckdb_for(sf001)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same_rows(job(spark, sf001), con, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
