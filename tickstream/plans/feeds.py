"""Jobs over the trade and news topics: decoding, filters, dedup and feed audits.

Each job takes the folder holding the tables and returns a DataFrame; it
reads only the columns and rows it needs, and Catalyst pushes the rest of
the projection into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions.json import encode_json
from tickstream.functions.text import article_text as article_text_col
from tickstream.functions.time import epoch_ms_to_time
from tickstream.operators import audits, dedup, filters
from tickstream.sources.decode import TRADE_FIELDS, decode_news_records, decode_trade_records
from tickstream.session import new_work_dir
from tickstream.sinks.tables import staging_overwrite
from tickstream.sources.tables import read_feed, read_watchlist

TRADES = "trade_feed"
NEWS = "news_feed"


def trades(spark: SparkSession, root: str) -> DataFrame:
    """Decoded trades of the trade topic, one row per record."""
    return decode_trade_records(read_feed(spark, root, TRADES))


def news(spark: SparkSession, root: str) -> DataFrame:
    """Decoded articles of the news topic, one row per record."""
    return decode_news_records(read_feed(spark, root, NEWS))


def decode_trade_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Every trade record decoded into typed fields and an event time."""
    return trades(spark, root)


def decode_news_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Every news record decoded into typed fields and a publication time."""
    return news(spark, root)


def filter_basket(spark: SparkSession, root: str) -> DataFrame:
    """Decoded trades whose ticker is on the watchlist (exact match)."""
    kept = filters.filter_basket(trades(spark, root), read_watchlist(spark, root))
    return kept.select("partition", "offset", "ticker", "price", "volume", "trade_timestamp")


def filter_valid_url(spark: SparkSession, root: str) -> DataFrame:
    """Decoded news with a URL that is neither null nor empty."""
    return filters.filter_valid_url(news(spark, root)).select("partition", "offset", "ticker", "url", "published_at")


def filter_news_lookback(spark: SparkSession, root: str, as_of: dt.date | str = "2026-03-03") -> DataFrame:
    """Decoded news published on ``as_of`` (a UTC date) or the day before."""
    kept = filters.filter_news_lookback(news(spark, root), as_of)
    return kept.select("partition", "offset", "ticker", "url", "published_at")


def market_hours_flag(spark: SparkSession, root: str) -> DataFrame:
    """Each decoded trade flagged inside or outside regular US market hours (fixed in UTC)."""
    flagged = filters.flag_market_hours(trades(spark, root))
    return flagged.select("partition", "offset", "event_time", "in_market_hours")


def encode_trade_records(spark: SparkSession, root: str) -> DataFrame:
    """Decoded trades re-encoded as keyed JSON records, null fields kept."""
    return trades(spark, root).select(
        "partition", "offset", F.col("ticker").alias("key"), encode_json(*TRADE_FIELDS).alias("value")
    )


def trade_record_quarantine(
    spark: SparkSession, root: str, clean_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Every trade record, valid or with the first reason it cannot be used.

    Valid records are written decoded to the clean table and the others,
    raw value kept, to the quarantine table; both writes come from one
    staged copy of the judged records.  Returns (partition, offset, valid,
    reason) for every record.
    """
    work = new_work_dir(spark, "trade-quarantine")
    decoded = decode_trade_records(
        read_feed(spark, root, TRADES), keep=("partition", "offset", "timestamp", "key", "value")
    )
    reason = audits.quarantine_reason(F.col("value"), [F.col(c) for c in TRADE_FIELDS])
    judged = staging_overwrite(decoded.withColumn("reason", reason), f"{work}/judged")
    clean = judged.where(F.col("reason").isNull()).drop("reason", "key", "value")
    clean.write.mode("errorifexists").parquet(clean_path or f"{work}/clean")
    held = judged.where(F.col("reason").isNotNull()).select("partition", "offset", "timestamp", "key", "value", "reason")
    held.write.mode("errorifexists").parquet(quarantine_path or f"{work}/quarantine")
    return judged.select("partition", "offset", F.col("reason").isNull().alias("valid"), "reason")


def trade_retry_audit(spark: SparkSession, root: str) -> DataFrame:
    """Records repeating an earlier record's exact value, each naming its original."""
    return dedup.retried_records(read_feed(spark, root, TRADES))


def dedup_trade_records(spark: SparkSession, root: str) -> DataFrame:
    """Trade records with retried values dropped, the first of each value kept, decoded."""
    firsts = dedup.dedup_records_by_value(read_feed(spark, root, TRADES).select("value", "timestamp", "partition", "offset"))
    return decode_trade_records(firsts).select("partition", "offset", "ticker", "price", "volume", "trade_timestamp")


def dedup_news_by_url(spark: SparkSession, root: str) -> DataFrame:
    """One news record per exact URL across all tickers, the first to arrive."""
    cols = ["url", "partition", "offset", "ticker", "published_at", "received_at"]
    return dedup.dedup_news_by_url(news(spark, root).select(*cols))


def dedup_news_by_ticker_url(spark: SparkSession, root: str) -> DataFrame:
    """One news record per ticker and exact URL, the first to arrive."""
    cols = ["ticker", "url", "partition", "offset", "published_at", "received_at"]
    return dedup.dedup_news_by_ticker_url(news(spark, root).select(*cols))


def article_text(spark: SparkSession, root: str) -> DataFrame:
    """The text that sentiment scoring reads: headline, a full stop and space, then summary."""
    return news(spark, root).select("partition", "offset", article_text_col("headline", "summary").alias("text"))


def trade_ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trades per 30-second window of producer receipt time."""
    decoded = trades(spark, root)
    return audits.counts_per_window(decoded, epoch_ms_to_time("received_at"), 30)


def market_hours_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and UTC day: trades, those outside market hours, volume inside hours."""
    return audits.market_hours_summary(trades(spark, root))


def news_per_ticker_hour(spark: SparkSession, root: str) -> DataFrame:
    """Distinct articles (first arrival per URL) per ticker and UTC publication hour."""
    cols = ["url", "partition", "offset", "ticker", "published_at", "received_at", "news_time"]
    articles = dedup.dedup_news_by_url(news(spark, root).select(*cols))
    return audits.news_per_ticker_hour(articles)


def approx_distinct_urls(spark: SparkSession, root: str) -> DataFrame:
    """Records and estimated distinct URLs per source and UTC publication day."""
    return audits.approx_distinct_urls(news(spark, root))


def ingest_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker: trades and approximate 50th/95th/99th percentile receipt delay."""
    return audits.ingest_latency_quantiles(trades(spark, root))


def late_trade_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker: trades, those a 2-minute watermark would drop, and the worst lag."""
    decoded = decode_trade_records(read_feed(spark, root, TRADES), keep=("timestamp", "partition", "offset"))
    return audits.late_trade_audit(decoded)


def late_news_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per source: records, and those a 20-minute watermark on publication time would treat as late."""
    decoded = decode_news_records(read_feed(spark, root, NEWS), keep=("timestamp", "partition", "offset"))
    return audits.late_news_audit(decoded)
