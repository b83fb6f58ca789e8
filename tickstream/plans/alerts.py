"""Jobs over the alert table and the news-correlated alert join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions.text import article_text
from tickstream.operators import alerts, correlate, dedup, sentiment
from tickstream.plans.bars import DEFAULT_AS_OF
from tickstream.plans.feeds import NEWS, TRADES, news, trades
from tickstream.operators.anomaly import anomaly_alerts
from tickstream.sinks.notify import deliver
from tickstream.sources.decode import decode_news_records, decode_trade_records
from tickstream.sources.tables import read_alerts, read_bars, read_feed, read_lexicon


def newest_alert(spark: SparkSession, root: str) -> DataFrame:
    """The single newest stored alert (ties broken by ticker, type, headline, price, id): where the watcher starts."""
    return alerts.newest_alert(read_alerts(spark, root))


def recent_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The 20 newest stored alerts, numbered from 1 for the oldest of them."""
    cols = ["alert_id", "ticker", "price", "headline", "event_time", "alert_type", "position"]
    return alerts.recent_alerts(read_alerts(spark, root)).select(*cols)


def format_alert_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every stored alert rendered as its notification text."""
    return alerts.with_message(read_alerts(spark, root)).select("alert_id", "message")


def notification_payloads(spark: SparkSession, root: str, sender=None) -> DataFrame:
    """The webhook payload of every stored alert, sent through ``sender`` when one is given."""
    rendered = alerts.with_message(read_alerts(spark, root))
    payloads = rendered.select("alert_id", alerts.notification_payload("message").alias("payload"))
    deliver(payloads, sender)
    return payloads


def recent_alert_digest(spark: SparkSession, root: str) -> DataFrame:
    """The 20 newest alerts, oldest first, with their notification text."""
    recent = alerts.with_message(alerts.recent_alerts(read_alerts(spark, root)))
    cols = ["position", "alert_id", "ticker", "price", "headline", "event_time", "alert_type", "message"]
    return recent.select(*cols)


def alert_replay_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The alert table without rows a replayed batch wrote twice (least alert_id of each copy group)."""
    return alerts.alert_replay_dedup(read_alerts(spark, root))


def alert_counts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Alerts per ticker, UTC day and alert type, with the distinct event times among them."""
    return alerts.alert_counts_daily(read_alerts(spark, root))


def _trade_side(df: DataFrame) -> DataFrame:
    return df.select("partition", "offset", "ticker", "price", "event_time")


def _news_side(df: DataFrame) -> DataFrame:
    return df.select("partition", "offset", "ticker", "headline", "news_time")


def trade_news_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every trade paired with every same-ticker article of the 15 minutes up to it."""
    pairs = correlate.trade_news_pairs(_trade_side(trades(spark, root)), _news_side(news(spark, root)))
    return pairs.select(
        F.col("partition").alias("trade_partition"),
        F.col("offset").alias("trade_offset"),
        F.col("n_partition").alias("news_partition"),
        F.col("n_offset").alias("news_offset"),
        "ticker",
        "event_time",
        F.col("n_news_time").alias("news_time"),
    )


def news_correlated_alert_rows(spark: SparkSession, root: str) -> DataFrame:
    """The news-correlated alerts of both whole feeds, computed as one batch."""
    pairs = correlate.trade_news_pairs(_trade_side(trades(spark, root)), _news_side(news(spark, root)))
    return correlate.news_alert_rows(pairs)


def clean_trade_news_alerts(spark: SparkSession, root: str) -> DataFrame:
    """News-correlated alerts after dropping retried trade records and repeated URLs."""
    feed = read_feed(spark, root, TRADES).select("value", "timestamp", "partition", "offset")
    clean_trades = decode_trade_records(dedup.dedup_records_by_value(feed))
    articles = dedup.dedup_news_by_url(
        decode_news_records(read_feed(spark, root, NEWS)).select(
            "url", "partition", "offset", "ticker", "headline", "news_time", "received_at"
        )
    )
    pairs = correlate.trade_news_pairs(_trade_side(clean_trades), articles.drop("received_at"))
    return pairs.select(
        F.col("partition").alias("trade_partition"),
        F.col("offset").alias("trade_offset"),
        F.col("n_url").alias("url"),
        "ticker",
        "price",
        F.col("n_headline").alias("headline"),
        "event_time",
        F.lit("news_correlated").alias("alert_type"),
    )


def union_alerts(spark: SparkSession, root: str) -> DataFrame:
    """News-correlated alerts followed by the anomaly alerts at the default evaluation time."""
    return alerts.union_alerts(
        news_correlated_alert_rows(spark, root), anomaly_alerts(read_bars(spark, root), DEFAULT_AS_OF)
    )


def sentiment_tagged_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Each trade-news pair with the article's lexicon sentiment score."""
    scored_news = sentiment.lexicon_scores(
        news(spark, root),
        read_lexicon(spark, root),
        article_text("headline", "summary"),
        ["partition", "offset"],
        "sentiment_score",
        carry=["ticker", "headline", "news_time"],
    )
    pairs = correlate.trade_news_pairs(_trade_side(trades(spark, root)), scored_news)
    return pairs.select(
        F.col("partition").alias("trade_partition"),
        F.col("offset").alias("trade_offset"),
        F.col("n_partition").alias("news_partition"),
        F.col("n_offset").alias("news_offset"),
        "ticker",
        "price",
        F.col("n_headline").alias("headline"),
        "event_time",
        F.col("n_sentiment_score").alias("sentiment_score"),
    )
