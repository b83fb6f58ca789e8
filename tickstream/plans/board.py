"""Jobs that set trades, news, sentiment and alerts side by side."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions.math import pct_move
from tickstream.functions.text import article_text
from tickstream.functions.time import utc_date
from tickstream.operators import alerts, dedup, filters, sentiment
from tickstream.operators.asof import last_prices
from tickstream.plans.feeds import TRADES, news
from tickstream.sources.decode import decode_trade_records
from tickstream.sources.tables import read_alerts, read_feed, read_lexicon, read_watchlist

#: How long before and after its publication an article's price is looked for.
IMPACT_MINUTES = 15
DEFAULT_DAY = "2026-03-02"

_RECORD = ("partition", "offset", "timestamp", "value")


def news_price_impact(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct article with its sentiment and the move of its ticker's price around the publication.

    The move goes from the last trade in the 15 minutes up to the publication
    to the last one in the 15 minutes after it.  An article without trades keeps
    null prices.
    """
    trades = dedup.dedup_records_by_value(decode_trade_records(read_feed(spark, root, TRADES), _RECORD))
    articles = dedup.dedup_news_by_url(news(spark, root)).where(F.col("ticker").isNotNull() & F.col("news_time").isNotNull())
    scored = sentiment.lexicon_scores(
        articles, read_lexicon(spark, root), article_text("headline", "summary"), ["url"], "sentiment_score", carry=["ticker", "news_time"]
    )
    reach = F.expr(f"INTERVAL {IMPACT_MINUTES} MINUTES")
    at = F.col("news_time")
    spans = F.array(
        F.struct(F.lit(False).alias("later"), (at - reach).alias("since"), at.alias("until")),
        F.struct(F.lit(True).alias("later"), (at + F.expr("INTERVAL 1 MICROSECOND")).alias("since"), (at + reach).alias("until")),
    )
    found = last_prices(articles.select("url", "ticker", F.inline(spans)), trades, ["url", "later"])
    sides = found.groupBy("url").agg(
        F.max(F.when(~F.col("later"), F.col("price"))).alias("price_before"), F.max(F.when(F.col("later"), F.col("price"))).alias("price_after")
    )
    joined = scored.join(sides, "url", "left")
    return joined.select("url", "ticker", "news_time", "sentiment_score", "price_before", "price_after", pct_move("price_before", "price_after").alias("pct_move"))


def ticker_day_board(spark: SparkSession, root: str, day: dt.date | str = DEFAULT_DAY) -> DataFrame:
    """The day's board: price, change, volume, news, sentiment and alerts of every ticker on the watchlist.

    Each source is cut to the watchlist and reduced to a row per ticker
    before it is joined.  Tickers without anything on ``day`` (UTC) stay.
    """
    basket, date = read_watchlist(spark, root), F.lit(str(day)).cast("date")
    trades = filters.filter_basket(decode_trade_records(read_feed(spark, root, TRADES), _RECORD), basket)
    # copies have equal values, so the day may be chosen before they are dropped
    trades = dedup.dedup_records_by_value(trades.where(utc_date("event_time") == date))
    order = F.when(F.col("price").isNotNull(), F.struct("trade_timestamp", "partition", "offset"))
    prices = trades.groupBy("ticker").agg(
        F.count("*").alias("trades"), F.try_sum("volume").alias("volume"),
        F.min_by("price", order).alias("first_price"), F.max_by("price", order).alias("last_price"),
    )
    articles = dedup.dedup_news_by_ticker_url(filters.filter_basket(news(spark, root), basket)).where(utc_date("news_time") == date)
    scored = sentiment.lexicon_scores(
        articles, read_lexicon(spark, root), article_text("headline", "summary"), ["partition", "offset"], carry=["ticker", "headline", "published_at"]
    )
    stories = scored.groupBy("ticker").agg(
        F.count("*").alias("articles"), F.avg("score").alias("avg_sentiment"),
        F.max_by("headline", F.struct("published_at", "partition", "offset")).alias("latest_headline"),
    )
    on_day = filters.filter_basket(read_alerts(spark, root), basket).where(utc_date("event_time") == date)
    warned = alerts.alert_replay_dedup(on_day).groupBy("ticker").agg(F.count("*").alias("alerts"))
    board = basket.join(prices, "ticker", "left").join(stories, "ticker", "left").join(warned, "ticker", "left")

    def count(name: str) -> F.Column:
        return F.coalesce(name, F.lit(0)).alias(name)

    return board.select(
        "ticker", "company", count("trades"), "volume", "first_price", "last_price", pct_move("first_price", "last_price").alias("pct_change"),
        count("articles"), "avg_sentiment", "latest_headline", count("alerts"),
    )
