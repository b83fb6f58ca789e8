"""Studies over both feeds: what moved, which alerts were worth sending, which words matter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickstream import schemas
from tickstream.functions.math import pct_move
from tickstream.functions.text import article_text
from tickstream.operators import alerts, correlate, dedup, sentiment
from tickstream.operators.asof import prices_at
from tickstream.operators.bars import arrival_rank, ohlcv_bars
from tickstream.plans.alerts import clean_trade_news_alerts
from tickstream.plans.bars import feed_anomaly_backfill
from tickstream.plans.board import news_price_impact
from tickstream.plans.feeds import TRADES, news, trades
from tickstream.session import new_work_dir
from tickstream.sinks.tables import is_committed, read_batches, read_table_rows, write_batch
from tickstream.sources.decode import decode_trade_records
from tickstream.sources.tables import read_alerts, read_feed, read_lexicon

HORIZON_MINUTES = (5, 15, 60)
PRICE_REACH_SECONDS = 15 * 60


def _distinct_trades(spark: SparkSession, root: str) -> DataFrame:
    """Decoded trades without producer retries."""
    records = read_feed(spark, root, TRADES).select("value", "timestamp", "partition", "offset")
    return decode_trade_records(dedup.dedup_records_by_value(records))


def _minutes(count: int) -> Column:
    return F.expr(f"INTERVAL {count} MINUTES")


def news_move_alerts(spark: SparkSession, root: str, min_change: float = 0.5, alerts_path: str | None = None) -> DataFrame:
    """One alert per article: the first trade in the 15 minutes after it that really moved.

    A trade's change is measured against the last price of its ticker 5 to 10
    minutes earlier, and counts from ``min_change`` percent on.  Alerts are
    appended to the table at ``alerts_path``, each article once over all runs.
    """
    priced = _distinct_trades(spark, root).where(F.col("ticker").isNotNull() & F.col("price").isNotNull() & F.col("event_time").isNotNull())
    priced = priced.select("partition", "offset", "ticker", "price", "event_time")
    compared = prices_at(priced.withColumn("_before", F.col("event_time") - _minutes(5)), priced, "_before", 5 * 60, "prior_price")
    moved = compared.drop("_before").withColumn("pct_change", F.round(pct_move("prior_price", "price"), 6)).where(F.abs("pct_change") >= min_change)
    articles = dedup.dedup_news_by_url(news(spark, root)).where(F.col("ticker").isNotNull() & F.col("news_time").isNotNull())
    scored = sentiment.lexicon_scores(
        articles, read_lexicon(spark, root), article_text("headline", "summary"), ["url"], "sentiment_score", carry=["ticker", "headline", "news_time"]
    )
    pairs = correlate.trade_news_pairs(moved, scored)
    trade = ["partition", "offset", "ticker", "price", "prior_price", "pct_change", "n_headline", "n_sentiment_score", "event_time"]
    first = pairs.groupBy("n_url").agg(F.min_by(F.struct(*trade), F.struct("event_time", "partition", "offset")).alias("t"))
    found = first.select(
        F.col("n_url").alias("url"), F.col("t.partition").alias("trade_partition"), F.col("t.offset").alias("trade_offset"),
        "t.ticker", "t.price", "t.prior_price", "t.pct_change", F.col("t.n_headline").alias("headline"),
        F.col("t.n_sentiment_score").alias("sentiment_score"), "t.event_time", F.lit(schemas.NEWS_CORRELATED).alias("alert_type"),
    )
    path, writer = alerts_path or f"{new_work_dir(spark, 'move-alerts')}/alerts", "news-moves"
    run = 0
    while is_committed(spark, path, run, writer):
        run += 1
    alerted = read_batches(spark, path, StructType([StructField("url", StringType())])).where(F.col("writer") == writer)
    write_batch(found.join(alerted.select("url"), "url", "left_anti"), path, run, writer=writer)
    return read_batches(spark, path, found.schema).where(F.col("writer") == writer).select(found.columns)


def alert_episodes(spark: SparkSession, root: str, gap_minutes: int = 15) -> DataFrame:
    """The alerts of both detectors folded into episodes: bursts of a ticker without a pause above ``gap_minutes``.

    Alerts of one minute are never apart by more than the gap (which is at least
    a minute), so they are added up by minute first: the pauses are then looked for
    among one row per ticker and minute, however many alerts there were.  All that is
    added up has a fixed width, so the alerts themselves are never sorted or kept.
    """
    warned = clean_trade_news_alerts(spark, root)
    place = arrival_rank("event_time", 60, "trade_partition", "trade_offset")
    warned = warned.select("ticker", "event_time", "price", "url", "headline", place.alias("place"), F.lit(None).cast("double").alias("z"))
    odd = feed_anomaly_backfill(spark, root)
    odd = odd.select("ticker", (F.col("window_start") + _minutes(1)).alias("event_time"), F.col("close").alias("price"), F.abs("z_score").alias("z"))
    both = warned.unionByName(odd, allowMissingColumns=True).withColumn("minute", F.date_trunc("minute", "event_time"))

    # news alerts have a url, anomalies none; a url has one headline
    by_article = both.groupBy("ticker", "minute", "url", "headline").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count("url").alias("news"), F.count_if(F.col("url").isNull()).alias("odd"),
        F.min("price").alias("low"), F.max("price").alias("high"), F.max("z").alias("z"), F.min("place").alias("place"),
    )
    by_article = by_article.withColumn("article", F.when(F.col("url").isNotNull(), F.struct("first", "place", "url", "headline")))
    minutes = by_article.groupBy("ticker", "minute").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("ticker").orderBy("minute")
    pause = F.col("first") > F.lag("last").over(in_order) + _minutes(gap_minutes)
    opened = minutes.withColumn("_opens", F.when(F.coalesce(pause, F.lit(True)), F.col("first")))
    labelled = opened.select("ticker", "minute", F.last("_opens", ignorenulls=True).over(in_order).alias("started_at"))
    episodes = by_article.join(labelled, ["ticker", "minute"]).groupBy("ticker", "started_at").agg(
        F.max("last").alias("ended_at"), F.sum("news").alias("news_alerts"), F.sum("odd").alias("anomalies"), F.count_distinct("url").alias("articles"),
        F.min("low").alias("low_price"), F.max("high").alias("high_price"), F.max("z").alias("max_abs_z"), F.min("article").alias("_article"),
    )
    return episodes.withColumn("headline", F.col("_article.headline")).drop("_article")


def alert_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How far prices move after the stored alerts, beside the usual move of the ticker from the end of any minute bar.

    Moves are sizes in percent over 5, 15 and 60 minutes; a price is that of the last
    trade in the 15 minutes before.  One row per ticker, alert type and horizon.
    """
    priced = _distinct_trades(spark, root).select("partition", "offset", "ticker", "price", "event_time")
    kind = F.coalesce("alert_type", F.lit(schemas.NEWS_CORRELATED))
    warned = alerts.alert_replay_dedup(read_alerts(spark, root)).select("ticker", kind.alias("alert_type"), "event_time")
    usual = ohlcv_bars(trades(spark, root)).select("ticker", F.lit(None).cast("string").alias("alert_type"), F.col("window_end").alias("event_time"))
    # alerts of one ticker, type and moment have one move: it is looked up once and counts for each
    moments = warned.unionByName(usual).groupBy("ticker", "alert_type", "event_time").agg(F.count("*").alias("times"))
    later = F.explode(F.array(*map(F.lit, (0, *HORIZON_MINUTES)))).alias("after")
    asked = moments.select("*", later).withColumn("at", F.timestamp_micros(F.unix_micros("event_time") + F.col("after").cast("long") * 60_000_000))
    found = prices_at(asked, priced, "at", PRICE_REACH_SECONDS)
    by_moment = found.groupBy("ticker", "alert_type", "event_time", "times").agg(
        *(F.max(F.when(F.col("after") == h, F.col("price"))).alias(f"price_{h}") for h in (0, *HORIZON_MINUTES))
    )
    moves = F.array(*(F.struct(F.lit(h).alias("horizon_minutes"), F.abs(pct_move("price_0", f"price_{h}")).alias("move")) for h in HORIZON_MINUTES))
    per_kind = by_moment.select("ticker", "alert_type", "times", F.inline(moves)).groupBy("ticker", "alert_type", "horizon_minutes").agg(
        F.sum("times").alias("alerts"),
        F.coalesce(F.sum(F.when(F.col("move").isNotNull(), F.col("times"))), F.lit(0)).alias("measured"),
        F.sum(F.col("move") * F.col("times")).alias("_total"),
    )
    means = per_kind.withColumn("alert_move", F.when(F.col("measured") > 0, F.col("_total") / F.col("measured"))).drop("_total")
    normal = means.where(F.col("alert_type").isNull()).select("ticker", "horizon_minutes", F.col("alert_move").alias("usual_move"))
    return means.where(F.col("alert_type").isNotNull()).join(normal, ["ticker", "horizon_minutes"], "left").select(
        "ticker", "alert_type", "horizon_minutes", "alerts", "measured", "alert_move", "usual_move"
    )


def market_reaction_lexicon(spark: SparkSession, root: str, list_path: str | None = None) -> DataFrame:
    """Words weighed by whether prices rose or fell after the articles that hold them.

    The weight is the logarithm of how much more often a word stands in articles
    before a rise than before a fall.  The words are also written to ``list_path`` in
    the form of the lexicon, which the lexicon scorer can then use.
    """
    moved = news_price_impact(spark, root).where(F.col("pct_move") != 0).select("url", (F.col("pct_move") > 0).alias("up"))
    articles = dedup.dedup_news_by_url(news(spark, root)).join(moved, "url")
    words = F.array_distinct(F.transform(sentiment.tokens(article_text("headline", "summary")), F.lower))
    # an empty word stands in every article once: its counts are those of all articles
    found = articles.select("up", F.explode(F.concat(F.array(F.lit("")), words)).alias("word"))
    counts = found.groupBy("word").agg(F.count_if("up").alias("up_articles"), F.count_if(~F.col("up")).alias("down_articles"))
    path = list_path or f"{new_work_dir(spark, 'reaction-words')}/words"
    write_batch(counts, f"{path}-counts", 0)
    counted = read_table_rows(spark, f"{path}-counts", counts.schema)
    total = counted.where(F.col("word") == "").first()
    ups, downs = (total["up_articles"], total["down_articles"]) if total else (0, 0)
    weight = F.log((F.col("up_articles") + 1) / F.lit(ups + 2)) - F.log((F.col("down_articles") + 1) / F.lit(downs + 2))
    weighed = counted.where(F.col("word") != "").withColumn("weight", weight)
    weighed.select("word", F.col("weight").alias("valence")).write.mode("errorifexists").parquet(path)
    return weighed.join(read_lexicon(spark, root), "word", "left").select("word", "up_articles", "down_articles", "weight", "valence")


def ticker_comovement(spark: SparkSession, root: str, min_minutes: int = 30) -> DataFrame:
    """How alike the minute moves of two tickers are, for all pairs that share ``min_minutes`` minutes.

    The join is on the minute and holds one bar per ticker there, so it grows with
    time and the number of tickers, not with the trades.
    """
    moves = ohlcv_bars(trades(spark, root)).select("ticker", "window_start", pct_move("open", "close").alias("move")).where("move IS NOT NULL")
    a, b = (moves.select("window_start", F.col("ticker").alias(f"ticker_{side}"), F.col("move").alias(f"move_{side}")) for side in "ab")
    shared = a.join(b, "window_start").where(F.col("ticker_a") < F.col("ticker_b"))
    same = F.signum("move_a") * F.signum("move_b") > 0
    pairs = shared.groupBy("ticker_a", "ticker_b").agg(
        F.count("*").alias("minutes"), F.covar_pop("move_a", "move_b").alias("_together"), F.avg(same.cast("double")).alias("same_direction"),
        *(f(f"move_{side}").alias(f"_{name}_{side}") for side in "ab" for name, f in (("min", F.min), ("max", F.max), ("sd", F.stddev_pop))),
    )
    varied = (F.col("_min_a") < F.col("_max_a")) & (F.col("_min_b") < F.col("_max_b"))
    kept = pairs.where(F.col("minutes") >= min_minutes)
    return kept.select("ticker_a", "ticker_b", "minutes", F.when(varied, F.try_divide("_together", F.col("_sd_a") * F.col("_sd_b"))).alias("correlation"), "same_direction")
