"""Command line for the live jobs of the monitor.

    python -m tickstream.cli bars --trades-topic stock-trades --servers host:9092 \
        --bars /data/bars --base /data/minute_bars.parquet --checkpoint /chk/bars
    python -m tickstream.cli correlate --trades-folder /feeds/trades --news-folder /feeds/news \
        --alerts /data/alerts --checkpoint /chk/alerts --once
    python -m tickstream.cli frames --frames-folder /captures --watchlist /data/watchlist.parquet \
        --publish /feeds/trades --checkpoint /chk/frames
    python -m tickstream.cli alerts --alert-table /data/alerts --delivered /data/delivered \
        --start-after 1200 --every "30 seconds" --checkpoint /chk/feed
    python -m tickstream.cli anomalies --bars /data/bars --base /data/minute_bars.parquet \
        --alerts /data/alerts --every "60 seconds" --checkpoint /chk/anomalies

Each command starts one streaming job with a processing-time trigger (or,
with ``--once``, processes what is available and stops).  Sources are Kafka
topics when ``--servers`` is given, else folders of captured topic records.
"""

from __future__ import annotations

import argparse
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream import schemas
from tickstream.functions.text import article_text
from tickstream.operators import alerts as alert_ops
from tickstream.operators import rules, sentiment
from tickstream.session import build_session
from tickstream.sinks.notify import webhook_sender
from tickstream.sinks.tables import with_alert_ids
from tickstream.sinks.upsert import UpsertTable
from tickstream.sources.decode import decode_news_records
from tickstream.sources.tables import spread_stream, stream_feed
from tickstream.streaming import jobs


def _source(spark: SparkSession, args, kind: str) -> DataFrame:
    folder = getattr(args, f"{kind}_folder")
    topic = getattr(args, f"{kind}_topic")
    if args.servers:
        offsets = "earliest" if kind == "news" and args.command == "correlate" else args.starting_offsets
        records = stream_feed(spark, bootstrap_servers=args.servers, topic=topic, starting_offsets=offsets)
    else:
        records = stream_feed(spark, folder)
    return spread_stream(records) if args.spread else records


def _notifications(batch: DataFrame) -> DataFrame:
    rendered = alert_ops.with_message(batch)
    return rendered.select("alert_id", "message", alert_ops.notification_payload("message").alias("payload"))


def _trigger(args) -> dict:
    return {"availableNow": True} if args.once else {"processingTime": args.every}


def run(argv: Sequence[str] | None = None, spark: SparkSession | None = None):
    parser = argparse.ArgumentParser(prog="tickstream")
    parser.add_argument(
        "command", choices=["bars", "sentiment", "correlate", "dedup-urls", "frames", "alerts", "anomalies"]
    )
    parser.add_argument("--servers")
    parser.add_argument("--trades-topic", default="stock-trades")
    parser.add_argument("--news-topic", default="market-news")
    parser.add_argument("--trades-folder")
    parser.add_argument("--news-folder")
    parser.add_argument("--starting-offsets", default="latest")
    parser.add_argument("--spread", action="store_true", help="deal records over all cores: for topics with fewer partitions than cores")
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--bars", help="bar table folder (change log)")
    parser.add_argument("--base", help="stored bar table to upsert over")
    parser.add_argument("--alerts", help="alert table folder")
    parser.add_argument("--scored", help="scored-news table folder")
    parser.add_argument("--lexicon", help="word list table (word, valence)")
    parser.add_argument("--scorer", choices=["rules", "lexicon"], default="rules", help="sentiment scorer")
    parser.add_argument("--urls", help="deduplicated news folder")
    parser.add_argument("--frames-folder", help="folder of captured vendor frames (frame_id, received_at, payload)")
    parser.add_argument("--watchlist", help="watchlist table (ticker, slot, company)")
    parser.add_argument("--publish", help="topic folder receiving keyed trade records")
    parser.add_argument("--alert-table", help="alerts: the stored alert table, followed as a stream")
    parser.add_argument("--delivered", help="alerts: folder recording delivered notifications")
    parser.add_argument("--start-after", type=int, default=0, help="alerts: backlog alert_id to skip")
    parser.add_argument("--webhook", help="alerts: URL receiving {\"text\": message} posts")
    parser.add_argument("--every", help="time between runs (default: 60 seconds for anomalies, else 10 seconds)")
    parser.add_argument("--state-partitions", type=int, help="state partitions of a new checkpoint (default: cores)")
    parser.add_argument("--horizon", help="dedup-urls: forget URLs older than this behind the watermark")
    parser.add_argument("--once", action="store_true")
    args = parser.parse_args(argv)
    args.every = args.every or ("60 seconds" if args.command == "anomalies" else "10 seconds")
    spark = spark or build_session(app_name=f"tickstream-{args.command}")
    trigger = _trigger(args)

    if args.command == "bars":
        base = (
            spark.read.schema(schemas.BAR).parquet(args.base)
            if args.base
            else spark.createDataFrame([], schemas.BAR)
        )
        table = UpsertTable(spark, args.bars, base, schemas.BAR_KEY)
        query = jobs.start_bar_upsert(
            jobs.minute_bar_stream(_source(spark, args, "trades")),
            table,
            args.checkpoint,
            trigger,
            state_partitions=args.state_partitions,
        )
    elif args.command == "correlate":
        stream = jobs.news_alert_stream(_source(spark, args, "trades"), _source(spark, args, "news"))
        query = jobs.start_append(
            stream, args.alerts, args.checkpoint, trigger, skip_empty=True,
            transform=lambda batch: with_alert_ids(batch, args.alerts, schemas.NEWS_CORRELATED),
            state_partitions=args.state_partitions,
        )
    elif args.command == "sentiment":
        words = spark.read.schema(schemas.LEXICON).parquet(args.lexicon)
        text = article_text("headline", "summary")
        terms, carry = rules.terms_of_lexicon(words), ["ticker", "headline", "published_at"]
        score, listed = (rules.rule_scores, terms) if args.scorer == "rules" else (sentiment.lexicon_scores, words)

        def scored(batch: DataFrame) -> DataFrame:
            out = score(batch, listed, text, ["partition", "offset"], "sentiment_score", carry=carry)
            return out.select("ticker", "headline", "sentiment_score", "published_at")

        stream = decode_news_records(_source(spark, args, "news"))
        query = jobs.start_append(stream, args.scored, args.checkpoint, trigger, transform=scored)
    elif args.command == "anomalies":
        base = (
            spark.read.schema(schemas.BAR).parquet(args.base)
            if args.base
            else spark.createDataFrame([], schemas.BAR)
        )
        table = UpsertTable(spark, args.bars, base, schemas.BAR_KEY)
        if args.once:
            minute = int(time.time()) // 60
            as_of = F.timestamp_seconds(F.lit(minute * 60))
            return jobs.anomaly_tick(table.current(), as_of, args.alerts, minute, writer="single-check")
        query = jobs.start_periodic_anomaly_check(spark, table.current, args.alerts, args.checkpoint, args.every)
    elif args.command == "alerts":
        stream = spark.readStream.schema(schemas.STORED_ALERT).parquet(args.alert_table)
        sender = webhook_sender(args.webhook) if args.webhook else None
        query = jobs.start_alert_feed(
            stream, args.delivered, args.checkpoint, _notifications, args.start_after, sender, trigger
        )
    elif args.command == "frames":
        frames = spark.readStream.schema(schemas.CAPTURED_FRAME).parquet(args.frames_folder)
        basket = spark.read.schema(schemas.WATCHLIST).parquet(args.watchlist)
        query = jobs.start_trade_frame_ingest(frames, basket, args.publish, args.checkpoint, trigger=trigger)
    else:
        stream = jobs.url_dedup_stream(_source(spark, args, "news"), horizon=args.horizon)
        stream = stream.select("url", "partition", "offset", "ticker")
        query = jobs.start_append(stream, args.urls, args.checkpoint, trigger, state_partitions=args.state_partitions)
    query.awaitTermination()
    return query


if __name__ == "__main__":
    run()
